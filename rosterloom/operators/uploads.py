"""Upload bookkeeping over the staging table and the two logs.

All reports are aggregates keyed by upload_id or client with map-side
partial aggregation; where two tables meet, they meet after aggregation, as
one row per upload on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.keys import client_of, cnic_key

NULL_RATE_COLUMNS = ["client_code", "emp_code", "emp_name", "cnic", "passport_no", "dob", "gender", "mobile_no",
                     "email", "join_date", "ins_start_date", "ins_end_date"]


def next_upload_id(staged: DataFrame) -> DataFrame:
    """One row: highest staged upload id plus one, 1 when staging is empty."""
    return staged.agg((F.coalesce(F.max("upload_id"), F.lit(0)) + 1).cast("bigint").alias("next_upload_id"))


def loaded_row_count(staged: DataFrame) -> DataFrame:
    """Per upload: rows (repeats included), distinct_rows, files."""
    return staged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("src_row").alias("distinct_rows"),
        F.countDistinct("src_file").alias("files"),
    )


def audit_for_upload(audit: DataFrame, upload_id: int) -> DataFrame:
    """All audit rows of one upload; the filter prunes partitioned stores."""
    return audit.where(F.col("upload_id") == F.lit(upload_id).cast("bigint"))


def errors_for_upload(errors: DataFrame, upload_id: int) -> DataFrame:
    """All error rows of one upload, repeats kept."""
    return errors.where(F.col("upload_id") == F.lit(upload_id).cast("bigint"))


def upload_reconciliation(staged: DataFrame, audit: DataFrame, errors: DataFrame) -> DataFrame:
    """Per upload found in any table: staged_rows, staged_distinct_rows,
    audit_runs, done_runs, error_rows, rejected_rows, orphan_error_rows."""
    s = staged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.countDistinct("src_row").alias("staged_distinct_rows"))
    a = audit.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("audit_runs"),
        F.sum(F.when(F.col("status") == "DONE", 1).otherwise(0)).cast("bigint").alias("done_runs"))
    e = errors.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("error_rows"), F.countDistinct("src_row").alias("rejected_rows"))
    orphans = (
        errors.select("upload_id", "src_row").distinct()
        .join(staged.select("upload_id", "src_row").distinct(), ["upload_id", "src_row"], "left_anti")
        .groupBy("upload_id").agg(F.count(F.lit(1)).alias("orphan_error_rows"))
    )
    j = s.join(a, "upload_id", "full").join(e, "upload_id", "full").join(orphans, "upload_id", "left")
    counts = ["staged_rows", "staged_distinct_rows", "audit_runs", "done_runs", "error_rows", "rejected_rows",
              "orphan_error_rows"]
    return j.select("upload_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def upload_client_by_file(staged: DataFrame) -> DataFrame:
    """Each upload's client: sender folder of its smallest src_file."""
    return staged.groupBy("upload_id").agg(F.min("src_file").alias("_f")).select(
        "upload_id", client_of(F.col("_f")).alias("client"))


def rule_failure_summary(errors: DataFrame, staged: DataFrame) -> DataFrame:
    """Per client and rule code: failed_rows (distinct upload and row) and uploads."""
    e = errors.select("upload_id", "src_row", "rule_code").distinct()
    j = e.join(upload_client_by_file(staged), "upload_id", "left")
    return j.groupBy("client", "rule_code").agg(
        F.count(F.lit(1)).alias("failed_rows"), F.countDistinct("upload_id").alias("uploads"))


def repeated_file_loads(staged: DataFrame) -> DataFrame:
    """Files staged under two or more upload ids."""
    ids = staged.select("src_file", "upload_id").distinct()
    return ids.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("loads"), F.min("upload_id").alias("first_upload_id"),
        F.max("upload_id").alias("last_upload_id"),
    ).where(F.col("loads") >= 2)


def upload_size_anomalies(staged: DataFrame, low: float = 0.5, high: float = 2.0, min_uploads: int = 3) -> DataFrame:
    """Uploads whose distinct row count is below ``low`` or above ``high``
    times the median of their client's uploads (clients with at least
    ``min_uploads`` uploads). Columns: upload_id, client, size, client_median."""
    sizes = staged.groupBy("upload_id").agg(F.countDistinct("src_row").alias("size"), F.min("src_file").alias("_f")) \
        .select("upload_id", client_of(F.col("_f")).alias("client"), "size")
    med = sizes.groupBy("client").agg(
        F.median("size").cast("double").alias("client_median"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= min_uploads)
    return sizes.join(med, "client").where(
        (F.col("size") < low * F.col("client_median")) | (F.col("size") > high * F.col("client_median"))
    ).select("upload_id", "client", "size", "client_median")


def null_rate_by_upload(staged: DataFrame) -> DataFrame:
    """Per upload and staging column: null_rows and total_rows."""
    agg = staged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}") for c in NULL_RATE_COLUMNS],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("bigint").alias("null_rows"))
        for c in NULL_RATE_COLUMNS
    ]))
    return agg.select("upload_id", stacked.alias("s"), "total_rows").select(
        "upload_id", "s.column_name", "s.null_rows", "total_rows")


def cover_length_check(staged: DataFrame, cover_days: int = 365) -> DataFrame:
    """Distinct staged rows whose cover does not run exactly ``cover_days``.

    Columns: upload_id, src_row, emp_code, ins_start_date, ins_end_date, length_days, issue.
    """
    s = staged.where(F.col("ins_start_date").isNotNull() & F.col("ins_end_date").isNotNull()).select(
        "upload_id", "src_row", "emp_code", "ins_start_date", "ins_end_date",
        F.datediff("ins_end_date", "ins_start_date").cast("int").alias("length_days"),
    ).where(F.col("length_days") != cover_days)
    one = s.groupBy("upload_id", "src_row").agg(F.min(F.struct(*[c for c in s.columns if c not in ("upload_id", "src_row")])).alias("r"))
    issue = (
        F.when(F.col("length_days") < 0, "REVERSED").when(F.col("length_days") == 0, "ZERO")
        .when(F.col("length_days") < cover_days, "SHORT").otherwise("LONG")
    )
    return one.select("upload_id", "src_row", "r.*").withColumn("issue", issue)


def approx_distinct_cnic_per_client(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identity numbers per client
    (relative standard deviation ``rsd``)."""
    s = staged.select(client_of(F.col("src_file")).alias("client"), cnic_key(F.col("cnic")).alias("k")) \
        .where(F.col("k").isNotNull())
    return s.groupBy("client").agg(F.approx_count_distinct("k", rsd).cast("bigint").alias("distinct_cnic"))


def approx_age_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of age at joining (days) per client."""
    s = staged.where(F.col("join_date").isNotNull() & F.col("dob").isNotNull()).select(
        client_of(F.col("src_file")).alias("client"), F.datediff("join_date", "dob").alias("age"))
    q = s.groupBy("client").agg(
        F.count(F.lit(1)).alias("ages"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("client", "ages", F.col("q")[0].cast("double").alias("p50_days"),
                    F.col("q")[1].cast("double").alias("p90_days"))


def review_sample_per_upload(staged: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of up to ``k`` distinct rows per upload.

    Each distinct (upload_id, src_row) gets a seeded 64-bit hash as its
    random key, so the choice ignores partitioning; the ``k`` smallest keys
    per upload are kept. Spark pushes the per-upload limit below the shuffle
    (a map-side group limit), so a huge upload sends only ``k`` rows per
    partition onward.
    """
    rows = staged.groupBy("upload_id", "src_row").agg(F.min("emp_code").alias("emp_code"))
    keyed_rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), "upload_id", "src_row"))
    w = Window.partitionBy("upload_id").orderBy("_h", "src_row")
    return keyed_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select(
        "upload_id", "src_row", "emp_code")

