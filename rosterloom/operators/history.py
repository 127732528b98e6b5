"""Employee history across staged uploads.

An employee is a (client, emp_key) pair; its record in an upload is its row
there with the largest src_row, and its latest record the one from its
largest upload_id. Per-employee work is an aggregate over (client, emp_key,
upload_id) first, so each later window sees at most one row per upload of a
single employee, never a whole upload or client.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.cells import strip_ws
from rosterloom.functions.keys import client_of, cnic_key, emp_key, month_of

RECORD_FIELDS = ["emp_name", "cnic_key", "dob", "ins_start_date", "ins_end_date"]
TRACKED = ["name_trim", "cnic_key", "dob", "ins_start_date", "ins_end_date"]


def keyed(staged: DataFrame) -> DataFrame:
    """Staged rows with client, emp_key, cnic_key and month; rows without an
    employee code are dropped."""
    return staged.select(
        "*",
        client_of(F.col("src_file")).alias("client"),
        emp_key(F.col("emp_code")).alias("emp_key"),
        cnic_key(F.col("cnic")).alias("cnic_key"),
        month_of(F.col("src_file")).alias("month"),
    ).where(F.col("emp_key").isNotNull())


def records(staged: DataFrame) -> DataFrame:
    """One record per employee and upload: its row with the largest src_row.

    Columns: client, emp_key, upload_id, src_row, emp_name, cnic_key, dob,
    ins_start_date, ins_end_date, name_trim.
    """
    k = keyed(staged)
    # The largest struct is the row with the largest src_row; comparing the
    # remaining fields too keeps the choice independent of row order.
    rec = k.groupBy("client", "emp_key", "upload_id").agg(F.max(F.struct("src_row", *RECORD_FIELDS)).alias("r"))
    return rec.select("client", "emp_key", "upload_id", "r.*").withColumn("name_trim", strip_ws(F.col("emp_name")))


def latest_records(staged: DataFrame) -> DataFrame:
    """Each employee's record from its largest upload_id.

    Columns: client, emp_key, upload_id, src_row, emp_name, cnic_key, dob,
    ins_start_date, ins_end_date.
    """
    rec = records(staged)
    agg = rec.groupBy("client", "emp_key").agg(
        F.max_by(F.struct("upload_id", "src_row", *RECORD_FIELDS), "upload_id").alias("r")
    )
    return agg.select("client", "emp_key", "r.*")


def _differs(prefix_a: str, prefix_b: str) -> "F.Column":
    """True when any tracked value differs, null-safely."""
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def history_scd(staged: DataFrame) -> DataFrame:
    """Versioned history: a new version whenever a tracked value changes.

    Columns: client, emp_key, version, first_upload_id, last_upload_id,
    emp_name, cnic_key, dob, ins_start_date, ins_end_date, is_current.
    """
    rec = records(staged)
    w = Window.partitionBy("client", "emp_key").orderBy("upload_id")
    prev = [F.lag(c).over(w).alias(f"p_{c}") for c in TRACKED]
    flagged = rec.select("*", *prev, F.row_number().over(w).alias("_rn"))
    starts = flagged.withColumn("_start", (F.col("_rn") == 1) | _differs("", "p_"))
    versioned = starts.withColumn(
        "version", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    v = versioned.groupBy("client", "emp_key", "version").agg(
        F.min("upload_id").alias("first_upload_id"),
        F.max("upload_id").alias("last_upload_id"),
        F.min_by(F.struct(*TRACKED), "upload_id").alias("t"),
    )
    wv = Window.partitionBy("client", "emp_key")
    return v.select(
        "client", "emp_key", F.col("version").cast("int").alias("version"), "first_upload_id", "last_upload_id",
        F.col("t.name_trim").alias("emp_name"), "t.cnic_key", "t.dob", "t.ins_start_date", "t.ins_end_date",
        (F.col("version") == F.max("version").over(wv)).alias("is_current"),
    )


def client_upload_pairs(staged: DataFrame) -> DataFrame:
    """Each upload of a client with the client's previous upload.

    Columns: client, upload_id, prev_upload_id (null for the first).
    """
    ups = staged.select(client_of(F.col("src_file")).alias("client"), "upload_id").distinct()
    w = Window.partitionBy("client").orderBy("upload_id")
    return ups.withColumn("prev_upload_id", F.lag("upload_id").over(w))


def roster_changes(staged: DataFrame) -> DataFrame:
    """JOINED, LEFT and CHANGED employees between each upload and the same
    client's previous upload.

    Columns: upload_id, prev_upload_id, client, emp_key, change.
    """
    rec = records(staged).select("client", "emp_key", "upload_id", *TRACKED)
    pairs = client_upload_pairs(staged).where(F.col("prev_upload_id").isNotNull())
    cur = rec.join(pairs, ["client", "upload_id"]).select(
        "client", "emp_key", "upload_id", "prev_upload_id", *[F.col(c).alias(f"c_{c}") for c in TRACKED],
        F.lit(True).alias("_in_cur"),
    )
    prv = rec.join(pairs.withColumnRenamed("upload_id", "_next").withColumnRenamed("prev_upload_id", "upload_id"),
                   ["client", "upload_id"]).select(
        "client", "emp_key", F.col("_next").alias("upload_id"), F.col("upload_id").alias("prev_upload_id"),
        *[F.col(c).alias(f"p_{c}") for c in TRACKED], F.lit(True).alias("_in_prev"),
    )
    j = cur.join(prv, ["client", "emp_key", "upload_id", "prev_upload_id"], "full")
    change = (
        F.when(F.col("_in_prev").isNull(), F.lit("JOINED"))
        .when(F.col("_in_cur").isNull(), F.lit("LEFT"))
        .when(_differs("c_", "p_"), F.lit("CHANGED"))
    )
    return j.select("upload_id", "prev_upload_id", "client", "emp_key", change.alias("change")) \
        .where(F.col("change").isNotNull())


def active_cover_on_date(staged: DataFrame, day: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """Employees whose latest record has cover in force on ``day``.

    Columns: client, emp_key, cnic_key, ins_start_date, ins_end_date.
    """
    d = F.lit(day).cast("date")
    return latest_records(staged).where(
        (F.col("ins_start_date") <= d) & (F.col("ins_end_date") >= d)
    ).select("client", "emp_key", "cnic_key", "ins_start_date", "ins_end_date")


def cover_expiring_within(staged: DataFrame, day: _dt.date = _dt.date(2024, 6, 30), days: int = 30) -> DataFrame:
    """Employees whose latest cover ends within [day, day + days].

    Columns: client, emp_key, ins_end_date, days_left.
    """
    d = F.lit(day).cast("date")
    return latest_records(staged).where(
        (F.col("ins_end_date") >= d) & (F.col("ins_end_date") <= F.date_add(d, days))
    ).select("client", "emp_key", "ins_end_date", F.datediff("ins_end_date", d).cast("int").alias("days_left"))


def headcount_by_client_month(staged: DataFrame) -> DataFrame:
    """Uploads, distinct employees and staged rows per client and month.

    Columns: client, month, uploads, employees, rows.
    """
    s = staged.select(
        client_of(F.col("src_file")).alias("client"), month_of(F.col("src_file")).alias("month"),
        "upload_id", emp_key(F.col("emp_code")).alias("emp_key"),
    )
    return s.groupBy("client", "month").agg(
        F.countDistinct("upload_id").alias("uploads"),
        F.countDistinct("emp_key").alias("employees"),
        F.count(F.lit(1)).alias("rows"),
    )


def _month_start(month):
    return F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def upload_gaps(staged: DataFrame) -> DataFrame:
    """Months strictly between a client's first and last sending month in
    which it staged nothing. Columns: client, month."""
    months = staged.select(
        client_of(F.col("src_file")).alias("client"), month_of(F.col("src_file")).alias("month")
    ).distinct()
    span = months.groupBy("client").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    all_months = span.select(
        "client",
        F.explode(F.sequence(_month_start(F.col("lo")), _month_start(F.col("hi")), F.expr("interval 1 month"))).alias("m"),
    ).select("client", F.date_format("m", "yyyy-MM").alias("month"))
    inner = all_months.join(span, "client").where((F.col("month") > F.col("lo")) & (F.col("month") < F.col("hi")))
    return inner.select("client", "month").join(months, ["client", "month"], "left_anti")


# Fields compared between an incoming roster row and the staged record, with
# the normalisation that makes formatting differences disappear.
COMPARED_FIELDS = {
    "emp_name": lambda c: strip_ws(c),
    "cnic": lambda c: cnic_key(c),
    "passport_no": lambda c: F.upper(strip_ws(c)),
    "dob": lambda c: c.cast("string"),
    "gender": lambda c: F.upper(strip_ws(c)),
    "mobile_no": lambda c: F.regexp_replace(c, r"[^0-9]", ""),
    "email": lambda c: F.lower(strip_ws(c)),
    "join_date": lambda c: c.cast("string"),
    "ins_start_date": lambda c: c.cast("string"),
    "ins_end_date": lambda c: c.cast("string"),
}


def _field_record(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per ``keys``, the normalised compared fields of the row that is
    largest by ``order`` (then by the fields, so the choice is stable)."""
    normalised = rows.select(*keys, *order, *[fn(F.col(f)).alias(f) for f, fn in COMPARED_FIELDS.items()])
    agg = normalised.groupBy(*keys).agg(F.max(F.struct(*order, *COMPARED_FIELDS)).alias("r"))
    return agg.select(*keys, *[F.col("r")[f].alias(f) for f in COMPARED_FIELDS])


def staging_vs_incoming_changes(incoming: DataFrame, staged: DataFrame) -> DataFrame:
    """Field-by-field differences between incoming roster rows (staging
    layout, not yet loaded) and the latest staged record of the same
    employee of the same client.

    One row per incoming file and employee that is NEW (no staged record of
    that client), and one per file, employee and field whose normalised
    value differs from the staged one (CHANGED). Unchanged fields give no
    row; the output grows with the incoming files, not with staging.
    Columns: file_name, client, emp_key, change, field, staged_value, incoming_value.
    """
    inc = keyed(incoming).withColumnRenamed("src_file", "file_name")
    inc_rec = _field_record(inc, ["file_name", "client", "emp_key"], ["src_row"])
    latest = _field_record(keyed(staged), ["client", "emp_key"], ["upload_id", "src_row"])
    st = latest.select("client", "emp_key", *[F.col(f).alias(f"s_{f}") for f in COMPARED_FIELDS],
                       F.lit(True).alias("_staged"))
    j = inc_rec.join(st, ["client", "emp_key"], "left")
    new = j.where(F.col("_staged").isNull()).select(
        "file_name", "client", "emp_key", F.lit("NEW").alias("change"), F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("staged_value"), F.lit(None).cast("string").alias("incoming_value"))
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"s_{f}").cast("string").alias("staged_value"),
                 F.col(f).cast("string").alias("incoming_value"))
        for f in COMPARED_FIELDS
    ])
    changed = j.where(F.col("_staged")).select("file_name", "client", "emp_key", F.explode(pairs).alias("p")) \
        .where(~F.col("p.staged_value").eqNullSafe(F.col("p.incoming_value"))) \
        .select("file_name", "client", "emp_key", F.lit("CHANGED").alias("change"), "p.field", "p.staged_value",
                "p.incoming_value")
    return new.unionByName(changed)
