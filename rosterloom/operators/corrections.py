"""What clients have to correct: employees whose latest processed record stands rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.operators.history import keyed


def corrections_due(staged: DataFrame, audit: DataFrame, errors: DataFrame) -> DataFrame:
    """Employees whose record in the last processed upload that has them was rejected.

    Columns: client, emp_key, upload_id, src_file, src_row, rule_codes (distinct,
    ascending). Uploads without a DONE audit row decide nothing.
    """
    processed = audit.where(F.col("status") == "DONE").select("upload_id").distinct()
    # Of an employee's rows the smallest such struct is the last one; among its copies, the one of the smallest file.
    last = F.min(F.struct((-F.col("upload_id")).alias("upload"), (-F.col("src_row")).alias("row"), "src_file"))
    records = keyed(staged.join(processed, "upload_id", "left_semi")).groupBy("client", "emp_key").agg(last.alias("r")).select(
        "client", "emp_key", (-F.col("r.upload")).alias("upload_id"), F.col("r.src_file").alias("src_file"), (-F.col("r.row")).alias("src_row"))
    rejected = errors.groupBy("upload_id", "src_row").agg(F.array_sort(F.collect_set("rule_code")).alias("rule_codes"))
    return records.join(rejected, ["upload_id", "src_row"]).select("client", "emp_key", "upload_id", "src_file", "src_row", "rule_codes")
