"""Rejection model over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.operators.rejection_model import fit_and_score, labelled_rows
from rosterloom.sources.tables import STAGED_UPLOADS, UPLOAD_AUDIT, UPLOAD_ERRORS, read_table
from rosterloom.session import materialize


def run_predict_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """Train on processed uploads with even ids; score those with odd ids."""
    labelled = labelled_rows(
        read_table(spark, folder, STAGED_UPLOADS), read_table(spark, folder, UPLOAD_AUDIT),
        read_table(spark, folder, UPLOAD_ERRORS),
    ).transform(materialize)
    return fit_and_score(labelled).select("upload_id", "src_row", "p_reject")
