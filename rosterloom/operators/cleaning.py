"""A staging history without double counting.

Loading a file twice stages it as two uploads, and an append that was repeated
stages its rows twice. Which uploads survive is decided once, from the staged
rows, and applied to the staging table and both logs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class CleanHistory:
    staging: DataFrame
    audit: DataFrame
    errors: DataFrame


def clean_history(staged: DataFrame, audit: DataFrame, errors: DataFrame) -> CleanHistory:
    """Only the last load of each file, no row twice, and logs to match.

    A staged row stays if no later upload has its file. An upload of which
    nothing stays is superseded, and its log rows go; those of uploads that were
    never staged stay. Equal staged rows and equal error rows stay once; rows
    that share their place but differ all stay.
    """
    # One row per upload and file: far fewer than staged rows.
    loads = staged.select("src_file", "upload_id").distinct()
    last = loads.groupBy("src_file").agg(F.max("upload_id").alias("upload_id"))
    keeps = last.select("upload_id").distinct()
    superseded = loads.select("upload_id").distinct().join(keeps, "upload_id", "left_anti")
    named = last.select(F.col("src_file").alias("_file"), F.col("upload_id").alias("_last"))
    kept = staged.join(named, F.col("src_file").eqNullSafe(F.col("_file")) & (F.col("upload_id") == F.col("_last")), "left_semi")
    return CleanHistory(kept.distinct(), audit.join(superseded, "upload_id", "left_anti"),
                        errors.join(superseded, "upload_id", "left_anti").distinct())


def differing_copies(staged: DataFrame) -> DataFrame:
    """Places that hold several different rows: upload_id, src_row, copies, and ``columns``, the names of those that differ."""
    others = [c for c in staged.columns if c not in ("upload_id", "src_row")]
    differs = [F.when((F.min(c) != F.max(c)) | F.max(F.col(c).isNull()) & F.max(F.col(c).isNotNull()), F.lit(c)) for c in others]
    return staged.distinct().groupBy("upload_id", "src_row").agg(
        F.count("*").alias("copies"), F.array_compact(F.array(*differs)).alias("columns")).where("copies > 1")
