"""The file-arrival log: at-least-once records of files landing in inboxes.

Every report first reduces the log to one row per file with a partial
aggregate, so repeated and late records of a file are merged map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down; exact on
    timestamps without time zone."""
    return F.floor(
        F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)
    ).cast("bigint")


def arrival_files(arrivals: DataFrame) -> DataFrame:
    """One row per file: inbox, byte_size, received_ts, first_logged_ts,
    times_logged and lag_seconds (first log minus landing, whole seconds)."""
    g = arrivals.groupBy("file_name").agg(
        F.first("inbox").alias("inbox"),
        F.first("byte_size").alias("byte_size"),
        F.min("received_ts").alias("received_ts"),
        F.min("logged_ts").alias("first_logged_ts"),
        F.count(F.lit(1)).alias("times_logged"),
    )
    return g.withColumn("lag_seconds", seconds_between(F.col("received_ts"), F.col("first_logged_ts")))


def unreadable_files(arrivals: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Logged files that yield no sheet rows: EMPTY_FILE (0 bytes) or UNREADABLE.

    Columns: file_name, inbox, byte_size, received_ts, reason.
    """
    files = arrival_files(arrivals)
    decoded = sheet_rows.select("file_name").distinct()
    return files.join(decoded, "file_name", "left_anti").select(
        "file_name", "inbox", "byte_size", "received_ts",
        F.when(F.col("byte_size") == 0, F.lit("EMPTY_FILE")).otherwise(F.lit("UNREADABLE")).alias("reason"),
    )


def late_arrivals(arrivals: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Files first logged more than ``limit_seconds`` after they landed.

    Columns: file_name, inbox, received_ts, first_logged_ts, delay_seconds.
    """
    return arrival_files(arrivals).where(F.col("lag_seconds") > limit_seconds).select(
        "file_name", "inbox", "received_ts", "first_logged_ts", F.col("lag_seconds").alias("delay_seconds")
    )
