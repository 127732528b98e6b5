"""Reproducible synthetic employee rosters of any size.

Every random draw is a seeded hash of (seed, field, row number), so a roster
is the same whatever the partitioning, and generation is one narrow stage
over ``spark.range`` with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranges of the generated roster (all inclusive).
DOB_RANGE = (_dt.date(1966, 1, 1), _dt.date(2002, 1, 1))
LATEST_JOIN = _dt.date(2024, 1, 1)
LATEST_COVER_START = _dt.date(2024, 6, 1)
MIN_AGE_AT_JOIN_DAYS = 8000
COVER_DAYS = 365
CNIC_PREFIX, CNIC_RANGE = "35202", (1_000_000, 9_999_999)
PASSPORT_PREFIX, PASSPORT_RANGE = "P", (10_000_000, 99_999_999)


def seeded_hash(seed: int, field: str, row: Column) -> Column:
    """A non-negative 60-bit integer from md5('seed:field:row')."""
    text = F.concat(F.lit(f"{seed}:{field}:"), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def random_date_between(lo: Column, hi: Column, h: Column) -> Column:
    """Uniform date in [lo, hi], both inclusive; bounds may differ per row.
    Reversed bounds are an error."""
    span = F.datediff(hi, lo)
    checked = F.when(span >= 0, span).otherwise(F.raise_error(F.lit("random_date_between: hi before lo")))
    return F.date_add(lo, F.pmod(h, checked.cast("long") + 1).cast("int"))


def random_digit_id(prefix: str, lo: int, hi: int, h: Column) -> Column:
    """``prefix`` followed by an integer in [lo, hi]; values may repeat."""
    return F.concat(F.lit(prefix), (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("string"))


def generate_employees(spark: SparkSession, n: int, seed: int = 1, client_code: str = "CLNT001") -> DataFrame:
    """Rows 1..n of a roster for one client with chained dates: birth in
    1966-01-01..2002-01-01, joining at least 8,000 days later and by
    2024-01-01, cover starting between joining and 2024-06-01 and ending
    365 days after it."""
    i = F.col("id")

    def d(day: _dt.date) -> Column:
        return F.lit(day).cast("date")

    dob = random_date_between(d(DOB_RANGE[0]), d(DOB_RANGE[1]), seeded_hash(seed, "dob", i))
    join = random_date_between(F.date_add(dob, MIN_AGE_AT_JOIN_DAYS), d(LATEST_JOIN), seeded_hash(seed, "join", i))
    start = random_date_between(join, d(LATEST_COVER_START), seeded_hash(seed, "start", i))
    return spark.range(1, n + 1).select(
        F.lit(client_code).alias("CLIENT_CODE"),
        F.format_string("EMP%05d", i).alias("EMP_CODE"),
        F.concat(F.lit("Employee_"), i.cast("string")).alias("EMP_NAME"),
        random_digit_id(CNIC_PREFIX, *CNIC_RANGE, seeded_hash(seed, "cnic", i)).alias("CNIC"),
        random_digit_id(PASSPORT_PREFIX, *PASSPORT_RANGE, seeded_hash(seed, "passport", i)).alias("PASSPORT_NO"),
        dob.alias("DOB"), join.alias("JOIN_DATE"), start.alias("INS_START_DATE"),
        F.date_add(start, COVER_DAYS).alias("INS_END_DATE"),
    )
