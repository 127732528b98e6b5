"""Insurance cover as merged periods, and claims checked against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.cells import cell_at, cell_text, position_of, row_has_content
from rosterloom.functions.dates import add_coerced_date
from rosterloom.functions.keys import emp_key
from rosterloom.operators.history import keyed
from rosterloom.operators.imports import import_rows
from rosterloom.operators.sheets import header_rows

CLAIM_HEADERS = ["CLAIM_NO", "EMP_CODE", "CLAIM_DATE"]


def merged_cover(staged: DataFrame) -> DataFrame:
    """Each employee's cover as periods that neither overlap nor touch.

    Columns: client, emp_key, start, end (both insured). A period that ends
    before it starts, or lacks an end, covers nothing; an employee without cover
    has one row of nulls. An employee's rows are reduced to one per start date
    before they meet, so repeated uploads of a roster cost nothing.
    """
    valid = F.col("ins_start_date") <= F.col("ins_end_date")
    by_start = keyed(staged).groupBy("client", "emp_key", F.when(valid, F.col("ins_start_date")).alias("start")).agg(
        F.max(F.when(valid, F.col("ins_end_date"))).alias("end"))
    employee = Window.partitionBy("client", "emp_key").orderBy("start")
    covered_until = F.max("end").over(employee.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.date_add(covered_until, 1), F.lit(True))
    numbered = by_start.withColumn("begins", begins).withColumn(
        "period", F.sum(F.col("begins").cast("int")).over(employee.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("client", "emp_key", "period").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    # The row without dates is only needed where it is an employee's sole one.
    return periods.withColumn("periods", F.count("start").over(Window.partitionBy("client", "emp_key"))) \
        .where(F.col("start").isNotNull() | (F.col("periods") == 0)).select("client", "emp_key", "start", "end")


def once_each(names: Column, headers: list[str]) -> Column:
    """Whether each of the headers occurs exactly once among a sheet's names."""
    found = F.lit(True)
    for h in headers:
        found = found & (F.size(names) - F.size(F.array_remove(names, h)) == 1)
    return found


def import_rows_with(sheet_rows: DataFrame, headers: list[str]) -> DataFrame:
    """Non-blank rows of the imported sheets that have all these headers, whatever the sheets are called.

    Columns: file_name, sheet_idx, src_row, inbox, cells, names.
    """
    rows = import_rows(sheet_rows)
    sheets = header_rows(rows).where(once_each(F.col("names"), headers))
    filled = rows.where((F.col("src_row") > 1) & row_has_content(F.col("cells")))
    return filled.join(sheets, ["file_name", "sheet_idx"]).select("file_name", "sheet_idx", "src_row", "inbox", "cells", "names")


def claims(sheet_rows: DataFrame) -> DataFrame:
    """Every claim in the imported workbooks: file_name, sheet_idx, src_row, inbox, claim_no, emp_key, claim_date."""
    def cell(header: str) -> Column:
        return cell_at(F.col("cells"), position_of(F.col("names"), header))

    rows = import_rows_with(sheet_rows, CLAIM_HEADERS).select(
        "file_name", "sheet_idx", "src_row", "inbox", cell_text(cell("CLAIM_NO")).alias("claim_no"),
        emp_key(cell_text(cell("EMP_CODE"))).alias("emp_key"), cell("CLAIM_DATE").alias("cell"))
    return add_coerced_date(rows, F.col("cell"), "claim_date", with_form=False).drop("cell")


def claims_against_cover(sheet_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Whether each claimant was insured on the claim date, by the cover of any upload.

    Columns: those of ``claims`` and verdict: NO_EMPLOYEE_CODE, NO_DATE,
    UNKNOWN_EMPLOYEE, COVERED or NOT_COVERED. A claim meets one row, its
    claimant's, which holds the merged periods of cover.
    """
    covered = merged_cover(staged).groupBy(F.col("client").alias("inbox"), "emp_key").agg(
        F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", "end"))).alias("periods"))
    date = F.col("claim_date")
    verdict = (
        F.when(F.col("emp_key").isNull(), "NO_EMPLOYEE_CODE").when(date.isNull(), "NO_DATE")
        .when(F.col("periods").isNull(), "UNKNOWN_EMPLOYEE")
        .when(F.exists("periods", lambda p: date.between(p["start"], p["end"])), "COVERED").otherwise("NOT_COVERED")
    )
    return claims(sheet_rows).join(covered, ["inbox", "emp_key"], "left").select(
        "file_name", F.col("sheet_idx").cast("int").alias("sheet_idx"), "src_row", "inbox", "claim_no", "emp_key", "claim_date",
        verdict.alias("verdict"))
