"""Sheet-level views of decoded workbook rows: headers and data-row extents.

``sheet_rows`` holds one row per sheet row (row 1 is the header). The
summaries below are one small row per sheet, computed with a partial
(map-side) aggregate, and are joined back to the data rows; adaptive
execution broadcasts them when their measured size is small and otherwise
uses a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.cells import header_names, header_raw, row_has_content


def sheet_summaries(sheet_rows: DataFrame) -> DataFrame:
    """One row per (file_name, sheet_idx).

    sheet_name; header_cells (row 1, empty when absent); names (normalised
    headers); last_row (last row after the header with a non-blank cell, null
    when there is none).
    """
    # The extent is a hash aggregate with a numeric buffer (no sort of the
    # rows); the header is read from row 1 alone and joined on, one row each.
    extent = sheet_rows.groupBy("file_name", "sheet_idx", "sheet_name").agg(
        F.max(F.when((F.col("src_row") > 1) & row_has_content(F.col("cells")), F.col("src_row"))).alias("last_row"),
    )
    header = sheet_rows.where(F.col("src_row") == 1).select("file_name", "sheet_idx", F.col("cells").alias("header_cells"))
    g = extent.join(header, ["file_name", "sheet_idx"], "left")
    return g.withColumn("header_cells", F.coalesce("header_cells", F.array().cast("array<struct<kind:string,value:string>>"))) \
            .withColumn("names", header_names(F.col("header_cells")))


def data_rows(sheet_rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Rows 2 .. last_row of every sheet, with the sheet's header names.

    Inner empty rows stay; trailing blank rows are dropped.
    """
    s = summaries.where(F.col("last_row").isNotNull()).select("file_name", "sheet_idx", "names", "last_row")
    rows = sheet_rows.where(F.col("src_row") > 1)
    return (
        rows.join(s, ["file_name", "sheet_idx"])
        .where(F.col("src_row") <= F.col("last_row"))
        .drop("last_row")
    )


def normalize_headers(sheet_rows: DataFrame) -> DataFrame:
    """Every header cell with the column name it becomes.

    Columns: file_name, sheet_idx, position (0-based), raw, name.
    """
    h = sheet_rows.where(F.col("src_row") == 1).select(
        "file_name", "sheet_idx", header_raw(F.col("cells")).alias("raws"), header_names(F.col("cells")).alias("names"),
    )
    # posexplode_outer keeps the optimizer from re-deriving the names for an
    # inferred non-empty filter; rows of empty header rows are dropped after.
    ex = h.select("file_name", "sheet_idx", "raws", F.posexplode_outer("names").alias("position", "name")) \
        .where(F.col("position").isNotNull())
    return ex.select(
        "file_name", "sheet_idx", F.col("position").cast("int").alias("position"),
        F.try_element_at("raws", (F.col("position") + 1).cast("int")).alias("raw"), "name",
    )


def header_collisions(sheet_rows: DataFrame) -> DataFrame:
    """Names that two or more header positions of one sheet collapse to.

    Columns: file_name, sheet_idx, name, positions (ascending).
    """
    return (
        normalize_headers(sheet_rows)
        .groupBy("file_name", "sheet_idx", "name")
        .agg(F.array_sort(F.collect_list("position")).alias("positions"))
        .where(F.size("positions") >= 2)
    )


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """Normalised header names per sheet, read from row 1 only (the filter
    reaches the Parquet scan). Columns: file_name, sheet_idx, names."""
    return sheet_rows.where(F.col("src_row") == 1).select(
        "file_name", "sheet_idx", header_names(F.col("cells")).alias("names")
    )


def data_cells(sheet_rows: DataFrame, cell_filter=None) -> DataFrame:
    """One row per cell of every row after the header, with the normalised
    header at its position (null past the header row's end).

    ``cell_filter`` (a predicate on the exploded ``kind``/``value`` columns)
    is applied before the join to the header names, so a report on rare
    cells shuffles only those cells.

    Columns: file_name, sheet_idx, src_row, position (0-based), kind, value, header.
    """
    exploded = sheet_rows.where(F.col("src_row") > 1).select(
        "file_name", "sheet_idx", "src_row", F.posexplode("cells").alias("position", "cell")
    ).select(
        "file_name", "sheet_idx", "src_row", F.col("position").cast("int").alias("position"),
        F.col("cell.kind").alias("kind"), F.col("cell.value").alias("value"),
    )
    if cell_filter is not None:
        exploded = exploded.where(cell_filter)
    return exploded.join(header_rows(sheet_rows), ["file_name", "sheet_idx"], "left").select(
        "file_name", "sheet_idx", "src_row", "position", "kind", "value",
        F.try_element_at("names", (F.col("position") + 1).cast("int")).alias("header"),
    )
