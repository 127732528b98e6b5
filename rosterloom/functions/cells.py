"""Cell values and header names as Spark column expressions.

A sheet row is ``cells: array<struct<kind, value>>``; ``kind`` is one of
blank, number, date, bool, text or error. Everything here stays JVM-side
(higher-order array functions, regular expressions), so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a spreadsheet reader treats as a missing value (compared exactly).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>"]

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind (a plain
    character trim, no regular expression)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_missing_token(col: Column) -> Column:
    """True for missing-value text; a text cell without any value counts as empty."""
    return col.isNull() | col.isin(MISSING_TOKENS)


def cell_text(cell: Column) -> Column:
    """The text a cell loads as: null for blank and error cells and for
    missing-value tokens, else the value exactly as written."""
    return (
        F.when(cell.isNull(), F.lit(None).cast("string"))
        .when(cell["kind"].isin("blank", "error"), F.lit(None).cast("string"))
        .when(is_missing_token(cell["value"]), F.lit(None).cast("string"))
        .otherwise(cell["value"])
    )


def is_nonblank(cell: Column) -> Column:
    return cell["kind"] != F.lit("blank")


def row_has_content(cells: Column) -> Column:
    """True when at least one cell of the row is not blank."""
    return F.exists(cells, is_nonblank)


def header_raw(cells: Column) -> Column:
    """Header cell values; a blank header cell gives null."""
    return F.transform(cells, lambda c: F.when(c["kind"] == "blank", F.lit(None).cast("string")).otherwise(c["value"]))


def normalize_name(raw: Column) -> Column:
    """Strip outer white space and upper-case; idempotent."""
    return F.upper(strip_ws(raw))


def header_names(cells: Column) -> Column:
    """Column names of a header row, position by position.

    An exact repeat of an earlier raw header gets ``.1``, ``.2`` ... appended
    in order; the result is then stripped and upper-cased. A blank header is
    named ``UNNAMED: <position>``. Array-level work only: no explode and no
    shuffle, so it is applied per sheet wherever the header row is.
    """
    raws = header_raw(cells)

    def name_at(x: Column, i: Column) -> Column:
        repeats = F.size(F.filter(F.slice(raws, F.lit(1), i), lambda y: y == x))
        suffixed = F.when(repeats > 0, F.concat(x, F.lit("."), repeats.cast("string"))).otherwise(x)
        return F.when(x.isNull(), F.concat(F.lit("UNNAMED: "), i.cast("string"))).otherwise(normalize_name(suffixed))

    return F.transform(raws, name_at)


def position_of(names: Column, *candidates: str) -> Column:
    """1-based position of the first candidate name present, 0 when none is."""
    pos = F.array_position(names, candidates[0]).cast("int")
    for other in candidates[1:]:
        alt = F.array_position(names, other).cast("int")
        pos = F.when(pos > 0, pos).otherwise(alt)
    return pos


def cell_at(cells: Column, pos: Column) -> Column:
    """Cell at a 1-based position, null when absent or past a short row's end."""
    return F.when((pos > 0) & (pos <= F.size(cells)), F.try_element_at(cells, pos))


def path_segment(path: Column, index: int) -> Column:
    """0-based '/'-separated segment of a path, null when absent."""
    return F.try_element_at(F.split(path, "/"), F.lit(index + 1))
