"""Header normalisation and collision detection."""

from hypothesis import given, settings, strategies as st

from rosterloom.operators.sheets import header_collisions, normalize_headers

SHEET_DDL = "file_name string, inbox string, sheet_idx int, sheet_name string, src_row bigint, " \
            "cells array<struct<kind:string,value:string>>"


def _sheet(spark, header):
    cells = [("blank", None) if h is None else ("text", h) for h in header]
    return spark.createDataFrame([("f.xlsx", "C", 0, "S", 1, cells), ("f.xlsx", "C", 0, "S", 2, [("text", "x")])],
                                 SHEET_DDL)


def test_names(spark):
    header = [" cnic ", "Emp Name", "a", "A ", None, "X", "X", "　tab\t"]
    got = [(r.position, r.raw, r.name) for r in normalize_headers(_sheet(spark, header)).orderBy("position").collect()]
    assert [g[2] for g in got] == ["CNIC", "EMP NAME", "A", "A", "UNNAMED: 4", "X", "X.1", "TAB"]
    assert got[4][1] is None and got[6][1] == "X"


def test_collisions(spark):
    header = [" cnic ", "Emp Name", "a", "A ", None, "X", "X"]
    got = [(r.name, list(r.positions)) for r in header_collisions(_sheet(spark, header)).collect()]
    assert got == [("A", [2, 3])]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=6)), min_size=1, max_size=6))
def test_idempotent(spark, header):
    names = [r.name for r in normalize_headers(_sheet(spark, header)).orderBy("position").collect()]
    again = [r.name for r in normalize_headers(_sheet(spark, names)).orderBy("position").collect()]
    # Normalising the names again changes nothing except exact repeats, which
    # the first pass already made distinct.
    assert again == names or len(set(names)) < len(names)
