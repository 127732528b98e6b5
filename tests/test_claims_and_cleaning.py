"""Claims against cover, cleaned histories and corrections on small tables made up for the tests."""

import datetime as dt
import os
import random

import pytest
from rosterloom.operators.cleaning import clean_history, differing_copies
from rosterloom.operators.corrections import corrections_due
from rosterloom.operators.cover import claims_against_cover, merged_cover
from rosterloom.plans.corrections import write_by_client
from rosterloom.sources.tables import AUDIT_DDL, ERRORS_DDL, SHEET_ROWS_DDL, STAGING_DDL


def day(text):
    return dt.date.fromisoformat(text) if text else None


def staged_row(upload_id, emp_code, src_row=2, client="C1", file=None, start=None, end=None, name="Ann", cnic="1"):
    return (upload_id, client, emp_code, name, cnic, None, None, None, None, None, None, day(start), day(end),
            file or f"insurance/{client}/2024-01/{upload_id}.xlsx", src_row)


def sheet(name, rows, sheet_idx=0):
    return [(f"import/{name}", name.split("/")[0], sheet_idx, "any name", i + 1, [("text", v) if isinstance(v, str) else v or ("blank", None) for v in row])
            for i, row in enumerate(rows)]


def test_claims_get_one_verdict_each(spark):
    staged = spark.createDataFrame([
        staged_row(1, " e1", start="2024-01-01", end="2024-01-31"), staged_row(2, "E1 ", start="2024-02-01", end="2024-03-31"),
        *[staged_row(i, "E1", start="2024-02-10", end="2024-03-10") for i in range(3, 60)],  # sent again and again
        staged_row(1, "E2", 3, start="2024-05-01", end="2024-04-01"), staged_row(1, "E3", 4),
        staged_row(1, "E9", client="C2", start="2024-01-01", end="2024-12-31")], STAGING_DDL)
    head = ["NOTE", " claim_no", "Emp_Code", "CLAIM_DATE"]
    rows = spark.createDataFrame(sheet("C1/2024-05/a.xlsx", [
        head, ["", "K1", "e1 ", "2024-02-01"], ["", "K1", "E1", "2024-04-01"], [None] * 4, ["x", "K2", "", "2024-02-01"], ["x", None, "E1", "soon"],
        ["x", "K3", "E2", "2024-04-15"], ["x", "K4", "E3", ("date", "2024-04-15T00:00:00")], ["x", "K5", "E9", "2024-04-15"], ["x", "K6", "E1"]], 4)
        + sheet("C2/2024-05/b.xlsx", [head + ["CLAIM_DATE "], ["", "K7", "E9", "2024-02-01", "2024-02-01"]])
        + sheet("C2/2024-05/c.xlsx", [head, ["", "K8", "E9", "12/31/2024"]]), SHEET_ROWS_DDL)
    got = {(r.file_name[-6], r.src_row): (r.sheet_idx, r.inbox, r.claim_no, r.emp_key, r.claim_date, r.verdict)
           for r in claims_against_cover(rows, staged).collect()}
    assert got == {
        ("a", 2): (4, "C1", "K1", "E1", day("2024-02-01"), "COVERED"), ("a", 3): (4, "C1", "K1", "E1", day("2024-04-01"), "NOT_COVERED"),
        ("a", 5): (4, "C1", "K2", None, day("2024-02-01"), "NO_EMPLOYEE_CODE"), ("a", 6): (4, "C1", None, "E1", None, "NO_DATE"),
        ("a", 7): (4, "C1", "K3", "E2", day("2024-04-15"), "NOT_COVERED"), ("a", 8): (4, "C1", "K4", "E3", day("2024-04-15"), "NOT_COVERED"),
        ("a", 9): (4, "C1", "K5", "E9", day("2024-04-15"), "UNKNOWN_EMPLOYEE"), ("a", 10): (4, "C1", "K6", "E1", None, "NO_DATE"),
        ("c", 2): (0, "C2", "K8", "E9", day("2024-12-31"), "COVERED"),
    }


def test_merged_cover_holds_the_same_days(spark):
    rng, first = random.Random(7), dt.date(2024, 1, 1)
    periods = [(f"E{rng.randrange(6)}", a := rng.randrange(120), a + rng.randrange(-3, 15)) for _ in range(60)] + [("E7", 5, 2), ("E8", None, 4)]
    rows = [staged_row(i, e, start=a is not None and str(first + dt.timedelta(a)), end=str(first + dt.timedelta(b))) for i, (e, a, b) in enumerate(periods)]
    merged = merged_cover(spark.createDataFrame(rows, STAGING_DDL)).collect()
    days = {}
    for r in merged:
        own = days.setdefault(r.emp_key, [])
        if r.start:
            own.append(((r.start - first).days, (r.end - first).days))
    for e, own in days.items():
        expected = {d for x, a, b in periods if x == e and a is not None for d in range(a, b + 1)}
        assert {d for a, b in own for d in range(a, b + 1)} == expected
        own.sort()
        assert all(b + 1 < c for (_, b), (c, _) in zip(own, own[1:]))  # a gap between any two
    assert set(days) == {e for e, _, _ in periods} and days["E7"] == days["E8"] == []


@pytest.fixture
def doubled(spark):
    a, b = "insurance/C1/2024-01/a.xlsx", "insurance/C1/2024-02/b.xlsx"
    staged = spark.createDataFrame([
        staged_row(1, "E1", 2, file=a), staged_row(1, "E2", 3, file=a), staged_row(4, "E1", 2, file=a), staged_row(4, "E1", 2, file=a),
        staged_row(4, "E2", 3, file=a), staged_row(4, "E2", 3, file=a, name="Bea"), staged_row(4, None, 4, file=a, name=None),
        staged_row(4, None, 4, file=a, name=None), staged_row(2, "E7", 2, file=b), staged_row(3, "E8", 2, file=a.upper())], STAGING_DDL)
    at = dt.datetime(2024, 1, 1)
    audit = spark.createDataFrame([(i, "C1", a, "DONE", at, at, None) for i in (1, 2, 2, 4, 9)], AUDIT_DDL)
    errors = spark.createDataFrame([(1, 2, "E1", "X"), (4, 2, "E1", "X"), (4, 2, "E1", "X"), (9, 2, "E1", "X")], ERRORS_DDL)
    return staged, audit, errors


def test_cleaned_history(doubled):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    clean = clean_history(*doubled)
    assert [(r.upload_id, r.src_row, r.emp_name) for r in clean.staging.orderBy("upload_id", "src_row", "emp_name").collect()] == \
        [(2, 2, "Ann"), (3, 2, "Ann"), (4, 2, "Ann"), (4, 3, "Ann"), (4, 3, "Bea"), (4, 4, None)]
    assert sorted(r.upload_id for r in clean.audit.collect()) == [2, 2, 4, 9]
    assert sorted(r.upload_id for r in clean.errors.collect()) == [4, 9]
    assert [tuple(r) for r in differing_copies(clean.staging).collect()] == [(4, 3, 2, ["emp_name"])]
    again = clean_history(clean.staging, clean.audit, clean.errors)
    for part in ("staging", "audit", "errors"):
        assert rows(getattr(again, part)) == rows(getattr(clean, part))
    staged = doubled[0]
    assert clean.staging.select("src_file").distinct().count() == staged.select("src_file").distinct().count()


def test_corrections_go_to_their_client(spark, scratch_dir):
    staged = spark.createDataFrame([
        staged_row(1, "E1"), staged_row(2, "e1 ", 2), staged_row(2, "E1", 5), staged_row(2, "E1", 5),  # the record: upload 2, row 5
        staged_row(1, "E2", 3), staged_row(2, "E2", 3),  # rejected before, fine now
        staged_row(1, "E3", 4), staged_row(3, "E3", 4),  # upload 3 was never processed
        staged_row(3, "E4", 5), staged_row(4, "0012", client="007")], STAGING_DDL)
    at = dt.datetime(2024, 1, 1)
    audit = spark.createDataFrame([(i, "C1", "f", s, at, at, None) for i, s in [(1, "DONE"), (2, "FAILED"), (2, "DONE"), (3, "FAILED"), (4, "DONE")]], AUDIT_DDL)
    errors = spark.createDataFrame([(2, 5, "E1", "E305"), (2, 5, "E1", "E104"), (2, 5, "E1", "E104"), (2, 2, "E1", "E211"), (1, 3, "E2", "E104"),
                                    (1, 4, "E3", "E104"), (3, 4, "E3", "E211"), (3, 5, "E4", "E104"), (4, 2, "0012", "E420")], ERRORS_DDL)
    written = write_by_client(corrections_due(staged, audit, errors), scratch_dir + "/due")
    assert sorted(map(tuple, written.collect())) == [
        ("007", "0012", 4, "insurance/007/2024-01/4.xlsx", 2, ["E420"]), ("C1", "E1", 2, "insurance/C1/2024-01/2.xlsx", 5, ["E104", "E305"]),
        ("C1", "E3", 1, "insurance/C1/2024-01/1.xlsx", 4, ["E104"])]
    assert sorted(f for f in os.listdir(scratch_dir + "/due") if "=" in f) == ["client=007", "client=C1"]
    own = spark.read.parquet(scratch_dir + "/due/client=C1")
    assert {r.src_file.split("/")[1] for r in own.collect()} == {"C1"}


def test_both_ends_of_a_range_are_drawn(spark):
    from pyspark.sql import functions as F

    from rosterloom.functions.synthetic import random_date_between, random_digit_id, seeded_hash

    draws = spark.range(400).select(
        random_date_between(F.lit(day("2024-01-01")), F.lit(day("2024-01-04")), seeded_hash(1, "a", F.col("id"))).alias("date"),
        random_digit_id("P", 7, 10, seeded_hash(1, "b", F.col("id"))).alias("number"))
    dates, numbers = ({r[0]: r[1] for r in draws.groupBy(c).count().collect()} for c in draws.columns)
    assert set(dates) == {day(f"2024-01-0{i}") for i in range(1, 5)} and set(numbers) == {"P7", "P8", "P9", "P10"}
    assert min(*dates.values(), *numbers.values()) > 60
