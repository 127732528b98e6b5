"""Directory, accounts and pseudonyms on small tables made up for the tests."""

import datetime as dt
import hashlib
import hmac
import random
from collections import defaultdict

from rosterloom.operators.accounts import amounts_left_out, client_month_account
from rosterloom.operators.directory import member_directory
from rosterloom.operators.pseudonyms import pseudonymize_errors, pseudonymize_staging
from rosterloom.sources.tables import ERRORS_DDL, SHEET_ROWS_DDL, STAGING_DDL

COLUMNS = [c.split()[0] for c in STAGING_DDL.split(",")]


def staged_row(upload_id, emp_code, src_row=2, client="C1", **more):
    more |= {"upload_id": upload_id, "client_code": client, "emp_code": emp_code, "src_row": src_row, "src_file": f"insurance/{client}/2024-01/{upload_id}.xlsx"}
    return tuple(more.get(c) for c in COLUMNS)


def test_directory_keeps_what_older_rosters_said(spark):
    born, other = dt.date(1990, 1, 2), dt.date(1990, 2, 1)
    newest = staged_row(3, "e7", client="C2", emp_name="Ann B", cnic="3520212345671", gender="", email=" ", dob=other)
    rows = [staged_row(1, "E1", emp_name=" Ann ", cnic="35202-1234567-1", mobile_no="1", email="Ann@x.org", dob=born),
            staged_row(2, "E1 ", emp_name="Z", email="ANN@x.org ", passport_no=" ab1"), staged_row(2, "E1", emp_name="Ann A", gender="F"),
            newest, newest, staged_row(1, None, emp_name="nobody"), staged_row(9, "E2", 5)]
    got = {r.person_id: tuple(r)[1:] for r in member_directory(spark.createDataFrame(rows, STAGING_DDL)).collect()}
    assert got == {
        "C1|E1": ("Ann B", "3520212345671", "AB1", other, "F", "1", "ann@x.org", 2, ["C1", "C2"], ["dob"]),
        "C1|E2": (None, None, None, None, None, None, None, 1, ["C1"], [])}


def test_accounts_count_every_day_once(spark):
    rng, first = random.Random(3), dt.date(2023, 11, 20)
    rows, days = [], defaultdict(set)
    for i in range(80):
        client, employee, start = rng.choice(["C1", "C2"]), f"E{rng.randrange(9)}", first + dt.timedelta(rng.randrange(250))
        end = start + dt.timedelta(rng.choice([-3, 0, 3, 9, 40, 100]))
        rows.append(staged_row(i, employee, client=client, ins_start_date=start, ins_end_date=end))
        for d in range((end - start).days + 1):
            day = start + dt.timedelta(d)
            days[client, f"{day:%Y-%m}"].add((employee, day))
    rows.append(staged_row(99, "E1", client="C3", ins_start_date=dt.date(2024, 1, 31), ins_end_date=dt.date(9999, 12, 31)))

    def sheet(name, *lines):
        return [(f"import/C1/2024-01/{name}", "C1", 0, "any", i + 1, [v if isinstance(v, tuple) else ("text", v) for v in line]) for i, line in enumerate(lines)]

    def n(value):
        return "number", str(value)

    claims = ["CLAIM_NO", "claim_date", "AMOUNT", "Approved"]
    sheets = spark.createDataFrame(
        sheet("p.xlsx", ["Period", "TOTAL"], ["2024-01-15", n(100)], ["2024-01-20", n(50.5)], ["soon", n(7)], ["2024-01-20", "8"], ["2030-05-01", n(1)])
        + sheet("c.xlsx", claims, ["1", "2024-01-02", n(30), ("bool", "TRUE")], ["1", "2024-01-02", n(30), "YES"], ["2", "2024-01-02", n(9), "no"], ["3", "2024-01-02", n(9)])
        + sheet("d.xlsx", ["TOTAL"], [n(11)], [n(12)]), SHEET_ROWS_DDL)
    found = {(r.client, r.month): tuple(r)[2:] for r in client_month_account(sheets, spark.createDataFrame(rows, STAGING_DDL)).where("month < '2031'").collect()}
    endless = {k: found.pop(k) for k in list(found) if k[0] == "C3"}
    assert found.pop(("C1", "2030-05")) == (0, 0, 1.0, 0.0, 0.0)
    assert found.pop(("C1", "2024-01")) == (len({e for e, _ in days["C1", "2024-01"]}), len(days.pop(("C1", "2024-01"))), 150.5, 60.0, 60 / 150.5)
    assert found == {k: (len({e for e, _ in v}), len(v), 0.0, 0.0, None) for k, v in days.items()}
    assert len(endless) == 84 and endless["C3", "2024-01"][:2] == (1, 1) and endless["C3", "2024-02"][:2] == (1, 29)
    assert sorted(tuple(r)[2:] for r in amounts_left_out(sheets).collect()) == [("premium", "COLUMN", 2, 23.0), ("premium", "DATE", 1, 7.0)]


def test_pseudonyms_follow_people_without_naming_them(spark):
    secret, day = b"made up for this test", dt.date(2024, 1, 10)
    rows = [staged_row(1, "e1 ", emp_name="Ann", cnic="35202-1234567-1", dob=day, ins_start_date=day, ins_end_date=dt.date(2024, 3, 1), gender="F"),
            staged_row(2, "E1", emp_name=" ANN", cnic="3520212345671", ins_start_date=day), staged_row(2, None, 3, emp_name=" ", cnic="0000000000000", dob=day),
            staged_row(2, "", 4, dob=day), staged_row(1, "E1", client="C2", emp_name="E1")]
    rows.append(rows[0])
    staged = spark.createDataFrame(rows, STAGING_DDL)
    got = pseudonymize_staging(staged, secret).collect()
    a, b, c, d, e, again = got
    assert a == again and (a.emp_code, a.emp_name, a.cnic) == (b.emp_code, b.emp_name, b.cnic) and a.emp_code == e.emp_code != e.emp_name
    assert a.cnic == hmac.new(secret, b"cnic\x003520212345671", hashlib.sha256).hexdigest()[:32]
    assert (c.emp_code, c.emp_name, c.cnic, d.emp_code) == (None,) * 4 and c.dob == d.dob
    assert a.dob == a.ins_start_date == b.ins_start_date and (a.ins_end_date - a.dob).days == 51 and 1 <= (day - a.dob).days <= 365
    assert [(r.upload_id, r.client_code, r.gender, r.src_file, r.src_row) for r in got] == [(r[0], r[1], r[7], r[13], r[14]) for r in rows]
    assert pseudonymize_staging(staged, secret + b"!").first().cnic != a.cnic
    errors = spark.createDataFrame([(1, 2, " E1", "E104")], ERRORS_DDL)
    assert tuple(pseudonymize_errors(errors, secret).first()) == (1, 2, a.emp_code, "E104")
