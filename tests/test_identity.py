"""Pairwise and grouping reports against brute-force versions on small
invented staging tables (all names and numbers are made up for the test)."""

import datetime as dt
import itertools
import random

from rosterloom.operators.identity import cover_overlap_conflicts, fuzzy_duplicate_employees, person_clusters
from rosterloom.sources.tables import STAGING_DDL


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def row(upload, client, code, name=None, cnic=None, dob=None, start=None, end=None, passport=None, email=None, src_row=2):
    return (upload, client, code, name, cnic, passport, dob, None, None, email, None, start, end,
            f"insurance/{client}/2024-01/f{upload}.xlsx", src_row)


def test_fuzzy_matches_brute_force(spark):
    rnd = random.Random(5)
    alphabet = "abcdeé ñ"
    dob = dt.date(1990, 1, 1)
    names = ["", "a", "ab", "abc", "abd", "ba", "anna maria", "anna marie", "ana maria", "xyz", "ŞAHİN", "şahin",
             "  Anna   Maria ", "a" * 30, "a" * 28 + "bb", "a" * 29]
    names += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(60)]
    rows = [row(1, "C1", f"E{i:03d}", n, dob=dob if i % 7 else dt.date(1991, 1, 1), src_row=i + 2)
            for i, n in enumerate(names)]
    staged = spark.createDataFrame(rows, STAGING_DDL)
    got = {(r.emp_a, r.emp_b, r.distance) for r in fuzzy_duplicate_employees(staged).collect()}
    forms = [(f"E{i:03d}", " ".join(n.lower().split()) if n.strip() else n.lower().strip(),
              dob if i % 7 else dt.date(1991, 1, 1)) for i, n in enumerate(names)]
    want = set()
    for (ea, na, da), (eb, nb, db) in itertools.combinations(forms, 2):
        if da == db and lev(na, nb) <= 2:
            want.add((min(ea, eb), max(ea, eb), lev(na, nb)))
    assert got == want


def test_person_clusters_match_union_find(spark):
    rows = [
        row(1, "C1", "E1", cnic="3520212345671"), row(1, "C1", "E2", passport=" ab123 "),
        row(2, "C2", "X1", passport="AB123", email="p@x.test"), row(3, "C3", "Y1", email=" P@X.TEST"),
        row(3, "C3", "Y2", cnic="35202-1234567-1"), row(3, "C3", "Y3", cnic="0000000000000"),
        row(3, "C3", "Y4", cnic="0000000000000"), row(4, "C4", "Z1", email=""), row(4, "C4", "Z2", email=""),
        row(4, "C4", "Z3"),
    ]
    staged = spark.createDataFrame(rows, STAGING_DDL)
    got = {(r.client, r.emp_key): (r.person_id, r.group_size) for r in person_clusters(staged).collect()}
    # {E1, Y2} share an identity number; {E2, X1, Y1} a passport, then an email.
    assert got[("C1", "E1")] == ("C1|E1", 2) and got[("C3", "Y2")] == ("C1|E1", 2)
    g2 = ("C1|E2", 3)
    assert got[("C1", "E2")] == g2 and got[("C2", "X1")] == g2 and got[("C3", "Y1")] == g2
    for k in [("C3", "Y3"), ("C3", "Y4"), ("C4", "Z1"), ("C4", "Z2"), ("C4", "Z3")]:
        assert got[k] == (f"{k[0]}|{k[1]}", 1)


def test_cover_overlap_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(80):
        start = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 500))
        end = start + dt.timedelta(days=rnd.choice([-5, 0, 1, 30, 365, 400]))
        rows.append(row(1 + i % 3, f"C{i % 4}", f"E{i}", cnic=f"35202{rnd.randint(0, 3):08d}",
                        start=start, end=end, src_row=i + 2))
    staged = spark.createDataFrame(rows, STAGING_DDL)
    got = {(r.client_a, r.emp_a, r.client_b, r.emp_b, r.overlap_days) for r in cover_overlap_conflicts(staged).collect()}
    recs = [(r[1], r[2], r[4], r[11], r[12]) for r in rows if r[11] <= r[12]]
    want = set()
    for a, b in itertools.permutations(recs, 2):
        if a[2] == b[2] and (a[0], a[1]) < (b[0], b[1]):
            lo, hi = max(a[3], b[3]), min(a[4], b[4])
            if lo <= hi:
                want.add((a[0], a[1], b[0], b[1], (hi - lo).days + 1))
    assert got == want
