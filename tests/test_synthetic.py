"""The synthetic roster: ranges, formats and independence from partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from rosterloom.functions.synthetic import generate_employees


def test_ranges_and_formats(spark):
    df = generate_employees(spark, 20000, seed=3)
    bad = df.where(
        (F.col("DOB") < dt.date(1966, 1, 1)) | (F.col("DOB") > dt.date(2002, 1, 1))
        | (F.datediff("JOIN_DATE", "DOB") < 8000) | (F.col("JOIN_DATE") > dt.date(2024, 1, 1))
        | (F.col("INS_START_DATE") < F.col("JOIN_DATE")) | (F.col("INS_START_DATE") > dt.date(2024, 6, 1))
        | (F.datediff("INS_END_DATE", "INS_START_DATE") != 365)
        | ~F.col("CNIC").rlike(r"^35202[1-9]\d{6}$") | ~F.col("PASSPORT_NO").rlike(r"^P[1-9]\d{7}$")
    )
    assert bad.count() == 0
    first = df.orderBy("EMP_CODE").first()
    assert (first.EMP_CODE, first.EMP_NAME, first.CLIENT_CODE) == ("EMP00001", "Employee_1", "CLNT001")
    assert generate_employees(spark, 123456).where("EMP_CODE = 'EMP123456'").count() == 1


def test_same_rows_whatever_the_partitioning(spark):
    a = generate_employees(spark, 5000, seed=9)
    b = generate_employees(spark, 5000, seed=9).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert generate_employees(spark, 5000, seed=10).exceptAll(a).count() > 0
