"""Sampling, approximate statistics and distributed numbering."""

from pyspark.sql import functions as F

from sample_data import data_dir
from rosterloom.functions.keys import client_of, cnic_key
from rosterloom.operators.uploads import approx_age_quantiles, approx_distinct_cnic_per_client, review_sample_per_upload
from rosterloom.sources.tables import STAGED_UPLOADS, read_table


def test_review_sample(spark):
    staged = read_table(spark, data_dir("odd"), STAGED_UPLOADS)
    a = review_sample_per_upload(staged, k=20, seed=4)
    b = review_sample_per_upload(staged.repartition(5), k=20, seed=4)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {r.upload_id: r.m for r in staged.groupBy("upload_id").agg(F.countDistinct("src_row").alias("m")).collect()}
    got = {r.upload_id: r.n for r in a.groupBy("upload_id").agg(F.countDistinct("src_row").alias("n")).collect()}
    assert got == {u: min(20, m) for u, m in sizes.items()}
    assert a.join(staged, ["upload_id", "src_row"], "left_anti").count() == 0
    c = review_sample_per_upload(staged, k=20, seed=5)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_approximations_within_tolerance(spark):
    staged = read_table(spark, data_dir("sf0.01"), STAGED_UPLOADS)
    exact = {r.client: r.n for r in staged.select(client_of(F.col("src_file")).alias("client"),
                                                  cnic_key(F.col("cnic")).alias("k")).where("k is not null")
             .groupBy("client").agg(F.countDistinct("k").alias("n")).collect()}
    for r in approx_distinct_cnic_per_client(staged).collect():
        assert abs(r.distinct_cnic - exact[r.client]) <= 0.05 * exact[r.client]
    ages = staged.where("join_date is not null and dob is not null").select(
        client_of(F.col("src_file")).alias("client"), F.datediff("join_date", "dob").alias("age"))
    per_client = {}
    for r in ages.collect():
        per_client.setdefault(r.client, []).append(r.age)
    for r in approx_age_quantiles(staged).collect():
        values = sorted(per_client[r.client])
        assert r.ages == len(values)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            want = next(v for i, v in enumerate(values) if i + 1 >= q * len(values))
            assert abs(got - want) <= 0.02 * abs(want)
