"""Pipeline stages on documents whose ids are null or repeated; the texts are made up for these tests."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))


QUESTION = "which of these twelve made up words would a small river carry first"


def test_one_row_of_each_group_stays(spark, tables):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (7, prose(3)), (7, prose(3)), (7, prose(4)), (None, prose(5)),
            (9, prose(5)), (8, prose(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns
    expected = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(5))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_contaminated_rows_go_alone(spark, tables):
    rows = [(None, prose(1)), (None, prose(2) + " " + QUESTION), (7, prose(3)), (7, QUESTION + " " + prose(4))]
    kept = corpus_pipeline.decontaminate(spark, spark.createDataFrame(rows, "doc_id long, text string"), tables)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2]], key=str)
