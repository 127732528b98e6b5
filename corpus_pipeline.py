"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage
before kept, and returns them with the columns of ``documents``; the last
returns pieces of training sequences. ``labels`` and ``benchmark`` are read from
``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.decontamination import find_contamination
from rosterloom.llm.jobs import tokenizer_path
from rosterloom.llm.packing import pack_documents
from rosterloom.llm.quality import kept_documents
from rosterloom.llm.secret_scan import redact
from rosterloom.llm.simhash import near_duplicate_groups
from rosterloom.session import materialize
from rosterloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, of low quality or toxic; null and empty texts go too."""
    return kept_documents(docs, read_table(spark, tables_dir, "labels"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``_row``, written so that every read finds the same numbers.

    Ids can't tell rows apart: they may be null or repeated.
    """
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id, null ids last."""
    keyed = with_row_key(docs)
    # Ordered by id; the row's number decides between rows of one id.
    ranked = keyed.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("rank"), "text")
    first = near_duplicate_groups(ranked, id_col="rank").where("rank._row = component_id._row").select("rank._row")
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item; null and empty texts repeat nothing."""
    keyed = with_row_key(docs)
    found = find_contamination(keyed, read_table(spark, tables_dir, "benchmark"), id_col="_row")
    return keyed.join(found.where("n_hit > 0").select("_row"), "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts by a mark; null and empty texts stay as they are."""
    return docs.withColumn("text", redact("text")) \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096; a null or empty text is its end token alone."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
