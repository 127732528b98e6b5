"""Jobs that apply each operator to the tables of one folder.

Each takes (spark, tables_dir), reads ``documents``, ``benchmark``, ``labels``
or ``pages`` whole and returns a digest of the operator's result per row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.decontamination import find_contamination
from rosterloom.llm.html_text import extract_text
from rosterloom.llm.lattice_lm import score_documents
from rosterloom.llm.license_scan import find_licenses
from rosterloom.llm.license_templates import TEMPLATES
from rosterloom.llm.packing import pack_documents
from rosterloom.llm.quality import judge_quality
from rosterloom.llm.secret_scan import RULES, secret_spans
from rosterloom.llm.simhash import near_duplicate_groups
from rosterloom.llm.substring_dedup import remove_repeats
from rosterloom.llm.token_alignment import add_link_counts, align_tokenizers, count_links
from rosterloom.llm.token_counts import count_tokens, tokens_of
from rosterloom.llm.url_filter import judge_urls
from rosterloom.session import materialize
from rosterloom.sources.tables import read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages of 10 words, and of which items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near copies."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the checksum stands for each piece's ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of the basic kinds."""
    basic = [r.kind for r in RULES[:3]]
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("spans"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of 20 words, and a digest of the rest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"))


#: Host, path and verdict of the rules for web pages.
URL_RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS rules(host, path, verdict)"""


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), spark.sql(URL_RULES)) \
        .select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return read_table(spark, tables_dir, "pages").select("page_id", "url", extract_text("html").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def licenses_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of each document and the best match among them."""
    templates = spark.range(1).select(F.inline(F.array(
        *(F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in TEMPLATES))))
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["score"], x["license"])))
    return find_licenses(read_table(spark, tables_dir, "documents"), templates).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"),
        F.concat_ws(",", F.transform("licenses", lambda x: x["license"])).alias("licenses"),
        best["license"].alias("best_license"), best["score"].alias("best_score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, tables_dir, "documents"), held_out,
                           tokenizer_path("piece_bpe_32k.model"))


#: Tokens that a training sequence has room for.
TOKEN_LIMIT = 1024


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the limit."""
    docs = read_table(spark, tables_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = count_tokens(docs.select(F.struct("doc_id", n_bytes).alias("doc"), "text"), tokenizer_path("byte_bpe_50k.json"), id_col="doc")
    n_tokens = tokens_of("prefix_tokens").cast("long")
    return counted.select("doc.*", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how usual its pairs of tokens are in all documents."""
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return add_link_counts(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
