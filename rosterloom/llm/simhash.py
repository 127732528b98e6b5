"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.components import connected_components
from rosterloom.llm.words import utf8
from rosterloom.session import materialize, ship_rosterloom

SEED = 42
#: More blocks mean longer join keys, so fewer chance meetings, but more keys.
BLOCKS = 6


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 4096):  # a long text's bits are counted piece by piece
        votes += np.unpackbits(hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII blanks, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; one without words (or null)
    gives 0.
    """
    ship_rosterloom(SparkSession.active())

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle) for t in utf8(texts)], pa.int64())

    return prints(text)


def block_masks(bits: int, blocks: int = BLOCKS) -> list[int]:
    """Masks of which at least one is free of any ``bits`` differing bits.

    Cut into ``blocks`` blocks, two fingerprints that differ in at most ``bits``
    bits agree on all but at most ``bits`` blocks; each mask leaves out one
    choice of that many blocks.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(block, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs (a, b) of the distinct values in column ``print`` that differ in 1 to ``bits`` bits."""
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("kept"))
                      for i, m in enumerate(block_masks(bits, max(BLOCKS, bits + 1)))))
    keyed = prints.select("print", F.explode(masks).alias("block"))
    a, b = keyed.select(F.col("print").alias("a"), "block"), keyed.select(F.col("print").alias("b"), "block")
    return a.join(b, "block").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)) \
        .select("a", "b").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, bits: int = 2, *, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Documents grouped by fingerprints that differ in at most ``bits`` bits, transitively.

    Columns: ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest
    id in the document's group. One row per input row; documents without words
    share fingerprint 0 and so one group. Copies are reduced to their
    distinct fingerprint before any join, so a text that a third of all
    documents repeat takes part once. Null ids never name a group that has others.
    """
    printed = materialize(documents.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("print")))
    distinct = printed.groupBy("print").agg(F.min("id").alias("id"))
    groups = connected_components(close_pairs(distinct, bits), "a", "b")
    # Only linked fingerprints have a group; any other stands for itself.
    labelled = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", "id", F.coalesce("component", "print").alias("component"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    names = labelled.join(least, "component").select("print", "component_id")
    return printed.join(names, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
