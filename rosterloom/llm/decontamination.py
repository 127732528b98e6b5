"""Find benchmark passages inside training documents by winnowing.

A window is ``window`` consecutive words. Of the k-gram hashes inside each
window only the smallest is kept as its fingerprint, so two texts that share a
window always share a fingerprint. Document windows whose fingerprint also
occurs in the benchmark are compared word for word, and adjoining hits grow
into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.words import ALPHANUMERIC, BLOCK_BYTES, Words, blocks, split, utf8, window_hashes
from rosterloom.session import ship_rosterloom

K_GRAM = 5
#: Bits of the fixed-size filter over the benchmark's fingerprints. It only
#: spares work: whatever it lets through by chance fails the join.
FILTER_BITS = 24

_WINDOWS = "row long, n_words long, windows array<struct<start:int,length:int,fingerprint:long,words:string>>"
_WINDOW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()),
                                   ("fingerprint", pa.int64()), ("words", pa.string())]))


def fingerprints(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every window of ``window`` words."""
    first = words.runs(window)
    k = min(K_GRAM, window)
    grams = window_hashes(hashes, np.arange(len(hashes) - k + 1), np.arange(k, len(hashes) + 1)) \
        if len(hashes) >= k else np.zeros(0, np.uint64)
    least = grams[first]
    for shift in range(1, window - k + 1):
        least = np.minimum(least, grams[first + shift])
    return first, least.view(np.int64)


def _windows(batches: Iterator[pa.RecordBatch], window: int, lengths: list[int] | None,
             bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Windows of each text. Without ``lengths``: those of a benchmark item, which is one
    window if it has fewer words. With them: windows of these lengths that pass the filter."""
    for batch in batches:
        rows, texts = batch.column(0), [t.lower() for t in utf8(batch.column(1))]
        for part in blocks(texts, BLOCK_BYTES // 4):  # a window takes dozens of bytes for each byte of text
            words = split(texts[part], ALPHANUMERIC)
            hashes, counts = words.hashes(), np.diff(words.bounds)
            found = []
            for length in lengths or range(1, window + 1):
                first, prints = fingerprints(words, hashes, length)
                if bits is not None:
                    slot = prints.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                    keep = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                elif length < window:
                    keep = np.repeat(counts, counts)[first] == length
                else:
                    keep = slice(None)
                found.append((first[keep], np.full(len(first[keep]), length), prints[keep]))
            first, length, prints = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(first, kind="stable")
            first, length, prints = first[order], length[order], prints[order]
            text = np.searchsorted(words.bounds, first, side="right") - 1
            joined = [b" ".join(words.data[a:b].translate(_BLANKED).split())
                      for a, b in zip(words.start[first], words.end[first + length - 1])]
            values = pa.StructArray.from_arrays(
                [pa.array((first - words.bounds[text]).astype(np.int32)), pa.array(length.astype(np.int32)),
                 pa.array(prints), pa.array(joined, pa.binary()).cast(pa.string())], fields=list(_WINDOW_TYPE.value_type))
            offsets = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows[part.start:part.stop], pa.array(counts.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), values).cast(_WINDOW_TYPE)],
                names=["row", "n_words", "windows"])


_BLANKED = bytes(b if ALPHANUMERIC[b] else 0x20 for b in range(256))


def _filter_of(item_windows: DataFrame) -> np.ndarray:
    """The leading bits of all benchmark fingerprints as a bitmap of fixed size."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    parts = item_windows.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63))")).alias("set"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found = parts.toArrow()
    bits[found["at"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    return bits


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, *, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased. An item of fewer than ``window`` words is one window; an item
    without words, or a null text, has none. Every row of ``documents`` gives
    one row, repeated and null ids included:

    * ``id_col``; ``n_words``: words of the document;
    * ``n_hit``: words inside any benchmark window;
    * ``items``: ids of the items with such windows, as sorted strings; a null id is an empty one;
    * ``spans``: the hit words as maximal ``(start, end)`` word ranges.
    """
    spark = documents.sparkSession
    ship_rosterloom(spark)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    item_windows = items.mapInArrow(lambda b: _windows(b, window, None, None),
                                    _WINDOWS.replace("row long", "row string")) \
        .select(F.col("row").alias("item"), F.explode("windows").alias("w")).select("item", "w.*").drop("start").distinct()
    lengths = sorted(r[0] for r in item_windows.select("length").distinct().collect())
    shared = spark.sparkContext.broadcast(_filter_of(item_windows))

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                            F.col(text_col).alias("text"))
    per_text = rows.select(F.struct("row", "id").alias("row"), "text").mapInArrow(
        lambda b: _windows(b, window, lengths or [window], shared.value),
        _WINDOWS.replace("row long", f"row struct<row:long,id:{rows.schema['id'].dataType.simpleString()}>"))
    hits = per_text.select("row", "n_words", F.explode_outer("windows").alias("w")).select("row", "n_words", "w.*") \
        .join(item_windows, ["fingerprint", "length", "words"], "left")
    found = hits.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("item").isNotNull(), F.struct(
            "start", (F.col("start") + F.col("length")).alias("end"))))).alias("hits"))
    # Sorted by start, a hit either grows the last span or begins a new one.
    spans = F.expr("""
        aggregate(hits, cast(array() as array<struct<start:int,end:int>>), (spans, h) ->
            if(size(spans) > 0 and h.start <= element_at(spans, -1).end,
               concat(slice(spans, 1, size(spans) - 1),
                      array(struct(element_at(spans, -1).start as start, greatest(element_at(spans, -1).end, h.end) as end))),
               concat(spans, array(h))))""")
    return found.select(F.col("row.id").alias(id_col), "n_words", "items", spans.alias("spans")).select(
        id_col, "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"), "items", "spans")
