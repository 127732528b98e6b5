"""Align the tokens of two tokenizers over the same texts.

Each tokenizer's tokens and the bytes they cover form a sparse matrix. The
product of one with the other's transpose links the tokens that share bytes.
Where two linked tokens also end together, both texts can be cut: the cuts part
the tokens into groups, and the product of the token-group matrices links tokens
of one group. Words are aligned once per worker, however often they occur.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.cells import WHITE_SPACE
from rosterloom.llm.words import blocks
from rosterloom.session import materialize, ship_rosterloom

#: How SentencePiece vocabularies write a space.
SPACE = "▁"
#: Words whose alignment a worker remembers at once, and the longest that it does.
REMEMBERED, LONGEST = 400_000, 1 << 16
#: Links are counted in tasks over about this many before they are shuffled, and summed over so many texts at once.
COUNTED, SUMMED = 1 << 21, 1000
#: The most frequent pairs of ids, whose counts every task holds; other pairs are joined.
FREQUENT = 400_000


@dataclass
class Csr:
    """A sparse matrix in compressed rows: row i has ``values[starts[i]:starts[i + 1]]`` in ``columns``, both of the same slice."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, height: int) -> Csr:
        """Ones at these places, which are sorted by row."""
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, np.ones(len(rows), np.int64))

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, width: int) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        return Csr(np.searchsorted(self.columns[order], np.arange(width + 1)), self.rows()[order], self.values[order])

    def __matmul__(self, other: Csr) -> Csr:
        """The product by rows: each value of a row adds its multiple of the other matrix's row for its column."""
        sizes = np.diff(other.starts)[self.columns]
        at = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - np.cumsum(sizes) + sizes, sizes)
        rows, columns, values = np.repeat(self.rows(), sizes), other.columns[at], np.repeat(self.values, sizes) * other.values[at]
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))[:len(rows)])
        summed = np.add.reduceat(values[order], first) if len(first) else values
        return Csr(np.searchsorted(rows[first], np.arange(len(self.starts))), columns[first], summed)


@dataclass
class Alignment:
    """Two ways to cut the same bytes into tokens."""

    overlaps: Csr  # tokens of a by tokens of b: the bytes they share
    group_a: np.ndarray  # of each token; a group ends where tokens of both end
    group_b: np.ndarray

    @classmethod
    def of(cls, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
        """From the bytes that each token covers."""
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        n = int(ends_a[-1]) if len(ends_a) else 0
        a, b = (Csr.of(np.repeat(np.arange(len(s)), s), np.arange(n), len(s)) for s in (sizes_a, sizes_b))
        overlaps = a @ b.transposed(n)
        shared = ends_a[overlaps.rows()]
        shared = shared[shared == ends_b[overlaps.columns]]
        return cls(overlaps, np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b))

    def links(self, whole_groups: bool = False) -> Csr:
        """Tokens of a by tokens of b: those that close the same group or, on request, all that share one."""
        groups = int(self.group_a[-1]) + 1 if len(self.group_a) else 0
        a, b = (Csr.of(np.arange(len(g)), g, len(g)) for g in (self.group_a, self.group_b))
        if not whole_groups:
            for m, g in (a, self.group_a), (b, self.group_b):
                last = np.append(g[1:] != g[:-1], True)[:len(g)]
                m.starts, m.columns, m.values = np.append(0, np.cumsum(last)), g[last], m.values[last]
        return a @ b.transposed(groups)


class Aligner(dict):
    """Alignments of words with the white space before them, as places in the lists below."""

    def __init__(self, definition: str, model: bytes, whole_groups: bool) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # special tokens written out in a text are text
        self.whole_groups = whole_groups
        vocabulary = self.a.get_vocab()
        self.sizes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes_a[i] = len(token)  # a byte-level token has one character for each byte
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.sizes_b = np.array([len(p) for p in self.bytes_b], np.int64)
        self.space = pieces.index(SPACE)
        # A word ends before white space, but for the kinds that some piece holds after something else.
        inner = {y for p in pieces for x, y in zip(p.replace(SPACE, " "), p.replace(SPACE, " ")[1:]) if x not in WHITE_SPACE and y in WHITE_SPACE}
        blank, other = f"[{WHITE_SPACE}]", f"[^{WHITE_SPACE}]"
        more = f"(?:[{''.join(sorted(inner))}]{blank}*{other}*)*" if inner else ""
        self.word = re.compile(f"{blank}+{other}*{more}")
        # Ids as they stand in the groups' text: inside one side of a group, and at its end.
        self.written = [str(i) + end for ids, ends in ((self.sizes_a, ",|"), (self.sizes_b, ",;")) for i in range(len(ids)) for end in ends]
        self.forget()

    def encode_b(self, words: list[str]) -> list[list[int]]:
        """Pieces of words that begin with white space. SentencePiece puts a space before every text."""
        plain = [w[0] == " " for w in words]
        found = self.b.encode([w[p:] for w, p in zip(words, plain)], num_threads=1)
        return [(ids or [self.space]) if p else ids[1:] for ids, p in zip(found, plain)]

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = [""]  # text of each word's groups; the first place is for words whose bytes differ
        self.links: list[bytes] = [b""]
        self.sizes = np.zeros((1, 3), np.int64)  # tokens of a and b, groups

    def learn(self, words: list[str]) -> None:
        """Align these words, all in one matrix."""
        of_a, of_b = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)], self.encode_b(words)
        changed = {w for w, ids in zip(words, of_b) if b"".join([self.bytes_b[i] for i in ids]) != w.encode()}
        if changed:
            self.update(dict.fromkeys(changed, 0))
            of_a, of_b = ([ids for w, ids in zip(words, of) if w not in changed] for of in (of_a, of_b))
            words = [w for w in words if w not in changed]
        if not words:
            return
        ids_a, ids_b = (np.fromiter(chain.from_iterable(of), np.int64) for of in (of_a, of_b))
        aligned = Alignment.of(self.sizes_a[ids_a], self.sizes_b[ids_b])
        links = aligned.links(self.whole_groups)
        pairs = np.stack([ids_a[links.rows()], ids_b[links.columns]], axis=1).astype("<u4").tobytes()
        # Words end where both tokenizers' tokens end, so groups and links never cross from one to the next.
        edge_a, edge_b = (np.cumsum([0, *map(len, of)]) for of in (of_a, of_b))
        edge_group = np.append(aligned.group_a[edge_a[:-1]], aligned.group_a[-1] + 1)
        # All ids in the order of their groups, a's before b's, each with what follows it.
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (aligned.group_a, aligned.group_b))
        order = np.argsort(np.concatenate([2 * aligned.group_a, 2 * aligned.group_b + 1]), kind="stable")
        written = np.concatenate([2 * ids_a + last_a, 2 * (ids_b + len(self.sizes_a)) + last_b])[order].tolist()
        parts = [self.written[i] for i in written]
        edge_part, edge_link = (edge_a + edge_b).tolist(), (8 * links.starts[edge_a]).tolist()
        self.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += ["".join(parts[i:j]) for i, j in pairwise(edge_part)]
        self.links += [pairs[i:j] for i, j in pairwise(edge_link)]
        self.sizes = np.concatenate([self.sizes, np.diff([edge_a, edge_b, edge_group]).T])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], list[bytes]]:
        """Each text's tokens and groups, the groups' text, and its links; nothing for an empty text and one whose bytes differ."""
        if len(self) > REMEMBERED:
            self.forget()
        words = [self.word.findall(" " + t) if t else [] for t in texts]
        if new := set(chain.from_iterable(words)).difference(self):
            self.learn(list(new))
        places = [list(map(self.__getitem__, text)) for text in words]
        places = [[] if 0 in text else text for text in places]
        flat = np.fromiter(chain.from_iterable(places), np.int64)
        np.cumsum(self.sizes[flat], axis=0, out=(running := np.zeros((len(flat) + 1, 3), np.int64))[1:])
        sums = np.diff(running[np.cumsum([0, *map(len, places)])], axis=0)
        found = sums, ["".join([self.groups[i] for i in text])[:-1] for text in places], [b"".join([self.links[i] for i in text]) for text in places]
        if any(len(w) > LONGEST for w in new):
            self.forget()  # a text without white space must not stay in memory
        return found


def _align(batches: Iterator[pa.RecordBatch], definition: str, model: bytes, whole_groups: bool) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
    aligner = Aligner(definition, model, whole_groups)  # its memory goes with the task
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for part in blocks(texts):
            sizes, groups, links = aligner.align(texts[part])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.start:part.stop], *map(pa.array, sizes.T), pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                names=["id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_tokenizers(documents: DataFrame, tokenizer_file: str, piece_file: str, whole_groups: bool = False, *,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE (a) with a SentencePiece model (b) over each text, which gets a space in front.

    One row per document: ``id_col``; ``n_a`` and ``n_b`` tokens; ``n_groups``, the
    shortest stretches that both tokenizers cut out; ``groups``, their ids as
    ``a1,a2|b1;a3|b2,b3``; ``links``, pairs of ids (little-endian unsigned 32-bit) of
    tokens that end together or, with ``whole_groups``, of all tokens that share a group. A null or empty text
    has no tokens, nor has one whose bytes a tokenizer changes.
    """
    spark = documents.sparkSession
    ship_rosterloom(spark)
    with open(tokenizer_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        lambda b: _align(b, *files.value, whole_groups),
        f"id {source.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, links binary",
    ).withColumnRenamed("id", id_col)


def _pairs(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' links, each pair (a, b) as the number b * 2**32 + a, and how many each row has."""
    links = links.cast(pa.large_binary())
    _, offsets, data = links.buffers()
    offsets = np.frombuffer(offsets, np.int64)[links.offset:links.offset + len(links) + 1] // 8
    pairs = np.frombuffer(data, np.int64)[offsets[0]:offsets[-1]] if len(offsets) and offsets[-1] else np.zeros(0, np.int64)
    return pairs, np.diff(offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the links of a few million at a time."""
    held, n = [], 0

    def counted() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    for batch in batches:
        for at in range(0, len(batch), SUMMED):
            held.append(_pairs(batch.column(0)[at:at + SUMMED])[0])
            n += len(held[-1])
            if n >= COUNTED:
                yield counted()
                held, n = [], 0
    if held:
        yield counted()


#: The ids of a pair written as one number.
_IDS = ["int(pair & 4294967295) AS a", "int(shiftright(pair, 32)) AS b"]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``a``, ``b``, ``n``, and ``best``, whether no other id of a is linked to b more often."""
    pairs = aligned.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = materialize(pairs.selectExpr(*_IDS, "n"))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _least_frequent_held(counts: DataFrame) -> int:
    """The count from which on there are at most FREQUENT pairs, by a histogram of counts in steps of an eighth of a power of two."""
    steps = counts.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.min("n").alias("n"), F.count("*").alias("pairs"))
    least, held = 1 << 62, 0
    for r in sorted(steps.collect(), reverse=True):
        held += r["pairs"]
        if held > FREQUENT:
            break
        least = r["n"]
    return least


def _summed(batches: Iterator[pa.RecordBatch], known: np.ndarray, n: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each row's links, sums over those that are known, and the others."""
    for batch in batches:
        for start in range(0, len(batch), SUMMED):
            part = batch.slice(start, SUMMED)
            pairs, sizes = _pairs(part.column(1))
            text = np.repeat(np.arange(len(part)), sizes)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, len(part)), np.int64)
            for out, values in zip(sums, (best, n)):
                np.add.at(out, text[found], values[at[found]].astype(np.int64))
            bounds = np.searchsorted(text[~found], np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes.astype(np.int64)), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(bounds), pa.array(pairs[~found]))],
                names=["row", "n_links", "n_best", "count_sum", "rest"])


def add_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Each row of ``aligned`` with ``n_links``, ``n_best`` (links of the pair that is best for its b) and ``count_sum`` (counts of its links, summed), without the links.

    ``aligned`` is read twice, so it should be a written table.
    """
    spark = aligned.sparkSession
    counts = materialize(counts)
    top = counts.where(F.col("n") >= _least_frequent_held(counts)) \
        .select(F.expr("shiftleft(CAST(b AS bigint), 32) + a").alias("pair"), "n", "best").toArrow().sort_by("pair")
    held = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

    kept = [c for c in aligned.columns if c != "links"]
    row = F.struct(F.monotonically_increasing_id().alias("at"), *kept).alias("row")
    source = aligned.select(row, "links")
    # Plain Arrow batches in and out: Spark then holds no rows back for a function's results.
    rows = materialize(source.mapInArrow(
        lambda b: _summed(b, *held.value),
        f"row {source.schema['row'].dataType.simpleString()}, n_links long, n_best long, count_sum long, rest array<long>"))
    rare = rows.select("row.at", F.explode("rest").alias("pair")).groupBy("at", "pair").agg(F.count("*").alias("times")).selectExpr("at", "times", *_IDS)
    more = rare.join(counts, ["a", "b"]).groupBy("at").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    return rows.join(more, F.col("row.at") == F.col("at"), "left").select(
        *(F.col("row")[c].alias(c) for c in kept), "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
