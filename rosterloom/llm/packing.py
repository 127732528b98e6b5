"""Pack tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.words import blocks, utf8
from rosterloom.session import ship_rosterloom

#: Sequences are filled from the documents of about this many tokens at a time.
SHARD_TOKENS = 1 << 21
#: Cost of a piece of n tokens: n + n * n / QUADRATIC. Attention reaches as
#: far as the feed-forward layers' cost at about this length.
QUADRATIC = 2048
#: Words whose ids a worker remembers at once.
REMEMBERED = 1 << 20


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, learnt as they are asked for.

    For a tokenizer that folds case and whose tokens never reach across blanks or
    from a letter to a comma or full stop.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        # A letter that lower-cases to a letter and a mark, such as İ, isn't apart from what follows.
        if word[-1] in b".," and word[:-1].decode().lower().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            # Lower-case ASCII letters reach the vocabulary's merges as they are.
            found = [t.id for t in self.model.tokenize(word.decode())] if word.isalpha() and word.islower() \
                else self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        # Special tokens are written "<|...|>" and keep their case.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def cost(length):
    """Estimated cost of training on a piece of so many tokens."""
    return length + length * length / QUADRATIC


def capacities(tokens: int, length: int) -> list[int]:
    """Sizes of sequences that hold exactly so many tokens: full ones, then powers of two, which need no padding."""
    return [length] * (tokens // length) + [1 << b for b in reversed(range(length.bit_length())) if tokens % length >> b & 1]


def assign(lengths: list[int], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) for every piece.

    Documents go in descending order to the sequence of the lowest cost that
    still has room for them. One that fits nowhere is cut: a piece fills up the
    cheapest sequence with any room and the rest waits for its turn.
    """
    sizes = np.array(capacities(sum(lengths), length), np.int64)
    room, costs = sizes.copy(), np.zeros(len(sizes))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        n, i, start = heapq.heappop(waiting)
        n = -n
        fits = room >= min(n, length)
        best = int(np.argmin(np.where(fits if fits.any() else room > 0, costs, np.inf)))
        piece = min(n, int(room[best]))
        yield i, start, piece, best, int(sizes[best] - room[best])
        room[best] -= piece
        costs[best] += cost(piece)
        if piece < n:
            heapq.heappush(waiting, (piece - n, i, start + piece))


def _pack(batches: Iterator[pa.RecordBatch], definition: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words, end = _word_ids(definition), np.array([end_id], "<u4").tobytes()
    next_sequence = TaskContext.get().partitionId() << 40
    rows: list[pa.Array] = []
    ids: list[bytes] = []

    def packed() -> pa.RecordBatch:
        doc, start, size, sequence, offset = (np.array(x, np.int64) for x in zip(*assign([len(x) // 4 for x in ids], length)))
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays(rows).take(pa.array(doc)), pa.array(start), pa.array(size),
            pa.array([ids[d][4 * a:4 * (a + n)] for d, a, n in zip(doc, start, size)], pa.binary()),
            pa.array([len(ids[d]) // 4 for d in doc], pa.int64()), pa.array(next_sequence + sequence), pa.array(offset),
        ], names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    held = 0
    for batch in batches:
        texts = utf8(batch.column(1))
        for part in blocks(texts):
            new = [words.encode(t) + end for t in texts[part]]
            ids += new
            rows.append(batch.column(0)[part.start:part.stop])
            held += sum(map(len, new)) // 4
            if held >= SHARD_TOKENS:
                yield (out := packed())
                next_sequence += int(np.max(out["sequence_id"].to_numpy())) + 1 - next_sequence
                rows, ids, held = [], [], 0
    if ids:
        yield packed()


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, *,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens, each followed by ``end_id``, in sequences of at most ``length`` tokens.

    ``length`` is a power of two. Sequences are filled within each task, a few
    million tokens at a time, so nothing is shuffled. All are full or hold a
    smaller power of two, so none needs padding.

    One row per piece: ``id_col``, ``start`` and ``length`` in its document's ids,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. A null or empty text is its end token alone.
    """
    spark = documents.sparkSession
    ship_rosterloom(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        lambda b: _pack(b, definition.value, length, end_id),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)
