"""Remove passages that repeat across or within documents.

Every window of ``window`` words gets a Rabin-Karp hash. Spark deals the hashes
out to buckets, where repeated ones are found; all but a window's first
occurrence are removed, and overlapping windows merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.words import NOT_BLANK, blocks, mix, split, utf8, window_hashes
from rosterloom.session import ship_rosterloom

#: Windows that a task looks through for repeats of its own before it deals them out.
HELD_WINDOWS = 1 << 21

# A row holds windows of many documents: runs[i] windows of document ids[i], whose
# first words are ``starts``. ``hashes`` is null where they are already known to repeat.
_PACKED = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("ids", "runs", "starts", "hashes"))])
_PACKED_DDL = "bucket int, ids binary, runs binary, starts binary, hashes binary"


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with bytes of one rank side by side: for small ones most are zero and compress to nothing."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _dealt(bucket: np.ndarray, ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None) -> Iterator[dict]:
    """One row for each bucket and its windows, which stay in their order."""
    order = np.argsort(bucket, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        own = ids[at]
        edge = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        steps = np.diff(starts[at], prepend=0)  # between a document's windows
        steps[edge] = starts[at][edge]
        yield {"bucket": int(bucket[at[0]]), "ids": _planes(np.diff(own[edge], prepend=0)),
               "runs": _planes(np.diff(np.append(edge, len(own)))), "starts": _planes(steps),
               "hashes": None if hashes is None else hashes[at].tobytes()}


def _windows_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    runs, sums = _numbers(row["runs"]), np.cumsum(_numbers(row["starts"]))
    before = np.append(0, sums)[np.cumsum(runs) - runs]
    return np.repeat(np.cumsum(_numbers(row["ids"])), runs), sums - np.repeat(before, runs)


def _share(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Even shares of the hashes' range."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _not_first(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one in a smaller document, or earlier in the same one."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    again = order[np.append(same, False) | np.append(False, same)]  # few: only these need their exact order
    again = again[np.lexsort((starts[again], ids[again], hashes[again]))]
    h, d, s = hashes[again], ids[again], starts[again]
    new = np.append(True, h[1:] != h[:-1])[: len(h)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    later = np.zeros(len(hashes), bool)
    later[again] = (d != d[first]) | (s != s[first])
    return later


def _deal(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def dealt() -> Iterator[pa.RecordBatch]:
        hashes, ids, starts = (np.concatenate(x) for x in zip(*held))
        later = _not_first(hashes, ids, starts)
        # What repeats here needs no further look; it goes along to some bucket.
        somewhere = np.full(int(later.sum()), _share(hashes[:1], buckets)[0])
        for row in _dealt(somewhere, ids[later], starts[later], None):
            yield pa.RecordBatch.from_pylist([row], _PACKED)
        hashes, ids, starts = hashes[~later], ids[~later], starts[~later]
        for row in _dealt(_share(hashes, buckets), ids, starts, hashes):
            yield pa.RecordBatch.from_pylist([row], _PACKED)

    n = 0
    for batch in batches:
        texts, keys = utf8(batch.column(1)), batch.column(0).to_numpy()
        for part in blocks(texts):
            words = split(texts[part], NOT_BLANK)
            first = words.runs(window)
            if not len(first):
                continue
            text = np.searchsorted(words.bounds, first, side="right") - 1
            held.append((window_hashes(words.hashes(), first, first + window), keys[part][text],
                         (first - words.bounds[text]).astype(np.int32)))
            n += len(first)
            if n >= HELD_WINDOWS:
                yield from dealt()
                held, n = [], 0
    if held:
        yield from dealt()


def _repeats(rows: pa.Table, buckets: int) -> pa.Table:
    """The windows of one bucket that aren't the first of their kind, dealt out anew by document."""
    known, open_ = [], []
    for row in rows.to_pylist():
        if row["hashes"] is None:
            known.append(_windows_of(row))
        else:
            open_.append((np.frombuffer(row["hashes"], np.uint64), *_windows_of(row)))
    if open_:
        hashes, ids, starts = (np.concatenate(x) for x in zip(*open_))
        later = _not_first(hashes, ids, starts)
        known.append((ids[later], starts[later]))
    ids, starts = (np.concatenate(x) for x in zip(*known))
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    return pa.Table.from_pylist(list(_dealt(_share(mix(ids.view(np.uint64)), buckets), ids, starts, None)), _PACKED)


def _by_document(rows: pa.Table) -> pa.Table:
    ids, starts = (np.concatenate(x) for x in zip(*map(_windows_of, rows.to_pylist())))
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    edge = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    offsets = pa.array(np.append(edge, len(ids)).astype(np.int32))
    return pa.table({"key": ids[edge], "starts": pa.ListArray.from_arrays(offsets, pa.array(starts.astype(np.int32)))})


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column(1))
        out = []
        for text, starts in zip(texts, batch.column(2).to_pylist()):
            words = text.split()
            if not starts:
                out.append((len(words), [], b" ".join(words)))
                continue
            starts = np.asarray(starts)
            new = np.flatnonzero(np.append(True, starts[1:] > starts[:-1] + window))
            spans = list(zip(starts[new].tolist(), (starts[np.append(new[1:] - 1, len(starts) - 1)] + window).tolist()))
            kept, at = [], 0
            for a, b in spans:
                kept += words[at:a]
                at = b
            out.append((len(words), [{"start": a, "end": b} for a, b in spans], b" ".join(kept + words[at:])))
        n, spans, kept = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "removed", "text"])


def remove_repeats(documents: DataFrame, window: int = 20, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages of ``window`` or more words that an earlier one holds.

    Words are runs of anything but ASCII blanks, taken as they are. A word goes
    if it lies in a window whose words also start earlier: in a document of
    smaller id or before it in the same one. Windows are judged on the input.
    Ids are integers; rows of one id are judged as one document, and a null id
    counts as the smallest.

    Columns: ``id_col``, ``n_words``, ``removed`` (maximal ``(start, end)`` word ranges)
    and ``text``, the remaining words joined by single spaces. A null or empty
    text has no words.
    """
    ship_rosterloom(documents.sparkSession)
    source = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
                              F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # As many buckets as the input has splits, twice over: they grow with it, so each stays small.
    buckets = 2 * source.rdd.getNumPartitions()
    dealt = source.select("key", "text").mapInArrow(lambda b: _deal(b, window, buckets), _PACKED_DDL)
    repeats = dealt.groupBy("bucket").applyInArrow(lambda rows: _repeats(rows, buckets), _PACKED_DDL)
    gone = repeats.groupBy("bucket").applyInArrow(_by_document, "key long, starts array<int>")
    kind = source.schema["id"].dataType.simpleString()
    return source.join(gone, "key", "left").select("id", "text", "starts").mapInArrow(
        lambda b: _cut(b, window), f"id {kind}, n_words long, removed array<struct<start:int,end:int>>, text string",
    ).withColumnRenamed("id", id_col)
