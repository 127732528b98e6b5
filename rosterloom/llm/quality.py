"""Document quality rules: counts, and a classifier over hashed n-grams.

Two logistic regressions, one for good quality and one for toxic language, are
trained on labelled documents over hashed words and character n-grams. Their
margins are calibrated to probabilities on labelled documents kept out of
training and compared with fixed thresholds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.words import ALPHANUMERIC, NOT_BLANK, blocks, mix, split, utf8, window_hashes
from rosterloom.session import ship_rosterloom

#: Words and runs of CHARS bytes are hashed into 2**BITS buckets each.
BITS, CHARS = 18, 6
FEATURES = 2 << BITS
#: A model looks at the buckets that tell the classes apart best, found in enough documents.
CHOSEN, MIN_DOCUMENTS = 1 << 14, 5

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\f"
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: A document is kept if it is probably good and probably not toxic.
MIN_GOOD, MAX_TOXIC = 0.5, 0.5
#: Features are found for so many documents, or for texts of about so many bytes, at
#: a time: the arrays hold dozens of bytes for each byte of text.
GROUP, GROUP_BYTES = 50, 1 << 18


def repeated_words(texts: list[bytes], window: int = REPEAT_WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and those inside windows that occur twice or more in it."""
    words = split(texts, NOT_BLANK)
    counts, text = np.diff(words.bounds), words.text_of()
    first = words.runs(window)
    # The text's number is part of the hash, so equal hashes are windows of one text.
    hashes = mix(window_hashes(words.hashes(), first, first + window) + text[first].astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(first), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.bincount(first[twice], minlength=len(text) + 1) - np.bincount(first[twice] + window, minlength=len(text) + 1)
    covered = np.cumsum(edges)[: len(text)] > 0
    return counts, np.bincount(text[covered], minlength=len(counts))


def ngrams(texts: list[bytes], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' hashed features as (text, bucket, value), in the order of texts.

    A value is the square root of the bucket's share of the text's words or
    character runs. Zero bytes end each text, so no run reaches into the next.
    ``chosen``, a truth value per bucket, leaves out the rest.
    """
    folded = [t.lower() for t in texts]
    words = split(folded, ALPHANUMERIC)
    raw = np.frombuffer(b"".join(t + b"\0" * (CHARS - 1) for t in folded) + b"\0" * CHARS, np.uint8).astype(np.uint64)
    grams = np.zeros(len(raw) - CHARS, np.uint64)
    for i in range(CHARS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + raw[i:len(raw) - CHARS + i]
    lengths = np.array([len(t) for t in folded], np.int64)
    in_text = np.repeat(np.tile([True, False], len(folded)), np.column_stack([lengths, np.full(len(folded), CHARS - 1)]).ravel())
    found = []
    for kind, (hashes, sizes) in enumerate(((words.hashes(), np.diff(words.bounds)), (mix(grams[in_text]), lengths))):
        bucket = (hashes >> np.uint64(64 - BITS)).astype(np.int64) + (kind << BITS)
        text = np.repeat(np.arange(len(texts)), sizes)
        if chosen is not None:
            kept = chosen[bucket]
            bucket, text = bucket[kept], text[kept]
        key, n = np.unique(text * FEATURES + bucket, return_counts=True)
        found.append((key, np.sqrt(n / sizes[key // FEATURES])))
    key, value = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(key, kind="stable")
    return key[order] // FEATURES, key[order] % FEATURES, value[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class Scorer:
    """A linear model over hashed features, its margins calibrated to probabilities."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        text, bucket, value = ngrams(texts, self.weights != 0)
        return self.intercept + np.bincount(text, weights=self.weights[bucket] * value, minlength=len(texts))

    def probability(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(texts) + self.shift)


def _minimise(gradient, x: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Gradient descent with a step size per coordinate (Adam)."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, rounds + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return x


def fit(texts: list[bytes], labels: np.ndarray, held_out: np.ndarray, decay: float = 1e-4) -> Scorer | None:
    """Train on the rows that aren't held out and calibrate on those that are; None unless both labels occur."""
    learnt = np.flatnonzero(~held_out)
    y = labels[learnt]
    if len(np.unique(y)) < 2:
        return None
    groups = [learnt[i:i + GROUP] for i in range(0, len(learnt), GROUP)]
    seen = np.zeros((2, FEATURES))  # documents of either label by bucket
    for group in groups:
        text, bucket, _ = ngrams([texts[i] for i in group])
        for label in (0, 1):
            seen[label] += np.bincount(bucket[labels[group][text] == label], minlength=FEATURES)
    odds = np.log((seen[1] + 1) / ((y == 1).sum() + 2)) - np.log((seen[0] + 1) / ((y == 0).sum() + 2))
    signal = np.where(seen.sum(axis=0) >= MIN_DOCUMENTS, np.abs(odds) * np.sqrt(seen.sum(axis=0)), 0)
    chosen = signal > max(0, np.partition(signal, -CHOSEN)[-CHOSEN])
    place = np.cumsum(chosen) - 1  # buckets numbered without gaps
    n = int(chosen.sum())
    parts = []
    for group in groups:
        text, bucket, value = ngrams([texts[i] for i in group], chosen)
        parts.append((text.astype(np.int32), place[bucket].astype(np.int32), value * odds[bucket]))

    def gradient(w: np.ndarray) -> np.ndarray:
        slopes, off = np.zeros(n), np.zeros(len(y))
        for k, (text, column, value) in enumerate(parts):
            own = slice(GROUP * k, GROUP * (k + 1))
            off[own] = (_sigmoid(np.bincount(text, weights=w[column] * value, minlength=len(y[own])) + w[n]) - y[own]) / len(y)
            np.add.at(slopes, column, value * off[own][text])
        return np.append(slopes + decay * w[:n], off.sum())

    w = _minimise(gradient, np.zeros(n + 1), 150, 0.1)
    weights = np.zeros(FEATURES)
    weights[chosen] = w[:n] * odds[chosen]
    scorer = Scorer(weights, float(w[n]))
    kept = np.flatnonzero(held_out)
    if len(np.unique(labels[kept])) < 2:
        return scorer
    margins = np.concatenate([scorer.margins([texts[i] for i in kept[k:k + GROUP]]) for k in range(0, len(kept), GROUP)])
    # Counts one more row of either label, so that a clean split stays finite.
    aim = np.where(labels[kept] == 1, 1 - 1 / ((labels[kept] == 1).sum() + 2), 1 / ((labels[kept] == 0).sum() + 2))

    def miss(line: np.ndarray) -> np.ndarray:
        off = _sigmoid(line[0] * margins + line[1]) - aim
        return np.array([np.mean(off * margins), np.mean(off)])

    slope, shift = _minimise(miss, np.array([1.0, 0.0]), 1000, 0.05)
    return Scorer(weights, float(w[n]), float(slope), float(shift)) if slope > 0 else scorer


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    if not rows:
        return
    texts = [t for chunk in rows["text"].chunks for t in utf8(chunk)]
    rows = rows.drop_columns("text")
    held_out = rows["held_out"].to_numpy()
    for name in ("quality", "toxic"):
        known = np.flatnonzero(rows[name].is_valid().to_numpy())
        labels = rows[name].to_numpy()[known].astype(np.int64)
        if scorer := fit([texts[i] for i in known], labels, held_out[known]):
            yield pa.RecordBatch.from_pylist([{"name": name, "scorer": pickle.dumps(scorer)}])


def train_scorers(documents: DataFrame, labels: DataFrame, max_labelled: int = 6000, *, id_col: str = "doc_id",
                  text_col: str = "text") -> dict[str, Scorer]:
    """Scorers for ``quality`` and ``toxic``; one is missing if its labels hold one class only.

    ``labels`` holds ``id_col``, ``quality`` and ``toxic`` (0 or 1). At most
    ``max_labelled`` labelled documents are used, chosen by a hash of their
    ids, so one task can train on them; a fifth of them only calibrates.
    """
    ship_rosterloom(documents.sparkSession)
    chosen = labels.select(F.col(id_col).alias("id"), "quality", "toxic").where("id is not null") \
        .orderBy(F.xxhash64("id"), "quality", "toxic").limit(max_labelled)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id") \
        .select(F.xxhash64("id").alias("id"), "text", *(F.col(c).cast("int").alias(c) for c in ("quality", "toxic")),
                (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0).alias("held_out"))
    found = rows.repartition(1).sortWithinPartitions("id").mapInArrow(_train, "name string, scorer binary").collect()
    return {r["name"]: pickle.loads(r["scorer"]) for r in found}


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judge(batches: Iterator[pa.RecordBatch], scorers: dict[str, Scorer]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column(1))
        for part in blocks(texts, GROUP_BYTES):
            own = texts[part]
            n_words, n_repeated = repeated_words(own)
            chars = [len(t.translate(None, BLANKS).decode()) for t in own]
            symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in own]
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in own]
            failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
            p_good = scorers["quality"].probability(own) if "quality" in scorers else np.ones(len(own))
            p_toxic = scorers["toxic"].probability(own) if "toxic" in scorers else np.zeros(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.start:part.stop],
                 *(pa.array(np.asarray(c, np.int64)) for c in
                   (n_words, chars, symbols, [len(x) - len(set(x)) for x in lines], n_repeated)),
                 pa.array(failed), pa.array(~failed & (p_good >= MIN_GOOD) & (p_toxic < MAX_TOXIC)),
                 pa.array(p_good), pa.array(p_toxic)],
                names=["row", *_COUNTS, "base_failed", "kept", "p_good", "p_toxic"])


def judge_quality(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Counts, class probabilities and the verdict for every document.

    Columns: ``id_col`` (or the columns ``keep``), ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an earlier
    one), ``n_repeat_words`` (words in five-word windows that occur more than
    once), ``base_failed`` (too short or too repetitive), ``kept``, ``p_good`` and
    ``p_toxic``. A null or empty text has no words and fails. Where the labels
    hold one class only, that class decides nothing.
    """
    scorers = documents.sparkSession.sparkContext.broadcast(
        train_scorers(documents, labels, id_col=id_col, text_col=text_col))
    source = documents.select(F.struct(*(keep or [id_col])).alias("row"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        lambda b: _judge(b, scorers.value),
        f"row {source.schema['row'].dataType.simpleString()}, {', '.join(c + ' long' for c in _COUNTS)}, "
        "base_failed boolean, kept boolean, p_good double, p_toxic double").select(
            *(F.col("row")[c].alias(c) for c in keep or [id_col]), *_COUNTS, "base_failed", "kept", "p_good", "p_toxic")


def kept_documents(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns, whatever these are called. A null or empty text goes."""
    whole = documents.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    named = labels.withColumnRenamed(id_col, "id")
    return judge_quality(whole, named, id_col="id", text_col="body", keep=["document"]).where("kept").select("document.*")
