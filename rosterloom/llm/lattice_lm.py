"""Language-model scores of documents from a subword lattice.

A word's probability is the sum over all ways to segment it: into pieces of an
existing vocabulary, or as one whole if the training documents hold it. The
vocabulary's own scores are the pieces' first weights; the training documents'
distinct words refine them. Words are counted and joined in Spark, and each
distinct word is segmented once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.words import NOT_BLANK, blocks, split, utf8, window_hashes
from rosterloom.session import materialize, ship_rosterloom

#: Times the training words refine the pieces' weights.
ROUNDS = 2
#: The most frequent words, whose scores every task holds; other words are joined.
FREQUENT = 400_000
#: Words are counted in tasks over about this many words before they are shuffled.
COUNTED = 1 << 22
_BASE = 0x5851F42D4C957F2D


def _piece_hashes(pieces: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum([len(p) for p in pieces])
    return window_hashes(data, ends - [len(p) for p in pieces], ends, _BASE)


def vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece file with the start of a word as a space, and their first log weights.

    The file ranks its pieces (the score is minus the rank), and a rank's weight
    follows Zipf's law. Every single byte is a piece, so every word has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    weights = {bytes([b]): -np.log(2.0 * len(model)) for b in range(256)}
    for i in range(len(model)):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            weights[model.id_to_piece(i).replace("▁", " ").encode()] = -np.log(2.0 - model.get_score(i))
    pieces = sorted(weights)
    logs = np.array([weights[p] for p in pieces])
    return pieces, logs - np.log(np.exp(logs).sum())


class Lattice:
    """Segments words into weighted pieces."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray) -> None:
        hashes = _piece_hashes(pieces)
        self.order = np.argsort(hashes)
        self.hashes, self.logs = hashes[self.order], logs[self.order]
        self.lengths = sorted({len(p) for p in pieces})

    def _edges(self, words: list[bytes]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For words of one length: (end, length) -> the words with such a piece there, and its place."""
        n, size = len(words), len(words[0])
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
        edges, row = {}, np.arange(n) * size
        for length in self.lengths:
            if length > size:
                break
            first = (row[:, None] + np.arange(size - length + 1)).ravel()
            hashes = window_hashes(data, first, first + length, _BASE)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = (self.hashes[at] == hashes).reshape(n, -1)
            at = at.reshape(n, -1)
            for start in np.flatnonzero(found.any(axis=0)):
                who = np.flatnonzero(found[:, start])
                edges[int(start) + length, length] = who, at[who, start]
        return edges

    def forward(self, words: list[bytes], edges: dict) -> np.ndarray:
        """Log-space forward recursion: the log probability of each beginning of each word."""
        size = len(words[0])
        alpha = np.full((size + 1, len(words)), -np.inf)
        alpha[0] = 0
        for end in range(1, size + 1):
            for length in self.lengths:
                if (edge := edges.get((end, length))) is not None:
                    who, at = edge
                    alpha[end, who] = np.logaddexp(alpha[end, who], alpha[end - length, who] + self.logs[at])
        return alpha

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        out = np.zeros(len(words))
        for group in _by_length(words):
            own = [words[i] for i in group]
            out[group] = self.forward(own, self._edges(own))[-1]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, averaged over their segmentations."""
        total = np.zeros(len(self.hashes))
        for group in _by_length(words):
            own, n = [words[i] for i in group], counts[group]
            edges = self._edges(own)
            alpha = self.forward(own, edges)
            beta = np.full_like(alpha, -np.inf)
            beta[-1] = 0
            for (end, length), (who, at) in sorted(edges.items(), key=lambda e: (-e[0][0], e[0][1])):
                through = self.logs[at] + beta[end, who]
                total += np.bincount(at, weights=n[who] * np.exp(alpha[end - length, who] + through - alpha[-1, who]), minlength=len(total))
                beta[end - length, who] = np.logaddexp(beta[end - length, who], through)
        out = np.zeros(len(total))
        out[self.order] = total
        return out


def _by_length(words: list[bytes], most: int = 1 << 16) -> Iterator[np.ndarray]:
    """Places of the words of each length, in groups of about so many bytes."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
        step = max(1, most // int(sizes[same[0]]))
        yield from (same[i:i + step] for i in range(0, len(same), step))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, word, count in training documents) of the words of a few million at a time."""
    held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
    n = 0

    def counted() -> pa.RecordBatch:
        hashes, counts = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        words = pa.concat_arrays([h[2] for h in held])
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), words.take(pa.array(first)),
             pa.array(np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64))], names=["hash", "word", "c"])

    for batch in batches:
        texts, trained = [t.lower() for t in utf8(batch.column(1))], ~batch.column(0).to_numpy(zero_copy_only=False)
        for part in blocks(texts):
            words = split(texts[part], NOT_BLANK)
            hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
            counts = np.bincount(place, weights=trained[part][words.text_of()], minlength=len(hashes))
            held.append((hashes, counts, pa.array([words.data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())], pa.binary())))
            n += len(words.start)
            if n >= COUNTED:
                yield counted()
                held, n = [], 0
    if held:
        yield counted()


_SCORED = "row long, held_out boolean, n_tokens long, n_known long, base double, score double, rest array<struct<hash:long,n:long>>"


def _score(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, known: np.ndarray, base: np.ndarray,
           score: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over each text's frequent words, and how often it has each other word."""
    rest_type = pa.struct([("hash", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        texts = [t.lower() for t in utf8(batch.column(2))]
        for part in blocks(texts):
            words = split(texts[part], NOT_BLANK)
            hashes, text, n = words.hashes().view(np.int64), words.text_of(), len(words.bounds) - 1
            at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            found = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            sums = [np.bincount(text[found], weights=v[at[found]], minlength=n) for v in (known, base, score)]
            other, other_text = hashes[~found], text[~found]
            order = np.lexsort((other, other_text))
            other, other_text = other[order], other_text[order]
            edge = np.flatnonzero(np.append(True, (other[1:] != other[:-1]) | (other_text[1:] != other_text[:-1]))[: len(other)])
            rest = pa.StructArray.from_arrays([pa.array(other[edge]), pa.array(np.diff(np.append(edge, len(other))).astype(np.int64))], fields=list(rest_type))
            offsets = np.searchsorted(other_text[edge], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.start:part.stop], batch.column(1)[part.start:part.stop], pa.array(np.diff(words.bounds).astype(np.int64) + 1),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(float)), pa.array(sums[2].astype(float)), pa.ListArray.from_arrays(pa.array(offsets), rest)],
                names=["row", "held_out", "n_tokens", "n_known", "base", "score", "rest"])


def _frequent_from(words: DataFrame) -> int:
    """The count from which on there are at most FREQUENT words, by a histogram of counts in steps of an eighth of a power of two."""
    step = F.floor(8 * F.log2("c"))
    least, held = 1 << 62, 0
    for r in sorted(words.where("c > 0").groupBy(step.alias("step")).agg(F.min("c").alias("c"), F.count("c").alias("n")).collect(), reverse=True):
        held += r["n"]
        if held > FREQUENT:
            break
        least = r["c"]
    return least


def score_documents(documents: DataFrame, held_out: Column, model_file: str, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Log probabilities of every document, learnt from those that aren't ``held_out``.

    Tokens are runs of anything but ASCII blanks, A-Z lower-cased, and an end
    after each text; a null text is empty. Columns: ``id_col``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 by single words with one added to each count) and
    ``score`` (log10 by the subword lattice). Without training documents the
    pieces keep the vocabulary's own weights.
    """
    spark = documents.sparkSession
    ship_rosterloom(spark)
    source = documents.select(F.struct(F.monotonically_increasing_id().alias("at"), F.col(id_col).alias("id")).alias("row"),
                              F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    words = materialize(source.select("held_out", "text").mapInArrow(_count, "hash long, word binary, c long")
                        .groupBy("hash", "word").agg(F.sum("c").alias("c")))
    trained = source.where("not held_out").count()
    n, v = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    n, v = n + trained, v + (trained > 0)

    pieces, logs = vocabulary(model_file)
    for _ in range(ROUNDS if trained else 0):
        lattice = spark.sparkContext.broadcast(Lattice(pieces, logs))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for b in batches:
                total = total + lattice.value.expected([b" " + w for w in b.column(0).to_pylist()], np.ones(len(b)))
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "n"])

        sums = words.where("c > 0").select("word").mapInArrow(expect, "piece long, n double") \
            .groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(len(pieces), 0.01)  # no piece becomes impossible
        counts[sums["piece"].to_numpy()] += sums["n"].to_numpy()
        logs = np.log(counts / counts.sum())

    lattice = spark.sparkContext.broadcast(Lattice(pieces, logs))

    @F.arrow_udf("double")
    def log10_probability(words: pa.Array, counts: pa.Array) -> pa.Array:
        # As many tokens were new when they came as there are distinct ones, so new words have that share.
        pieces = lattice.value.log_probability([b" " + w for w in words.to_pylist()]) + np.log(max(v, 1))
        whole = np.log(np.maximum(counts.to_numpy(), 1e-300))
        return pa.array((np.logaddexp(whole, pieces) - np.log(max(n + v, 1))) / np.log(10))

    def base(count: Column) -> Column:
        return F.log10((count + 1) / F.lit(float(n + v + 1)))

    scored = materialize(words.select("hash", "c", base(F.col("c")).alias("base"), log10_probability("word", "c").alias("score")))
    top = scored.where(F.col("c") >= _frequent_from(scored)).toArrow().sort_by("hash")
    held = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("hash", "c", "base", "score")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, count, *scores = held.value
        return _score(batches, hashes, count > 0, *scores)

    texts = materialize(source.mapInArrow(score, _SCORED.replace("row long", f"row {source.schema['row'].dataType.simpleString()}")))
    rest = texts.select("row", F.explode("rest").alias("w")).select("row", "w.*").join(scored, "hash").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("k"),
        F.sum(F.col("n") * F.col("base")).alias("b"), F.sum(F.col("n") * F.col("score")).alias("s"))
    more = {c: F.coalesce(c, F.lit(0)) for c in ("k", "b", "s")}
    return texts.drop("rest").join(rest, "row", "left").select(
        F.col("row.id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + more["k"] + int(trained > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base") + more["b"] + base(F.lit(trained))).alias("base_score"),
        (F.col("score") + more["s"] + float(np.log10((trained or 1) / max(n + v, 1)))).alias("score"))
