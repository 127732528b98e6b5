"""Group the spelling variants of a corpus's words.

Letters are hashed to a few symbols. A word's reduced form has few enough
neighbours to list them all: every form that one inserted, deleted or replaced
symbol makes. These are joined with the reduced forms of the vocabulary, and the
words that meet are compared letter by letter.

Every join has the vocabulary on both sides. Its compact files look small enough
to broadcast long after its rows outgrow the driver's memory, so each join is
hinted to sort and merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.words import mix, powers
from rosterloom.session import materialize, ship_rosterloom

#: Latin letters, with those of Western European languages.
RUN = r"[A-Za-zÀ-ÿ]"
#: Symbols that letters are hashed to. More of them mean more neighbours to list, but fewer chance meetings.
SYMBOLS = 8
#: Bits of the fixed-size filter over the vocabulary's reduced forms. It only
#: spares work: whatever it lets through by chance fails the join.
FILTER_BITS = 26
#: Neighbours that a task holds at once.
HELD = 1 << 20
_BASE = 0x2545F4914F6CDD1D


def count_words(documents: DataFrame, least_length: int = 6, least_count: int = 5, *, text_col: str = "text") -> DataFrame:
    """Columns ``word`` and ``n``: the maximal runs of at least so many letters that occur so often, A-Z lower-cased."""
    runs = documents.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"{RUN}{{{least_length},}}"), F.lit(0))).alias("word"))
    lowered = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.groupBy(lowered.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Forms:
    """Hashes of the reduced forms of words of one length, and of the forms one edit away."""

    def __init__(self, words: list[str]) -> None:
        self.count, self.length = len(words), len(words[0])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(self.count, -1)
        self.symbols = mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
        self.powers = powers(_BASE, self.length + 1)
        self.before = np.zeros((self.count, self.length + 1), np.uint64)  # the hash of each beginning
        np.cumsum(self.symbols * self.powers[:-1], axis=1, out=self.before[:, 1:])

    def own(self) -> np.ndarray:
        return mix(self.before[:, -1])

    def neighbours(self) -> Iterator[np.ndarray]:
        """For every word the hashes of its own form and of all forms one edit away, some of them twice, a few places at a time."""
        own, before, up = self.before[:, -1:], self.before, self.powers
        down = np.uint64(pow(_BASE, -1, 1 << 64))
        every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        yield mix(own)
        step = max(1, HELD // (2 * SYMBOLS * self.count))
        for at in range(0, self.length + 1, step):
            insert = before[:, at:at + step] + (own - before[:, at:at + step]) * np.uint64(_BASE)
            yield mix(insert[:, :, None] + up[at:at + step, None] * every).reshape(self.count, -1)
            here = slice(at, min(at + step, self.length))
            rest = own - before[:, 1:][:, here]
            yield mix(before[:, here] + rest * down)
            yield mix((before[:, here] + rest)[:, :, None] + up[here, None] * every).reshape(self.count, -1)


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Places of the words of each length, as many as a task may list the neighbours of."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
        step = max(1, HELD // (2 * SYMBOLS * (int(sizes[same[0]]) + 1)))
        yield from (same[i:i + step] for i in range(0, len(same), step))


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the hash of its reduced form."""
    for batch in batches:
        words, form = batch.column(0).to_pylist(), np.zeros(len(batch), np.uint64)
        for group in _by_length(words):
            form[group] = Forms([words[i] for i in group]).own()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(form.view(np.int64))], names=["word", "n", "form"])


def _neighbours(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each word with the neighbouring forms that pass the filter."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        for group in _by_length(words):
            row, found = [], []
            for forms in Forms([words[i] for i in group]).neighbours():
                slot = forms >> np.uint64(64 - FILTER_BITS)
                at, place = np.nonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                row.append(at)
                found.append(forms[at, place])
            row, found = np.concatenate(row), np.concatenate(found)
            order = np.lexsort((found, row))
            row, found = row[order], found[order]
            first = np.append(True, (row[1:] != row[:-1]) | (found[1:] != found[:-1]))[:len(row)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(group[row[first]])), pa.array(found[first].view(np.int64))], names=["word", "form"])


def _filter_of(forms: DataFrame) -> np.ndarray:
    """The leading bits of all forms' hashes as a bitmap of fixed size."""
    slot = F.shiftrightunsigned("form", 64 - FILTER_BITS)
    found = forms.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(form, {64 - FILTER_BITS}) & 63))")).alias("set")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """Columns ``word``, ``near`` and ``near_n``: all pairs of words that one inserted, deleted or replaced letter tells apart, both ways."""
    ship_rosterloom(words.sparkSession)
    forms = materialize(words.select("word", "n").mapInArrow(_forms, "word string, n long, form long"))
    bits = words.sparkSession.sparkContext.broadcast(_filter_of(forms))
    listed = forms.select("word").mapInArrow(lambda b: _neighbours(b, bits.value), "word string, form long")
    other = forms.select("form", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return listed.join(other.hint("merge"), "form").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(links: DataFrame) -> DataFrame:
    """For each ``word`` that has a ``form``, the last word that its forms lead to.

    Every step is to a word several times as frequent, so the longest way is
    short, and each round halves what is left of it.
    """
    roots = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead each word to the one it is probably a variant of.

    ``words`` has distinct words in ``word`` and their counts in ``n``. A word's
    ``form`` is the most frequent word one edit away (of equals, the first in
    code-point order) if that occurs at least ``ratio`` times as often, else null.
    ``form_n`` is its count, ``n_near`` the number of words one edit away, and
    ``root`` the end of the chain of forms: the word itself if it has none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    led = words.select("word", "n").join(best.hint("merge"), "word", "left")
    variant = -F.col("best.less") >= ratio * F.col("n")
    led = materialize(led.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(variant, F.col("best.form")).alias("form"), F.when(variant, -F.col("best.less")).alias("form_n")))
    return led.join(_roots(led.where("form is not null")).hint("merge"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
