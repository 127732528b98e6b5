"""Token counts of every beginning of a text, for a byte-level BPE tokenizer.

The last token of a beginning's encoding is the one token that ends there and
that the tokenizer would keep apart from the last token before it. So one pass
over the bytes finds the exact count of every beginning from counts already
known. With these counts stored, cutting a text to a token budget, or asking what
a cut would leave, needs no further encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.cells import WHITE_SPACE
from rosterloom.llm.words import blocks
from rosterloom.session import ship_rosterloom

#: How the tokenizer cuts a text into runs before it merges bytes.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Up to here, every version of Unicode has the same letters, digits and white space.
SETTLED = "\u04FF"
#: White space before a word: cut off behind it, all of it is one run, though the word may take its last space.
GAPS = re.compile(f"[{WHITE_SPACE}]{{2,}}(?=[^{WHITE_SPACE}])")
#: Endings that the tokenizer splits off whole; cut short, they fall apart at the apostrophe.
LONG_ENDINGS = frozenset(["'re", "'ve", "'ll"])
#: Runs a worker remembers at once, and the longest that it does.
REMEMBERED, LONGEST = 1 << 19, 64
#: Bytes of a run's beginning whose counts are remembered apart.
HEAD = 6


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: printable ones stand for themselves, others follow from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PrefixCounts(dict):
    """For a run of text, how much each of its characters adds to the token count, as int32 bytes."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Ids are one higher here, so that 0 can say that there is no token.
        self.tokens = {t: i + 1 for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.names = {i: t for t, i in self.tokens.items()}
        self.tails = frozenset(t[i:] for t in self.tokens for i in range(len(t)))
        special = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.byte_characters = byte_characters()
        self.kept: dict[int, bool] = {}
        self.heads: dict[str, tuple[list[int], list[int]]] = {}

    def keeps(self, before: int, token: int) -> bool:
        """Whether the tokenizer leaves these two tokens apart; none is before the first."""
        if len(self.kept) > REMEMBERED:
            self.kept.clear()
        found = [t.id + 1 for t in self.tokenizer.model.tokenize((self.names[before] if before else "") + self.names[token])]
        known = self.kept[before << 32 | token] = found == ([before, token] if before else [token])
        return known

    def extend(self, text: str, last: list[int], counts: list[int]) -> None:
        """Find the last token and the token count of every further beginning of a run, written in byte characters."""
        tokens, kept = self.tokens, self.kept
        for end in range(len(last), len(text) + 1):
            start = end - 1
            while True:
                part = text[start:end]
                token = tokens.get(part)
                if token:
                    before = last[start]
                    apart = kept.get(before << 32 | token)
                    if apart or apart is None and self.keeps(before, token):
                        break
                start -= 1
                if start < 0 or part not in self.tails:
                    raise ValueError(f"no token ends {text[:40]!r} at byte {end}")
            last.append(token)
            counts.append(counts[start] + 1)

    def of_run(self, run: str) -> list[int]:
        """Token counts of the beginnings of text that is merged as one run, after each of its characters."""
        code = self.byte_characters
        data = run.encode()
        text = "".join([code[b] for b in data])
        # Many words begin alike.
        head = text[:HEAD]
        if (known := self.heads.get(head)) is None:
            known = self.heads[head] = [0], [0]
            self.extend(head, *known)
        last, counts = known[0].copy(), known[1].copy()
        self.extend(text, last, counts)
        return counts[1:] if len(data) == len(run) else \
            [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def __missing__(self, run: str) -> bytes:
        counts = self.of_run(run)
        if run in LONG_ENDINGS:
            counts[1] = 2
        added = array("i", map(sub, counts, [0, *counts])).tobytes()
        if len(run) <= LONGEST:
            self[run] = added
        return added

    def of_plain(self, text: str) -> np.ndarray:
        """Counts of the first 0, 1, … characters of a text without special tokens."""
        runs = RUNS.findall(text) if not text or max(text) <= SETTLED else \
            [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        counts = np.cumsum(np.frombuffer(b"".join([bytes(4), *map(self.__getitem__, runs)]), np.int32), dtype=np.int32)
        for gap in GAPS.finditer(text):
            counts[gap.end()] = counts[gap.start()] + np.frombuffer(self[gap[0]], np.int32).sum()
        return counts

    def of_text(self, text: str) -> np.ndarray:
        """Counts of the first 0, 1, … characters of a text."""
        if len(self) > REMEMBERED:
            self.clear()
            self.heads.clear()
        parts, start, before = [], 0, 0
        for found in self.special.finditer(text):
            # Until its last character is there, a special token is ordinary text.
            counts = before + self.of_plain(text[start:found.end() - 1])
            parts.append(counts)
            before, start = counts[found.start() - start] + 1, found.end()
        return np.concatenate([*parts, before + self.of_plain(text[start:])]) if parts else self.of_plain(text)


@lru_cache(maxsize=1)
def _prefix_counts(definition: str) -> PrefixCounts:
    return PrefixCounts(definition)


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    known = _prefix_counts(definition)
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for part in blocks(texts):
            counts = [known.of_text(t) for t in texts[part]]
            bounds = np.cumsum([0, *map(len, counts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.start:part.stop], pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate(counts)))],
                names=["id", "prefix_tokens"])


def count_tokens(documents: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``prefix_tokens``, whose element n is the number of tokens of the text's first n characters.

    The tokenizer is a byte-level BPE that splits words at white space as GPT-2
    does. Special tokens written out in a text count as one. A null or empty text
    has the single element 0. Texts are counted whole, in one narrow pass.
    """
    spark = documents.sparkSession
    ship_rosterloom(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(lambda b: _count(b, definition.value),
                             f"id {source.schema['id'].dataType.simpleString()}, prefix_tokens array<int>").withColumnRenamed("id", id_col)


def tokens_of(prefix_tokens: Column | str, characters: Column | int | None = None) -> Column:
    """Tokens of a text's first ``characters`` characters, or of all of it."""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    last = F.size(counts) - 1
    return F.get(counts, last if characters is None else F.least(F.lit(characters), last))


def longest_within(prefix_tokens: Column | str, budget: int) -> Column:
    """The most characters from a text's start that make at most ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i)))
