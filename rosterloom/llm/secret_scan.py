"""Find secrets such as keys, tokens and passwords in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.automaton import Automaton
from rosterloom.llm.words import BLOCK_BYTES, blocks, utf8
from rosterloom.session import ship_rosterloom


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` ends in a group that repeats one class of
    characters; matches in which that group has fewer than ``least`` are dropped.
    ``rest`` matches what belongs to the secret after that, on further lines too.
    ``marked_from`` is a smaller minimum for the automaton, which long ones make large."""

    kind: str
    pattern: bytes
    least: int
    rest: bytes = b""
    marked_from: int | None = None

    def long_enough(self) -> bytes:
        """The pattern with the automaton's minimum built in."""
        if not self.pattern.endswith((b"+)", b"+))")):
            raise ValueError(f"the rule {self.kind} must end in a repeated group")
        return b"{%d,})".join(self.pattern.rsplit(b"+)", 1)) % (self.marked_from or self.least)


#: What stands between the lines of a key: line ends, plain or escaped, and the marks of quotes, comments and omissions.
_GAP = rb"""(?:\\+[nrt]?|[\s"'`>#*|,;+/.\xE2\x80\xA6])*+"""
_KEY_HEADERS = rb"(?:" + _GAP + rb"""(?:[A-Z][A-Za-z]*-[A-Za-z-]+:\x20?[^\s\\"']++|(?:Version|Comment|Charset):\x20[^\n\\"']*+))*+"""
#: The rest of a key: all lines through its END line or, without one, what is base64 beyond doubt. Words of a
#: sentence are neither: they share their line and have no digits or capitals inside.
_KEY_BODY = _KEY_HEADERS + rb"(?:" + _GAP + rb"(?:[A-Za-z0-9+/=]{24,}+|[A-Za-z0-9+/=]++(?=[\x20\t\r\"',;+]*+(?:\n|\\+[nr]))))*+" \
    rb"(?:" + _GAP + rb"[A-Za-z0-9+/=]++)?+" + _GAP + rb"-+END [A-Z ]*PRIVATE KEY(?: BLOCK)?-+" \
    rb"|" + _KEY_HEADERS + _GAP + rb"[A-Za-z0-9+/=]{24,}+" \
    rb"(?:" + _GAP + rb"(?:[A-Za-z0-9+/=]{24,}+|(?=[A-Za-z]*[0-9+/=]|[A-Za-z][a-z]*[A-Z])[A-Za-z0-9+/=]++))*+"

RULES = (
    Rule("assign", rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8),
    Rule("access", rb"AKIA([A-Z0-9]+)", 12),
    Rule("hex", rb"([0-9a-f]+)", 32),
    Rule("key_block", rb"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?(-+)", 5, _KEY_BODY),
    Rule("github", rb"gh[opsu]_([A-Za-z0-9]+)", 36, marked_from=1),
    # Keys of Github, Slack, Google and Stripe, and JSON web tokens, whose further parts follow after dots.
    Rule("service", rb"(?:github_pat_|xox[abeoprs]-|AIza|[rs]k_live_|eyJhbGciOi|eyJ0eXAiOi)([A-Za-z0-9_-]+)", 24, rb"(?:\.[A-Za-z0-9_-]+)*+", marked_from=1),
    Rule("aws_secret", rb"""(?i:secret_access_key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/]+)""", 40, marked_from=1),
)


@lru_cache(maxsize=4)
def automaton_of(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([r.long_enough() for r in rules])


def find_spans(texts: list[bytes], rules: tuple[Rule, ...], automaton: Automaton) -> Iterator[list[tuple[int, int, int]]]:
    """For each text the (start, end, rule number) of its secrets, in code points, sorted.

    The automaton marks in one pass the bytes at which some rule matches. Only
    the stretches around those bytes, which no match can leave, are given to the
    rule's own regex, which sets the leftmost matches' exact ends. A rule's
    ``rest`` may lead on from there, up to the end of the text.
    """
    regexes = [re.compile(r.pattern) for r in rules]
    rests = [re.compile(r.rest) for r in rules]
    for part in blocks(texts, 4 * BLOCK_BYTES):
        data = b"\n" + b"\n".join(texts[part]) + b"\n"
        raw = np.frombuffer(data, np.uint8)
        states, cuts = automaton.states(raw)
        ends = automaton.ends[states]
        marked = np.flatnonzero(ends)
        begins = np.cumsum([1, *(len(t) + 1 for t in texts[part])])
        found: dict[int, list[tuple[int, int, int]]] = {}
        for number, (rule, regex) in enumerate(zip(rules, regexes)):
            for k in np.unique(np.searchsorted(cuts, marked[ends[marked] >> number & 1 == 1])).tolist():
                for m in regex.finditer(data, int(cuts[k - 1]) + 1, int(cuts[k])):
                    if m.end(m.lastindex) - m.start(m.lastindex) >= rule.least:
                        text = int(np.searchsorted(begins, m.start(), side="right")) - 1
                        rest = rests[number].match(data, m.end(), int(begins[text + 1]) - 1) if rule.rest else None
                        found.setdefault(text, []).append((m.start(), rest.end() if rest else m.end(), number))
        for i in range(part.stop - part.start):
            if i not in found:
                yield []
                continue
            begin, end = begins[i], begins[i + 1]
            points = np.concatenate([[0], np.cumsum((raw[begin:end] & 0xC0) != 0x80)])  # code points before each byte
            yield [(int(points[a - begin]), int(points[b - begin]), n) for a, b, n in
                   sorted(found[i], key=lambda s: (s[0], s[2], s[1]))]


def _named(texts: pa.Array, rules: tuple[Rule, ...], automaton: Automaton) -> list[list[dict]]:
    return [[{"kind": rules[n].kind, "start": a, "end": b} for a, b, n in s] for s in find_spans(utf8(texts), rules, automaton)]


def secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets of a text as ``array<struct<kind, start, end>>``.

    ``start`` and ``end`` count code points, end exclusive; sorted by start, then
    in the order of the rules. Matches of one rule don't overlap, those of two
    rules may. An empty or null text has none.
    """
    ship_rosterloom(SparkSession.active())
    rules = tuple(rules)
    automaton = automaton_of(rules)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(_named(texts, rules, automaton), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(text)


def redact(text: Column | str, spans: Column | str | None = None, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of every secret; overlapping spans become one mark. A null text stays null.

    Without ``spans``, those that ``secret_spans`` gives are found on the way. Each
    task then needs one Python worker, not one to find them and one to redact.
    """
    def marked(texts: pa.Array, spans: list[list[dict] | None]) -> pa.Array:
        return pa.array([_redact(t, s, mark) if t and s else t for t, s in zip(texts.to_pylist(), spans)], pa.string())

    if spans is None:
        ship_rosterloom(SparkSession.active())
        automaton = automaton_of(RULES)

        @F.arrow_udf("string")
        def searched(texts: pa.Array) -> pa.Array:
            return marked(texts, _named(texts, RULES, automaton))

        return searched(text)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return marked(texts, spans.to_pylist())

    return redacted(text, spans)


def _redact(text: str, spans: list[dict], mark: str) -> str:
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += text[at:s["start"]], mark
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])
