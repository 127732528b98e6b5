"""Words of many UTF-8 texts at once, as numpy arrays of byte offsets and hashes.

Both word rules used here are decided byte by byte: every byte of a character
outside ASCII is 0x80 or above, so a table over the 256 byte values says what
belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Anything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Letters, digits and every character outside ASCII; for lower-cased text.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

#: Texts are worked on in blocks of about this many bytes, so that the arrays
#: of a block stay small; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SEED = 0x9E3779B97F4A7C15
_ODD = 0x2545F4914F6CDD1D
_BYTE_CODES = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null is empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of the list that hold about ``size`` bytes each."""
    first = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > size:
            yield slice(first, i)
            first, held = i, 0
        held += len(t)
    if first < len(texts):
        yield slice(first, len(texts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 … base**(n-1) modulo 2**64."""
    p = np.full(max(n, 1), base, np.uint64)
    p[0] = 1
    return np.cumprod(p)


def window_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray, base: int = _ODD) -> np.ndarray:
    """Rabin-Karp hashes of ``values[first:end]`` for many windows at once.

    The base is odd, so it has an inverse modulo 2**64 and a window's hash is a
    difference of prefix sums shifted back to the window's start.
    """
    up, down = _power_pair(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[first]) * down[first])


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_pair(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        known = powers(base, size), powers(pow(base, -1, 1 << 64), size)
        if size == 2 * BLOCK_BYTES:
            _POWERS[base] = known
    return known


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: bytes  # the texts, separated by line feeds
    start: np.ndarray  # of each word in data
    end: np.ndarray
    bounds: np.ndarray  # words bounds[i] to bounds[i + 1] are those of text i

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        return window_hashes(_BYTE_CODES[np.frombuffer(self.data, np.uint8)], self.start, self.end)

    def runs(self, length: int) -> np.ndarray:
        """Index of the first word of every run of ``length`` words inside one text."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self.start)) + length <= last)


def split(texts: list[bytes], word_bytes: np.ndarray) -> Words:
    """Cut each text into its longest runs of ``word_bytes``, a table of 256 truth values."""
    data = b"\n" + b"\n".join(texts) + b"\n"
    inside = word_bytes[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, np.searchsorted(start, begins))
