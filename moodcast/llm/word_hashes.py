"""Word boundaries and 64-bit word hashes of whole Arrow string columns.

Everything works on the UTF-8 bytes of a batch at once, so the cost per word is a few array
operations and no Python object is made for it.  A word's hash is a polynomial over its
bytes, taken from running sums, and then mixed so that all bits are usable.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that are hashed together.  The running sums take 8 bytes for each, so this bounds
# the memory whatever the length of a text.
CHUNK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value that each contributes to a hash."""

    in_word: np.ndarray
    value: np.ndarray
    #: A word also ends between a byte of kind 1 and one of kind 2; None if there are no kinds.
    kind: np.ndarray | None = None


def _alphabet(separators: bytes, kind: np.ndarray | None = None) -> Alphabet:
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    value = _BYTE_VALUES.copy()
    value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return Alphabet(in_word, value, kind)


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    kind[[c for c in range(128) if chr(c).isalnum()]] = 1
    kind[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2
    return kind


#: Words end at blanks, tabs and line ends; A-Z equal a-z.
BLANK_SEPARATED = _alphabet(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and anything beyond ASCII; A-Z equal a-z.
ALPHANUMERIC = _alphabet(bytes(c for c in range(128) if not chr(c).isalnum()))


#: Like the first, but ASCII punctuation is cut off from ASCII letters and digits.  An apostrophe is not.
PUNCTUATION_APART = _alphabet(b" \t\n\v\f\r", _kinds())


class Words(NamedTuple):
    """Words of some texts: hashes, byte positions, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_KNOWN_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """At least ``n`` successive powers of ``base``, kept for the next call."""
    known = _KNOWN_POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK), base)
        known[0] = 1
        known = _KNOWN_POWERS[int(base)] = np.cumprod(known, dtype=np.uint64)
    return known


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        size = int(ends[last - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(alphabet.value[data[base : base + size]] * _powers(_BASE, size)[:size], out=sums[1:])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * _powers(_INVERSE, size)[at]
        first = last
    return mixed(out)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``CHUNK`` bytes: first and end row, bytes, and text offsets.

    A null counts as an empty text.  A longer text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words_of(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Find and hash the words of one run of texts, as ``text_slices`` gives it."""
    word = alphabet.in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if alphabet.kind is not None:
        kind = alphabet.kind[data]
        edge[1:-1] |= kind[1:] + kind[:-1] == 3
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    finishes[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(_hash_words(data, starts, ends, alphabet), starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    return mixed(out)


def long_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Like ``windows``, with other hashes and from running sums, so that the cost does not grow with ``size``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes))[: len(hashes)], out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * _powers(_INVERSE, n)[:n])
