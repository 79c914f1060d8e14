"""Words, lines and shingles of many texts at once, as numpy arrays.

Arrow hands a task the texts of a batch as one byte buffer.  The functions
here cut it into pieces of bounded size and find words, hashes and shingles
with array operations, so no Python code runs per word.

A word is a run of bytes outside ``0x20`` and ``0x09-0x0D``; those separators
are ASCII, so cutting UTF-8 bytes equals cutting code points.  Hashes have 64
bits and are equal for equal words in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text whose words are found at a time; the arrays for them take many times as much.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_LOOSE = _FOLDED.copy()
_LOOSE[48:58] = _EXACT[48]


class _Powers:
    """Powers of an odd number modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            size = max(n, SLICE_BYTES + 8)
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An order-dependent hash of ``values[start:end]`` for every given range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    shift = _DOWN.upto(len(values) + 1)[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts; ``bounds[i]:bounds[i+1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    separators: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.texts), self.counts())

    def hashes(self, fold: str = "exact") -> np.ndarray:
        """``exact`` keeps case, ``lower`` folds A-Z, ``loose`` also all digits into one."""
        table = {"exact": _EXACT, "lower": _FOLDED, "loose": _LOOSE}[fold]
        return range_hashes(table[self.data], self.starts, self.ends)


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def word_slices(texts: pa.Array, separators: np.ndarray = _SEPARATOR) -> Iterator[tuple[int, Words]]:
    """``(index of the first text, its slice's words)``; a slice has one text or about 256 kB.

    ``separators`` tells for each byte whether it parts words; only ASCII may.
    """
    data, bounds = text_buffers(texts)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        piece = data[bounds[first] : bounds[last]]
        yield first, find_words(piece, bounds[first : last + 1] - bounds[first], separators)
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SEPARATOR) -> Words:
    separators = separators[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, offsets, separators, starts, ends, np.searchsorted(starts, offsets))


def encoded_words(words: Words) -> pa.DictionaryArray:
    """All words as byte strings, each distinct one held once."""
    if not len(words):
        return pa.array([], pa.large_binary()).dictionary_encode()
    # Words and the gaps between them alternate in the bytes.
    bounds = np.column_stack([words.starts, words.ends]).ravel().astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(words.data)]
    both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return both.take(pa.array(np.arange(0, len(bounds), 2))).dictionary_encode()


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, and each text's bounds in them.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    counts, n = words.counts(), len(words)
    last = np.repeat(words.bounds[1:], counts)
    at = np.arange(n)
    first = np.repeat(words.bounds[:-1], counts)
    starts = np.flatnonzero((at + size <= last) | ((at == first) & (last - first < size)))
    found = range_hashes(hashes, starts, np.minimum(starts + size, last[starts])) if n else hashes
    return found, np.searchsorted(starts, words.bounds)


@dataclass
class Lines:
    """Lines that hold a word: their text, their range of words and their range of bytes."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_lines(words: Words) -> Lines:
    """The lines of all texts, cut at line feeds, that have at least one word."""
    feeds = np.concatenate([[-1], np.flatnonzero(words.data == 10), [len(words.data)]])
    line = np.searchsorted(feeds, words.starts)
    owner = words.owner()
    new = np.ones(len(words), bool)
    new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    line, owner = line[first], owner[first]
    starts = np.maximum(feeds[line - 1] + 1, words.offsets[owner])
    ends = np.minimum(feeds[line], words.offsets[owner + 1])
    return Lines(owner, first, np.append(first[1:], len(words))[: len(first)], starts, ends)


def per_text(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])
