"""Words of Arrow text columns and their hashes, computed on the raw UTF-8 bytes with numpy.

A batch of texts is one byte buffer, so words are found and hashed for all its documents at once.
Separators are single bytes below 0x80 and therefore never fall inside a multi-byte character.
Hashes are 64-bit polynomials over the bytes of a word, finished by a bijective mix; they are the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = b" \t\n\x0b\x0c\r"
SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective mix of 64-bit values (the finisher of the public-domain splitmix64 generator)."""
    x = values.astype(np.uint64) + np.uint64((_BASE * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers_to(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(of: int) -> np.ndarray:
        factors = np.full(size, of, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(base), powers(pow(base, -1, 1 << 64))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n or more powers of an odd base modulo 2^64, and of its inverse."""
    return _powers_to(base, max(1 << 16, 1 << (n - 1).bit_length()))


@lru_cache(maxsize=8)
def _byte_values(spaces: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    in_word = np.ones(256, bool)
    in_word[list(spaces)] = False
    return mix64(codes, 7), in_word


@dataclass
class Words:
    """Words of several documents in order; those of document i are first[i]:first[i + 1].

    starts and ends are byte positions in the joined texts, as text_bytes() gives them.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 offsets between them; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _segments(in_word: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about SEGMENT_BYTES that never cut a word."""
    size, begin = len(in_word), 0
    while begin < size:
        end = min(begin + SEGMENT_BYTES, size)
        if end < size:
            gaps = np.flatnonzero(~in_word[begin:end])
            cut = begin + int(gaps[-1]) + 1 if len(gaps) else begin
            cut = max(cut, int(breaks[np.searchsorted(breaks, end, "right") - 1]))
            if cut <= begin:  # one word fills the segment: go on to its end
                stop = int(breaks[np.searchsorted(breaks, end)])
                gaps = np.flatnonzero(~in_word[end:stop])
                cut = end + int(gaps[0]) if len(gaps) else stop
            end = cut
        yield begin, end
        begin = end


def scan_words(texts: pa.Array, lower: bool = False, spaces: bytes = SPACES) -> Words:
    """Every word of every text, hashed; `lower` treats A-Z as a-z."""
    data, breaks = text_bytes(texts)
    values, word_bytes = _byte_values(spaces, lower)
    in_word = word_bytes[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[breaks] = True
    starts_of, ends_of, hashes_of = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin, end in _segments(in_word, breaks):
        inside, new = in_word[begin:end], opens[begin:end]
        is_start = inside.copy()
        is_start[1:] &= ~inside[:-1] | new[1:]
        is_end = inside.copy()
        is_end[:-1] &= ~inside[1:] | new[1:]
        starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end) + 1
        up, down = _powers(_BASE, end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(values[data[begin:end]] * up[:end - begin], out=sums[1:])
        hashes_of.append(mix64((sums[ends] - sums[starts]) * down[starts]))
        starts_of.append(starts + begin)
        ends_of.append(ends + begin)
    starts = np.concatenate(starts_of)
    return Words(np.concatenate(hashes_of), np.searchsorted(starts, breaks), starts, np.concatenate(ends_of))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of `size` consecutive words; runs may cross documents, which the caller masks."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(0xD1342543DE82EF95, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((mix64(hashes, seed) if seed else hashes) * up[:n], out=sums[1:])
    return mix64((sums[size:] - sums[:n - size + 1]) * down[:n - size + 1], seed)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each position where a window of `size` words could start: does it end in the same document?"""
    n = int(first[-1])
    if n < size:
        return np.zeros(0, bool)
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)[:n - size + 1]
    return np.arange(n - size + 1) + size <= ends


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most `limit` text bytes, or one row where a text alone is longer."""
    for batch in batches:
        _, breaks = text_bytes(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(breaks, breaks[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
