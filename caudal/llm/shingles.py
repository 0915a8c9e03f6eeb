"""Word and n-gram hashes of whole Arrow batches of texts, as vectorised numpy passes.

Words are the maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``.  A batch is one
byte buffer; hashes are 64-bit polynomials taken as differences of running
sums, so a batch of any mix of text lengths costs a fixed number of passes
over its bytes and no Python work per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Text hashed at once; the work arrays take some 100 times as much.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    size = 1 << max(16, (max(n, 1) - 1).bit_length())
    return _powers(int(base), size)[:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 offsets of the texts; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, in order, and the n + 1 word offsets of the texts.

    ``lower`` folds A-Z only, so that other letters keep their bytes.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.empty(n + 1, dtype=bool)
    inside[:n] = ~space
    inside[n] = False
    # a text starts a word even where the text before it ended without a space
    first = np.empty(n, dtype=bool)
    first[0] = inside[0]
    first[1:] = inside[1:n] & ~inside[: n - 1]
    last = inside[:n] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    running = np.empty(n + 1, dtype=np.uint64)
    running[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=running[1:])
    sums = (running[ends] - running[starts]) * powers(INVERSE, n)[starts]
    return mix(sums), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the text of each run.

    A text of fewer words, but at least one, has its whole word sequence as
    its only window.
    """
    counts = np.diff(bounds)
    texts = np.repeat(np.arange(len(counts)), np.where(counts >= width, counts - width + 1, np.minimum(counts, 1)))
    if not len(texts):
        return np.zeros(0, np.uint64), texts
    each = np.bincount(texts, minlength=len(counts))
    starts = np.arange(len(texts)) - np.repeat(np.cumsum(each) - each, each) + bounds[:-1][texts]
    length = np.minimum(width, counts[texts])
    out = np.zeros(len(texts), np.uint64)
    for k in range(width):
        there = np.minimum(starts + k, len(words) - 1)
        out = out * BASE + np.where(k < length, words[there], np.uint64(0))
    return mix(out + length.astype(np.uint64)), texts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of every text, ascending, and their n + 1 offsets."""
    data, offsets = utf8(texts)
    hashes, owners = window_hashes(*word_hashes(data, offsets), width)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owners[order], kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(len(offsets)))


def pieces(texts: pa.Array, most_bytes: int = CHUNK_BYTES):
    """(first row, rows) slices of a batch of about ``most_bytes`` each, so that work arrays stay small."""
    _, offsets = utf8(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(len(texts), max(end, row + 1))
        yield row, texts.slice(row, end - row)
        row = end
