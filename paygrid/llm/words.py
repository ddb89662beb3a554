"""Hashes of words and word windows for whole batches of texts at once.

Texts arrive as Arrow string arrays.  Their bytes lie one after another in one
buffer, so the hashes of all words of a batch come from a few numpy passes
over that buffer, without a Python object per word.  A word is a maximal run
of bytes other than ASCII white space (0x20, 0x09 to 0x0D); UTF-8 never uses
those bytes inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], dtype=np.uint8)

# Bytes hashed in one pass; bounds the working arrays, not the texts.
SEGMENT_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20250117))
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[SPACES] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[SPACES] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _powers(n: int) -> np.ndarray:
    factors = np.full(n, _BASE, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every text's words in order, and each text's offsets in them.

    ``fold_case`` gives A-Z the hashes of a-z and leaves other letters alone.
    """
    data, at = text_bytes(texts)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), SEGMENT_BYTES)), len(starts)))
    powers = _powers(64)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        begin, end = starts[lo], starts[hi] if hi < len(starts) else len(data)
        own = starts[lo:hi] - begin
        spans = np.diff(own, append=end - begin)
        if spans.max() > len(powers):
            powers = _powers(int(spans.max()))
        place = np.arange(end - begin) - np.repeat(own, spans)
        values = codes[data[begin:end]]
        values *= powers[place]
        hashes[lo:hi] = np.add.reduceat(values, own)
    return mix(hashes), np.searchsorted(starts, at)


def windows(words: np.ndarray, at: np.ndarray, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of each text, and each text's offsets in them.

    With ``short``, a text of fewer words (one at least) has its whole word
    sequence as its only window; otherwise it has none.
    """
    counts = np.diff(at)
    full = np.maximum(counts - width + 1, 0)
    factors = [np.uint64(pow(_WINDOW_BASE, k + 1, 2**64)) for k in range(width)]
    sums = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k, factor in enumerate(factors):
        sums += words[k:k + len(sums)] * factor
    made = full + ((counts > 0) & (counts < width) if short else 0)
    out_at = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(out_at[-1], dtype=np.uint64)
    # window starts that leave room for a whole window in their own text
    whole = np.repeat(at[:-1] - np.concatenate([[0], np.cumsum(full)])[:-1], full) + np.arange(full.sum())
    slots = np.repeat(out_at[:-1] - np.concatenate([[0], np.cumsum(full)])[:-1], full) + np.arange(full.sum())
    out[slots] = sums[whole]
    if short:
        few = np.flatnonzero((counts > 0) & (counts < width))
        total = counts[few].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
        for k, factor in enumerate(factors[:-1]):
            there = counts[few] > k
            total[there] += words[at[few[there]] + k] * factor
        out[out_at[few]] = total
    return mix(out), out_at


# Text that an operator holds in its working arrays at a time.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        lo = 0
        while lo < len(batch):
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
