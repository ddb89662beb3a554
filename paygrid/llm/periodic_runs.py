"""Runs of periodically repeated words, found through Lyndon words.

A run is a stretch of words that repeats with some period and that no
neighbouring word extends, such as a menu or a boilerplate block pasted several
times in a row.  Every run holds a Lyndon word as long as its period, and it is
the longest one at its place under the words' order or under the reverse order.
So the longest Lyndon words of both orders propose all runs:

1. Only words inside a repeated window can lie in a run of the least length;
   the other words are left out.
2. The grouping phase of Baier's suffix sorter yields the longest Lyndon word at
   every place directly, with equal words in one group (once per order).
3. The first of several equal Lyndon words in a row is extended to both sides as
   far as words one period apart are equal, which gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paygrid.llm.words import mix, slices, windows, word_hashes

MIN_WORDS = 12
# Words compared for all candidates at once, before the few long ones are followed one by one.
_STEPS = 32


def lyndon_words(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word at each place, and a number that equal ones share.

    Places start in one group per symbol.  Groups are taken from the greatest
    down; each place of a group lengthens the word of the nearest place before
    it that is still to come, and places lengthened alike form a new group
    right above their old one.  Linear but for sorting within groups.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(symbols[order]) != 0)) if n else np.zeros(0, np.int64)
    sizes, groups, places = np.zeros(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    sizes[first] = np.diff(np.append(first, n))
    groups[order], places[order] = np.repeat(first, sizes[first]), np.arange(n)
    # plain lists, since single items of arrays are slow to read
    sorted_, size, group, place = order.tolist(), sizes.tolist(), groups.tolist(), places.tolist()
    before, after, length = list(range(-1, n - 1)), list(range(1, n + 2)), [1] * n

    def move_up(p: int) -> int:
        """Put a place at the end of its group and cut it off; returns the group it left."""
        own = group[p]
        size[own] -= 1
        last, at = own + size[own], place[p]
        other = sorted_[last]
        sorted_[at], place[other] = other, at
        sorted_[last], place[p] = p, last
        return own

    end = n
    while end:
        start = group[sorted_[end - 1]]
        if end - start == 1:
            i = sorted_[start]
            p, nxt = before[i], after[i]
            if nxt < n:
                before[nxt] = p
            if p >= 0:
                after[p] = nxt
                length[p] += length[i]
                if size[group[p]] > 1:
                    move_up(p)
                    group[p] = place[p]
                    size[place[p]] = 1
        else:
            members = sorted(sorted_[start:end])
            times: dict[int, int] = {}
            for i in members:
                p, nxt = before[i], after[i]
                if nxt < n:
                    before[nxt] = p
                if p >= 0:
                    after[p] = nxt
                    times[p] = times.get(p, 0) + 1
            each = length[members[0]]
            alike: dict[int, list[int]] = {}
            for p, k in times.items():
                length[p] += k * each
                alike.setdefault(k, []).append(p)
            for k in sorted(alike, reverse=True):
                left: dict[int, int] = {}
                for p in alike[k]:
                    own = move_up(p)
                    left[own] = left.get(own, 0) + 1
                new = {own: own + size[own] for own in left}
                for own, count in left.items():
                    size[new[own]] = count
                for p in alike[k]:
                    group[p] = new[group[p]]
        end = start
    return np.array(length, dtype=np.int64), np.array(group, dtype=np.int64)


def _common(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes from each ``a`` on equal those from ``b`` (a < b) on; the last code differs from all others."""
    found = np.zeros(len(a), dtype=np.int64)
    active = np.arange(len(a))
    for k in range(_STEPS):
        active = active[codes[a[active] + k] == codes[b[active] + k]]
        found[active] = k + 1
        if not len(active):
            return found
    for c in active.tolist():
        done, size = _STEPS, 4 * _STEPS
        while True:
            y = codes[b[c] + done:b[c] + done + size]
            differ = np.flatnonzero(codes[a[c] + done:a[c] + done + len(y)] != y)
            if len(differ):
                found[c] = done + differ[0]
                break
            done, size = done + len(y), 2 * size
    return found


def _runs(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of at least ``least`` symbols; 0 separates stretches, and stands first and last."""
    n = len(symbols)
    apart = symbols == 0
    codes = np.where(apart, -1 - np.arange(n), symbols)
    found = []
    for ranks in (symbols, np.where(apart, 0, symbols.max() + 1 - symbols)):
        period, group = lyndon_words(ranks)
        at = np.flatnonzero(~apart)
        at = at[codes[at] == codes[at + period[at]]]
        earlier = at - period[at]
        at = at[(earlier < 0) | (group[earlier] != group[at])]
        p = period[at]
        right = _common(codes, at, at + p)
        left = _common(codes[::-1], n - at - p, n - at) if len(at) else right
        found.append(np.column_stack([at - left, left + p + right, p]))
    runs = np.unique(np.concatenate(found), axis=0)
    return tuple(runs[runs[:, 1] >= np.maximum(least, 2 * runs[:, 2])].T)


def _repeated(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that their text repeats."""
    hashes, window_at = windows(words, at, width, short=False)
    text = np.repeat(np.arange(len(at) - 1), np.diff(window_at))
    own = hashes + mix(text.astype(np.uint64))
    order = np.argsort(own)
    same = np.flatnonzero(own[order][1:] == own[order][:-1])
    again = np.unique(order[np.concatenate([same, same + 1])])
    first = again - window_at[text[again]] + at[text[again]]
    steps = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + width, minlength=len(words) + 1)[:len(words) + 1]
    return np.cumsum(steps)[:-1] > 0


def text_runs(texts: pa.Array, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all texts as (text, start, length, period) columns, ordered, and each text's offsets in their words."""
    words, at = word_hashes(texts)
    none = np.zeros(0, np.int64)
    inside = np.flatnonzero(_repeated(words, at, least // 2)) if len(words) else none
    if not len(inside):
        return none, none, none, none, at
    text = np.searchsorted(at, inside, side="right") - 1
    begins = np.append(True, (np.diff(inside) > 1) | (np.diff(text) > 0))
    place = np.arange(len(inside)) + np.cumsum(begins)
    symbols = np.zeros(place[-1] + 2, dtype=np.int64)
    symbols[place] = np.unique(words[inside], return_inverse=True)[1] + 1
    start, length, period = _runs(symbols, least)
    own = np.searchsorted(place, start)
    return text[own], inside[own] - at[text[own]], length, period, at


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, start, length, period, at = text_runs(batch.column("text"), least)
            first = at[text] + start
            steps = np.bincount(first + period, minlength=at[-1] + 1) - np.bincount(first + length, minlength=at[-1] + 1)
            kept = np.cumsum(steps)[:-1] == 0
            owners = set(text.tolist())
            collapsed = []
            for k, value in enumerate(batch.column("text").to_pylist()):
                parts = (value or "").encode().split()
                collapsed.append(b" ".join(compress(parts, kept[at[k]:at[k + 1]].tolist()) if k in owners else parts))
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], names=["start", "length", "period"])
            offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at), pa.int64()), pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "n_words", "runs", "collapsed_text"])
    return run


def find_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """All runs of at least ``least`` words (and two periods) in every text, and the text with each run reduced to one period.

    Words are separated by ASCII white space and compared unchanged.  Reads
    ``doc_id`` and ``text``; a null or empty text has no words and no runs.
    Returns one row per input row, repeated rows included: ``doc_id``,
    ``n_words``, ``runs`` (start from word 0, length and smallest period, all in
    words, ordered by start and period; runs may overlap) and
    ``collapsed_text``: the words that no run holds after its first period,
    joined by one space.
    """
    if least < 2:
        raise ValueError("a run has at least two words")
    return docs.select("doc_id", "text").mapInArrow(_find(least), "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
