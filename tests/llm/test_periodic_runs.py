"""Lyndon words and runs against their definitions, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from paygrid.llm.periodic_runs import find_runs, lyndon_words


def _lyndon(s: list[int], i: int) -> tuple[int, ...]:
    words = (s[i:j] for j in range(len(s), i, -1))
    return tuple(next(w for w in words if all(w < w[k:] for k in range(1, len(w)))))


def _runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 2 + 1):
        for start in range(len(words) - period):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            extended = start and words[start - 1] == words[start - 1 + period]
            if len(stretch) >= max(least, 2 * period) and not extended and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.add((start, len(stretch), period))
    return sorted(found)


def test_lyndon_words():
    draw = random.Random(1)
    for _ in range(400):
        s = [draw.randint(1, 3) for _ in range(draw.randint(0, 14))]
        length, group = lyndon_words(np.array(s, dtype=np.int64))
        expected = [_lyndon(s, i) for i in range(len(s))]
        assert length.tolist() == [len(w) for w in expected]
        assert len(set(zip(group.tolist(), expected))) == len(set(group.tolist())) == len(set(expected))


def test_runs_and_collapsed_texts(spark):
    draw = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 11, "a " * 12, "é\t" * 60, " ".join(map(str, range(200))) + " x y" * 90]
    for _ in range(150):
        words = draw.choices("abcdefgh"[:draw.choice([1, 2, 3, 8])], k=draw.randint(0, 50))
        at = draw.randint(0, len(words))
        words[at:at] = draw.choices("abcxyz", k=draw.randint(1, 6)) * draw.randint(1, 9)
        texts.append("  ".join(words))
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "b " * 20, None, None), (3, "a", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string").repartition(3)
    found = find_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = _runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert by_id[i].n_words == len(words)
        assert [tuple(r) for r in by_id[i].runs] == runs
        assert by_id[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
