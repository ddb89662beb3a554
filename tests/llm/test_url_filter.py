"""URL verdicts against plain Python versions of the rules and of the character models, on made-up URLs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from paygrid.llm.url_filter import CONTEXT, SMOOTHING, Rule, judge_urls

RULES = [Rule(True, "org", "/"), Rule(False, "good.org", "/es/"), Rule(False, "good.org", "/es/x"), Rule(True, "com", "/fr/"), Rule(False, "com", "/de/")]


def _parts(url: str | None) -> tuple[str, str]:
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def _rule(host: str, path: str) -> Rule | None:
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.name), default=None)


def _symbols(url: str) -> str:
    return "^" * CONTEXT + "".join(c if c in "abcdefghijklmnopqrstuvwxyz/.-" else "0" if c in "0123456789" else "*" for c in url.lower()) + "^"


def _log_likelihood(urls: list[str], url: str) -> float:
    """Mean over the URL's characters, by a model of ``urls``."""
    seen, contexts = Counter(), Counter()
    for text in map(_symbols, urls):
        for i in range(CONTEXT, len(text)):
            for n in range(CONTEXT + 1):
                seen[text[i - n:i + 1]] += 1
                contexts[n, text[i - n:i]] += 1
    text, total = _symbols(url), 0.0
    for i in range(CONTEXT, len(text)):
        p = 1 / 32
        for n in range(CONTEXT + 1):
            p = (seen[text[i - n:i + 1]] + SMOOTHING * p) / (contexts[n, text[i - n:i]] + SMOOTHING)
        total += math.log(p)
    return total / (len(text) - CONTEXT)


def _judge(spark, urls: list[str | None]) -> list:
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, code string")
    found = judge_urls(pages.repartition(3), RULES).collect()
    assert sorted(r.page_id for r in found) == list(range(len(urls)))
    return sorted(found, key=lambda r: r.page_id)


def test_rules_and_scores(spark):
    draw = random.Random(4)
    urls: list[str | None] = [None, "", "no scheme.org/", "http://", "x://ORG", "x://org/", "x://good.org/es/x?y#z", "x://notgood.org/es/", "x://a.Good.org/es/\nq", "x://com?/de/", "a://b.com/fr/c://d.com/de/", "é://ÄB.org/ñ"]
    for _ in range(120):
        good = draw.random() < 0.5
        host = "".join(draw.choices("abc" if good else "xyz", k=4))
        urls.append(f"https://{host}.{draw.choice(['com', 'net', 'com'])}/{'fr' if good else 'de'}/{draw.randint(1, 99)}")
    found = _judge(spark, urls + urls[-1:])
    expected = [_rule(*_parts(u)) for u in urls]
    assert [(r.host, r.path, r.rule) for r in found[:-1]] == [(*_parts(u), e and e.name) for u, e in zip(urls, expected)]
    assert found[-1][1:] == found[-2][1:]
    assert all(r.allow == e.allow for r, e in zip(found, expected) if e)
    known = [(u, e.allow) for u, e in zip([*urls, urls[-1]], [*expected, expected[-1]]) if e]
    plain = [_log_likelihood([u for u, a in known if a], u or "") - _log_likelihood([u for u, a in known if not a], u or "") for u in urls]
    limit = plain[0] - found[0].score
    assert [r.score + limit for r in found[:-1]] == pytest.approx(plain, abs=1e-5)
    unruled = [(r.allow, "/fr/" in u) for r, u, e in zip(found[12:], urls[12:], expected[12:]) if not e]
    assert len(unruled) > 20 and all(a == b for a, b in unruled)


def test_without_rejected_urls_and_without_rows(spark):
    found = _judge(spark, ["x://a.org/b", "x://b.net/", None])
    assert [(r.score, r.allow) for r in found] == [(None, True)] * 3
    assert _judge(spark, []) == []
