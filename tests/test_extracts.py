"""Extract loading checked against a plain-Python reader of the same lines."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest

from paygrid.plans import extracts as q
from paygrid.sources import extract_lines as el

NUMBER = re.compile(r"^-?[0-9]+$")


def split(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(None if f in ("", "n/a") else f)
    return out


def classify(line: str, line_no: int, fmt: el.ExtractFormat):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return "blank", None, None
    if text == fmt.header:
        return "header", None, None
    fields = split(text)
    if len(fields) != len(fmt.columns):
        return "rejected", "field_count", None
    typed = []
    for f, (_, kind) in zip(fields, fmt.columns):
        if kind == "number" and f is not None:
            t = f.strip(" ")
            if not NUMBER.match(t) or not -2**63 <= int(t) < 2**63:
                return "rejected", "bad_number", None
            f = int(t)
        typed.append(f)
    return "loaded", None, tuple(typed)


def expected(folder: str, fmt: el.ExtractFormat, latest_only: bool = True):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT file_name, delivered_at, line_no, line FROM read_parquet('{folder}/extract_files.parquet') "
                       f"WHERE starts_with(file_name, '{fmt.prefix}')").fetchall()
    latest = {}
    for f, d, _, _ in rows:
        latest[f] = max(latest.get(f, d), d)
    out = []
    for f, d, n, line in rows:
        if latest_only and d != latest[f]:
            continue
        out.append((f, d.replace(tzinfo=None), n, line, *classify(line, n, fmt)))
    return out


@pytest.mark.parametrize("fmt,fn", [(el.SUBSCRIPTION_FILES, q.load_subscription_extracts_query),
                                    (el.ACTIVITY_FILES, q.load_activity_extracts_query)])
def test_load_matches_python_reader(spark, small_dir, fmt, fn):
    exp = Counter((f, d, n, *t) for f, d, n, _, s, _, t in expected(small_dir, fmt) if s == "loaded")
    got = Counter(tuple(r) for r in fn(spark, small_dir).collect())
    assert got == exp


def test_quarantine_matches_python_reader(spark, small_dir):
    exp = Counter()
    for fmt in el.FORMATS:
        exp.update((f, d, n, line, reason) for f, d, n, line, s, reason, _ in expected(small_dir, fmt) if s == "rejected")
    got = Counter(tuple(r) for r in q.extract_quarantine_query(spark, small_dir).collect())
    assert got == exp and sum(exp.values()) > 0


def test_every_data_line_is_loaded_or_quarantined(spark, small_dir):
    summary = q.extract_delivery_summary_query(spark, small_dir).collect()
    for r in summary:
        assert r.header_lines + r.blank_lines + r.loaded_lines + r.rejected_lines == r.total_lines
    latest = [r for r in summary if not r.superseded]
    loaded = q.load_subscription_extracts_query(spark, small_dir).count() + \
        q.load_activity_extracts_query(spark, small_dir).count()
    assert sum(r.loaded_lines for r in latest) == loaded
    assert sum(r.rejected_lines for r in latest) == q.extract_quarantine_query(spark, small_dir).count()
    assert any(r.superseded for r in summary)


def test_summary_counts(spark, small_dir):
    exp = {}
    for fmt in el.FORMATS:
        for f, d, _, _, s, _, _ in expected(small_dir, fmt, latest_only=False):
            c = exp.setdefault((f, d), Counter())
            c[s] += 1
    got = {(r.file_name, r.delivered_at): r for r in q.extract_delivery_summary_query(spark, small_dir).collect()}
    assert set(got) == set(exp)
    for k, c in exp.items():
        r = got[k]
        assert (r.header_lines, r.blank_lines, r.loaded_lines, r.rejected_lines) == \
            (c["header"], c["blank"], c["loaded"], c["rejected"])


def test_odd_lines(spark):
    # made-up extract lines: quotes, empty fields, spaces, a byte-order mark and bad numbers
    lines = [
        ("subs_extract_0000000001.csv", 1, "﻿splus_id,ProductCategoryEnd,impressions,total_revenue\r"),
        ("subs_extract_0000000001.csv", 2, 'SP1,"Digital, trial", 12 ,"n/a"\r'),
        ("subs_extract_0000000001.csv", 3, ',"",NA,5'),
        ("subs_extract_0000000001.csv", 4, 'SP2,Print,1e3,5'),
        ("subs_extract_0000000001.csv", 5, 'SP3,N/A,7,-4'),
        ("subs_extract_0000000001.csv", 6, 'SP4,Print,7'),
        ("subs_extract_0000000001.csv", 7, ''),
        ("subs_extract_0000000001.csv", 8, 'splus_id,ProductCategoryEnd,impressions,total_revenue'),
    ]
    import datetime
    ts = datetime.datetime(2026, 1, 5, 10, 0, 0)
    df = spark.createDataFrame([(f, n, line, ts) for f, n, line in lines],
                               "file_name string, line_no bigint, line string, delivered_at timestamp")
    parsed = {r.line_no: r for r in el.parse(df, el.SUBSCRIPTION_FILES).collect()}
    assert parsed[1].status == "header" and parsed[8].status == "header" and parsed[7].status == "blank"
    assert (parsed[2].status, parsed[2].product_category_end, parsed[2].impressions, parsed[2].total_revenue) == \
        ("loaded", "Digital, trial", 12, None)
    assert (parsed[3].status, parsed[3].reason) == ("rejected", "bad_number")
    assert (parsed[4].status, parsed[4].reason) == ("rejected", "bad_number")
    assert (parsed[5].status, parsed[5].product_category_end, parsed[5].total_revenue) == ("loaded", "N/A", -4)
    assert (parsed[6].status, parsed[6].reason) == ("rejected", "field_count")


def test_number_followed_by_a_carriage_return_is_rejected(spark):
    # made-up line that ends in two carriage returns: one belongs to the line end, one to the field
    line = [("subs_extract_dddddddddd.csv", 2, "SP1,Print,3,4\r\r", None)]
    parsed = el.parse(spark.createDataFrame(line, "file_name string, line_no bigint, line string, delivered_at timestamp"), el.SUBSCRIPTION_FILES)
    assert [(r.status, r.reason) for r in parsed.collect()] == [("rejected", "bad_number")]
