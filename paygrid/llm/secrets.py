"""Finding secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings.  Beyond them, every run of 20 or more characters that
encodings use goes through a battery of tests for its narrowest alphabet:

* uniformity: how much likelier its pairs of neighbouring characters are if all
  characters are equally likely than if they follow the corpus's own text;
* runs: as many runs above and below the alphabet's middle as chance gives;
* serial correlation: no link between neighbouring characters.

A string counts as a secret when it is far more uniform than text and neither
of the other tests finds a pattern.  Text reaches a likelihood ratio of r with a
chance of at most 1 / r, which serves as p-value.  The ratio needed is set for
each alphabet and class of lengths by the false discovery rate over the corpus.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.words import slices, text_bytes
from paygrid.plans.storage import keep

FALSE_DISCOVERIES = 0.01
PATTERN_Z = 3.3

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# alphabets in order of size; a string belongs to the first that holds it
ALPHABETS = ("0123456789", "0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz")
_SETS = [frozenset(a) for a in ALPHABETS]


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, index in KINDS, end) of the known forms, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def battery(string: str) -> tuple[int, float, float]:
    """Alphabet, and z-scores of the runs and serial-correlation tests."""
    which = next(i for i, s in enumerate(_SETS) if s.issuperset(string))
    at = np.array([ALPHABETS[which].index(c) for c in string], dtype=float)
    n = len(at)
    high = at >= len(ALPHABETS[which]) / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = at - at.mean()
    power = float(centred @ centred)
    serial = (float(centred[1:] @ centred[:-1]) / power + 1 / n) * math.sqrt(n) if power else math.inf
    return which, (runs - mean) / spread if a and b else math.inf, serial


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    test = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("alphabet", pa.int32()), ("string", pa.string())])
    pair = pa.struct([("pair", pa.int32()), ("n", pa.int64())])
    for batch in slices(batches):
        known, tested = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            known.append([dict(zip(("start", "kind", "end"), s)) for s in known_forms(text)])
            found = []
            for m in CANDIDATE.finditer(text):
                which, runs, serial = battery(m[0])
                if abs(runs) < PATTERN_Z and abs(serial) < PATTERN_Z:
                    found.append({"start": m.start(), "end": m.end(), "alphabet": which, "string": m[0]})
            tested.append(found)
        # how often each pair of ASCII characters occurs in these texts, on their first row
        data = text_bytes(batch.column("text"))[0]
        plain = (data[1:] < 128) & (data[:-1] < 128)
        times = np.bincount((data[:-1].astype(np.int32) * 128 + data[1:])[plain], minlength=128 * 128)
        pairs = [{"pair": int(k), "n": int(times[k])} for k in np.flatnonzero(times)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, pa.list_(span)), pa.array(tested, pa.list_(test)), pa.array([pairs] + [None] * (len(batch) - 1), pa.list_(pair))],
                                         names=["doc_id", "known", "tested", "pairs"])


def _text_bits(pairs: dict[int, int]) -> np.ndarray:
    """For each two ASCII characters, the bits that text needs for the second after the first."""
    times = np.full(128 * 128, 0.5)
    times[list(pairs)] += list(pairs.values())
    times = times.reshape(128, 128)
    return -np.log2(times / times.sum(axis=1, keepdims=True))


def _score(bits: np.ndarray):
    """Adds each string's likelihood ratio of uniform characters to text, in whole bits."""
    scored = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("class", pa.int32()), ("bits", pa.int32())])

    def score(t: dict) -> dict:
        at = np.frombuffer(t["string"].encode(), dtype=np.uint8)
        ratio = bits[at[:-1], at[1:]].sum() - (len(at) - 1) * math.log2(len(ALPHABETS[t["alphabet"]]))
        return {"start": t["start"], "end": t["end"], "class": t["alphabet"] * 64 + int(math.log2(len(at))), "bits": math.floor(ratio)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tested = [[score(t) for t in found] for found in batch.column("tested").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("known"), pa.array(tested, pa.list_(scored))], names=["doc_id", "known", "tested"])
    return run


def discovery_limits(counts: dict[int, dict[int, int]], rate: float) -> dict[int, int]:
    """For each class of strings, the fewest bits that keep false discoveries below ``rate``.

    ``counts`` holds the number of strings per class and bits.  The rule is
    Benjamini and Hochberg's: the limit's own probability may be at most
    ``rate`` times the share of strings from it on.
    """
    limits = {}
    for kind, bins in counts.items():
        total, so_far = sum(bins.values()), 0
        for k in sorted(bins, reverse=True):
            so_far += bins[k]
            if k > 0 and 2.0**-k <= rate * so_far / total:
                limits[kind] = k
    return limits


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Spans of secrets in every text.

    Reads ``doc_id`` and ``text``; a null text is empty.  Returns one row per
    input row: ``doc_id``, ``known`` and ``found``, arrays of (start, kind,
    end) in code points with an exclusive end, ordered by start and kind.
    ``kind`` is an index in KINDS; ``found`` holds the known forms and the
    random strings.
    """
    seen = keep(docs.select("doc_id", "text").mapInArrow(_examine, """doc_id long, known array<struct<start:long,kind:int,end:long>>,
        tested array<struct<start:long,end:long,alphabet:int,string:string>>, pairs array<struct<pair:int,n:long>>"""))
    pairs = {r.pair: r.n for r in seen.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("n")).collect()}  # at most 128 x 128 rows
    scored = seen.select("doc_id", "known", "tested").mapInArrow(_score(_text_bits(pairs)), """doc_id long, known array<struct<start:long,kind:int,end:long>>,
        tested array<struct<start:long,end:long,class:int,bits:int>>""")
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for b in scored.select(F.inline("tested")).groupBy("class", "bits").count().collect():  # a row per class and bits
        counts[b["class"]][b["bits"]] = b["count"]
    cases = " ".join(f"when {k} then t.bits >= {v}" for k, v in sorted(discovery_limits(counts, rate).items()))
    found = f"case t.class {cases} else false end" if cases else "false"
    random = f"transform(filter(tested, t -> {found}), t -> struct(t.start as start, {KINDS.index('random')} as kind, t.end as end))"
    return scored.select("doc_id", "known", F.expr(f"array_sort(concat(known, {random}))").alias("found"))


def find_secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, as counts and lists of spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = ", ".join(f"'{k}'" for k in KINDS)

    def listed(column: str):
        return F.expr(f"array_join(transform({column}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = {k})) as long)").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))
