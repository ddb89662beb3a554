"""Document fingerprints by one-permutation MinHash.

All windows of five words (A-Z lower-cased) are hashed once.  A hash's leading
bits choose one of 512 bins, and each bin keeps its smallest hash.  An empty
bin takes over the value of a filled one, chosen by a fixed random order of the
bins that is different for every bin (optimal densification).  Four low bits of
every bin make up the fingerprint.  The share of equal bins, corrected for
those that agree by chance, estimates the Jaccard similarity of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.literals import literal_array
from paygrid.llm.words import slices, windows, word_hashes
from paygrid.operators.ranking import with_lower_bound

WINDOW_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
LOW_BITS = 4

# row i: the order in which empty bin i tries the others
_TRIES = np.argsort(np.random.Generator(np.random.PCG64(11)).random((BINS, BINS)), axis=1).astype(np.uint16)
_TRIES_AT_ONCE = 16


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of BINS values of LOW_BITS bits for each text; texts without words get 255 everywhere."""
    hashes, at = windows(*word_hashes(texts, fold_case=True), WINDOW_WORDS)
    out = np.full((len(texts), BINS), 255, dtype=np.uint8)
    for row, lo, hi in zip(out, at[:-1], at[1:]):
        if lo == hi:
            continue
        own = np.sort(hashes[lo:hi])
        bins = (own >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        filled = bins[first]
        row[filled] = own[first] & np.uint64((1 << LOW_BITS) - 1)
        has, empty, begin = row != 255, np.flatnonzero(row == 255), 0
        while len(empty):
            tries = _TRIES[empty, begin:begin + _TRIES_AT_ONCE]
            hits = has[tries]
            found = hits.any(axis=1)
            row[empty[found]] = row[tries[found, hits[found].argmax(axis=1)]]
            empty, begin = empty[~found], begin + _TRIES_AT_ONCE
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row; two texts without words are alike."""
    by_chance = 1 / (1 << LOW_BITS)
    return np.clip(((a == b).mean(axis=1) - by_chance) / (1 - by_chance), 0, 1)


def packed(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings, one digit for each bin; empty for texts without words."""
    digits = prints[:, ::2] << 4 | prints[:, 1::2] & 15
    return ["" if p[0] == 255 else d.tobytes().hex() for p, d in zip(prints, digits)]


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in slices(batches):
        rows = pa.Table.from_batches([b for b in (held, batch) if b]).combine_chunks()
        held = pa.RecordBatch.from_arrays([c.chunk(0) for c in rows.slice(len(rows) - 1).columns], schema=batch.schema)
        texts = [t or "" for t in rows["text"].to_pylist()]
        own = [not b for b in rows["borrowed"].to_pylist()[:-1]]
        if not any(own):
            continue
        n = sum(own)  # borrowed rows stand at the end of a range
        changed = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts[:n], texts[1:])]
        prints, edited = fingerprints(pa.array(texts[:n + 1], pa.large_string())), fingerprints(pa.array(changed, pa.large_string()))
        yield pa.RecordBatch.from_arrays([
            rows["doc_id"].slice(0, n).combine_chunks().cast(pa.int64()), pa.array([len(t) for t in texts[:n]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]), pa.array(packed(prints[:n])), pa.array(packed(edited)),
            pa.array(likeness(prints[:n], edited)), pa.array(likeness(prints[:n], prints[1:]))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_test(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same document with its last quarter replaced.

    The last floor(n / 4) code points give way to as many from the start of
    the next document in order of doc_id (the first one follows the last).
    Reads ``doc_id`` and ``text``.  A null text is empty; null doc_ids come
    first; rows that repeat a doc_id are ordered by a hash of their texts.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and
    the likeness of the first to the second and to the next document's.

    Documents are dealt by ranges of doc_id.  Each range also gets the first
    document of the range after it, so a text crosses the network once.
    """
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    cuts = sorted(set(docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tag"))
    ranged = with_lower_bound(rows, literal_array([int(c) for c in cuts], T.LongType()), "doc_id", len(cuts), "range") if cuts else rows.withColumn("range", F.lit(0))
    # one row per range
    firsts = ranged.groupBy("range").agg(F.min(F.struct("doc_id", "tag")).alias("f")).orderBy("range").collect()
    lent = [(r.f.doc_id, r.f.tag, firsts[k - 1]["range"]) for k, r in enumerate(firsts)]
    lent = F.broadcast(docs.sparkSession.createDataFrame(lent, "id long, id_tag long, lent_to int"))
    both = ranged.join(lent, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("id_tag")), "left")
    own = F.struct(F.col("range").alias("to"), F.lit(False).alias("borrowed"))
    dealt = both.select("doc_id", "text", "tag", F.inline(F.when(F.col("lent_to").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("lent_to").alias("to"), F.lit(True).alias("borrowed"))))))
    ordered = dealt.repartitionById(len(cuts) + 1, F.col("to")).sortWithinPartitions("borrowed", "doc_id", "tag")
    return ordered.select("doc_id", "text", "borrowed").mapInArrow(
        _edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def edit_test_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_test(spark.read.parquet(f"{data_dir}/documents.parquet"))
