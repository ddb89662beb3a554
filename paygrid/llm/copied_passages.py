"""Removing passages that earlier documents already hold, by relative Lempel-Ziv parsing.

Documents are parsed against the corpus before them: a factor is a stretch of
words that can be copied from documents with smaller doc_ids, and counts from
13 words on.  The reference is indexed in blocks, by ranges of the hashes of
its 13-word windows.  Every document's windows are looked up in every block
they belong to; the matches start factors, which grow for as long as the next
window matches too.  Windows across a factor's boundary are looked up like all
others, so no copied window is missed where one source ends and another begins.

Windows travel as seven-byte hashes (the block supplies the leading bits) and
matches come back as small ranks; a text moves once, to have its words removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.words import slices, windows, word_hashes

WINDOW_WORDS = 13
_NO_ID = np.iinfo(np.int64).max


def _distinct_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's sorted distinct window hashes, and where each of its windows stands among them."""
    hashes, at = windows(*word_hashes(texts), WINDOW_WORDS, short=False)
    for lo, hi in zip(at[:-1], at[1:]):
        yield np.unique(hashes[lo:hi], return_inverse=True)


def _edges(blocks: int) -> np.ndarray:
    """The first hash of every index block."""
    return np.array([(k * 2**64 + blocks - 1) // blocks for k in range(blocks)], dtype=np.uint64)


def _binary(parts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    at = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(parts))])


def _index(blocks: int):
    """Rows for the index: per block the documents (ids, tags, window counts) and their windows."""
    edges = _edges(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [distinct for distinct, _ in _distinct_windows(batch.column("text"))]
            counts = np.diff([np.append(np.searchsorted(d, edges), len(d)) for d in found], axis=1).T  # block x document
            ids, tags = batch.column("doc_id").fill_null(_NO_ID).to_numpy(), batch.column("tag").to_numpy()
            owner = np.repeat(np.tile(np.arange(blocks), len(found)), counts.T.ravel())
            every = np.concatenate(found)[np.argsort(owner, kind="stable")]
            some = counts > 0
            docs = some.sum(axis=1)
            which = np.nonzero(some)[1]
            columns = [pa.array(np.arange(blocks, dtype=np.int32)), _binary(ids[which], docs * 8), _binary(tags[which], docs * 4), _binary(counts[some].astype(np.uint32), docs * 4),
                       _binary(every.view(np.uint8).reshape(-1, 8)[:, :7], counts.sum(axis=1) * 7)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "ids", "tags", "counts", "hashes"]).filter(pa.array(docs > 0))
    return run


def _unpack(rows: list[pa.RecordBatch], kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(v for batch in rows for v in batch.column(c).to_pylist()), dtype=t) for c, t in kinds.items()]


def _look_up(blocks: int):
    """The windows of one block that a document with a smaller id has too, as ranks among their document's windows there.

    One row for each partition of documents that the matches go to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [b for b in batches if len(b)]
        if received:
            yield _matches(received, blocks)
    return run


def _matches(received: list[pa.RecordBatch], blocks: int) -> pa.RecordBatch:
    ids, tags, counts, raw = _unpack(received, {"ids": np.int64, "tags": np.int32, "counts": np.uint32, "hashes": np.uint8})
    hashes = np.zeros((len(raw) // 7, 8), dtype=np.uint8)
    hashes[:, :7] = raw.reshape(-1, 7)
    hashes = hashes.view(np.uint64).ravel()
    doc = np.repeat(np.arange(len(ids)), counts)
    order = np.argsort(hashes)
    ordered, owner = hashes[order], ids[doc[order]]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    earliest = np.repeat(np.minimum.reduceat(owner, first), np.diff(first, append=len(owner)))
    copied = np.sort(order[owner > earliest])
    begins = np.cumsum(counts) - counts
    ranks = (copied - begins[doc[copied]]).astype(np.uint32)
    docs, sizes = np.unique(doc[copied], return_counts=True)
    to = (ids[docs] % blocks + tags[docs] % blocks) % blocks
    by_part = np.argsort(to, kind="stable")
    ranks = ranks[np.argsort(np.repeat(to, sizes), kind="stable")]
    parts, many = np.unique(to, return_counts=True)
    sizes = sizes[by_part]
    columns = [pa.array(parts.astype(np.int32)), pa.array(np.full(len(parts), received[0].column("block")[0].as_py(), np.int32)), _binary(ids[docs][by_part], many * 8), _binary(tags[docs][by_part], many * 4),
               _binary(sizes.astype(np.uint32), many * 4), _binary(ranks, np.bincount(np.repeat(np.arange(len(parts)), many), weights=sizes, minlength=len(parts)).astype(np.int64) * 4)]
    return pa.RecordBatch.from_arrays(columns, names=["to", "block", "ids", "tags", "counts", "ranks"])


class _Found:
    """The matches of one partition's documents."""

    def __init__(self, received: list[pa.RecordBatch]):
        ids, tags, self._counts, self._ranks = _unpack(received, {"ids": np.int64, "tags": np.int32, "counts": np.uint32, "ranks": np.uint32})
        docs = [len(v) // 8 for batch in received for v in batch.column("ids").to_pylist()]
        self._block = np.repeat(np.array([v for batch in received for v in batch.column("block").to_pylist()], dtype=np.int64), docs)
        self._begin = np.cumsum(self._counts, dtype=np.int64) - self._counts
        order = np.lexsort((tags, ids))
        changes = np.flatnonzero(np.append(True, (np.diff(ids[order]) != 0) | (np.diff(tags[order]) != 0))) if len(ids) else []
        self._entries = {(int(ids[e[0]]), int(tags[e[0]])): e for e in np.split(order, changes[1:]) if len(e)}

    def __contains__(self, doc: tuple[int, int]) -> bool:
        return doc in self._entries

    def places(self, doc: tuple[int, int], distinct: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Which of the document's ``distinct`` windows match."""
        entries = self._entries[doc]
        base = np.searchsorted(distinct, edges[self._block[entries]])
        return np.concatenate([b + self._ranks[self._begin[e]:self._begin[e] + self._counts[e]].astype(np.int64) for b, e in zip(base, entries)])


def factors(matches: np.ndarray) -> list[tuple[int, int]]:
    """The copied stretches (first word, words) of a text, given which of its windows match."""
    steps = np.diff(np.concatenate([[0], matches.astype(np.int8), [0]]))
    out: list[tuple[int, int]] = []
    for first, end in zip(np.flatnonzero(steps == 1).tolist(), np.flatnonzero(steps == -1).tolist()):
        end += WINDOW_WORDS - 1
        if out and first <= sum(out[-1]):  # meets the factor before it
            first = out.pop()[0]
        out.append((first, end - first))
    return out


def _remove(blocks: int):
    edges = _edges(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received, known = [], None
        for both in slices(batches):
            is_match = both.column("block").is_valid()
            received.append(both.filter(is_match))
            batch = both.filter(pc.invert(is_match))
            if not len(batch):
                continue
            known = known or _Found(received)  # matches stand before all documents
            docs = list(zip(batch.column("doc_id").fill_null(_NO_ID).to_pylist(), batch.column("tag").to_pylist()))
            found = _distinct_windows(batch.column("text").filter(pa.array([d in known for d in docs])))
            rows = []
            for doc, text in zip(docs, batch.column("text").to_pylist()):
                words, copied = (text or "").encode().split(), []
                if doc in known:
                    distinct, place = next(found)
                    hit = np.zeros(len(distinct), dtype=bool)
                    hit[known.places(doc, distinct, edges)] = True
                    copied = factors(hit[place])
                kept = words
                if copied:
                    ends = [0, *(x for first, n in copied for x in (first, first + n)), len(words)]
                    kept = [w for lo, hi in zip(ends[::2], ends[1::2]) for w in words[lo:hi]]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept), copied))
            n, removed, kept, copied = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                                              pa.array([[{"first": f, "words": w} for f, w in c] for c in copied], pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())])))],
                                             names=["doc_id", "n_words", "n_removed", "kept_text", "copied"])
    return run


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in 13 consecutive words which a document with a smaller doc_id has too.

    Words are separated by ASCII white space and compared unchanged.  Matches
    are judged on the input texts.  Reads ``doc_id`` and ``text``.  A null text
    has no words.  A null doc_id counts as larger than all others; rows with
    equal doc_ids do not take words from each other.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words,
    joined by one space) and ``copied`` (first word and length of each stretch).
    """
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    # the tag tells rows apart that repeat a doc_id with another text
    texts = docs.select("doc_id", "text", F.shiftright(F.xxhash64("text"), 32).cast("int").alias("tag"))
    index = texts.mapInArrow(_index(blocks), "block int, ids binary, tags binary, counts binary, hashes binary").repartitionById(blocks, F.col("block"))
    matches = index.mapInArrow(_look_up(blocks), "to int, block int, ids binary, tags binary, counts binary, ranks binary")
    part = F.expr(f"cast((pmod(coalesce(doc_id, {_NO_ID}), {blocks}) + pmod(tag, {blocks})) % {blocks} as int)")
    # a document and its matches meet in one partition, the matches first
    together = texts.withColumn("to", part).unionByName(matches, allowMissingColumns=True).repartitionById(blocks, F.col("to")).sortWithinPartitions(F.col("block").isNull())
    return together.drop("to").mapInArrow(_remove(blocks), "doc_id long, n_words long, n_removed long, kept_text string, copied array<struct<first:int,words:int>>")


def remove_copied_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    kept = remove_copied_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "copied")
