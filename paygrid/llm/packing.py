"""Packing documents into sequences of a fixed number of tokens, best fit decreasing.

Best fit decreasing takes the pieces from long to short and puts each into the
open sequence with the least room that still holds it.  Its decisions depend
only on how many pieces there are of each length, so the exact plan for the
whole corpus comes from one small histogram (a row per length), however many
documents there are.  A segment tree over the remaining capacities finds the
tightest open sequence; equal pieces are placed in one step.  The plan then
tells each piece its sequence by its length and its rank among equal pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.llm.tokens import tokenizer_path, worker_encoder
from paygrid.llm.words import slices
from paygrid.plans.storage import keep

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Text encoded at a time: the more, the fewer distinct words to look up.
_SLICE_BYTES = 1 << 20


class OpenCapacities:
    """A segment tree over remaining capacities 0 to ``most``: which of them some open sequence has."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._open = [False] * (2 * self._leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        i = capacity + self._leaves
        self._open[i] = is_open
        while i := i // 2:
            self._open[i] = self._open[2 * i] or self._open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        i = length + self._leaves
        while not self._open[i]:
            while i & 1:  # a right child: what is larger lies right of its parent
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self._leaves:
            i = 2 * i + (not self._open[2 * i])
        return i - self._leaves


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing for ``counts`` pieces of each length.

    Returns steps (length, first rank, first sequence, pieces per sequence,
    offset): from that rank on, pieces of this length fill the sequences from
    the first one on, so many in each, from that offset.
    """
    tree, runs = OpenCapacities(capacity), [[] for _ in range(capacity + 1)]
    steps, opened = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            runs[room].append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = runs[room].pop()
                if not runs[room]:
                    tree.set(room, False)
            each = room // length
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
                leave(room - rest * length, first + full, 1 if rest else 0)
                leave(room, first + full + (rest > 0), n - full - (rest > 0))
            leave(room - each * length, first, full)
            steps.append((length, rank, first, each, capacity - room))
            rank, left = rank + full * each + rest, left - full * each - rest
    return steps


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        for batch in slices(batches, most=_SLICE_BYTES):
            ids, at = encoder.encode(batch.column("text"))
            rows = []
            for doc, begin, end in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                own = np.append(ids[begin:end], np.uint32(END_OF_TEXT)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _place(steps: list[tuple[int, int, int, int, int]]):
    length, rank, first, each, offset = np.array(sorted(steps) or [(0,) * 5], dtype=np.int64).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = np.searchsorted(length, np.arange(length[-1] + 2))
        for batch in batches:
            own, place = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            step = np.empty(len(own), dtype=np.int64)
            for n in np.unique(own):
                lo, hi = begins[n], begins[n + 1]
                step[own == n] = lo + np.searchsorted(rank[lo:hi], place[own == n], side="right") - 1
            after = place - rank[step]
            columns = [*batch.columns[:5], pa.array(first[step] + after // each[step]), pa.array(offset[step] + after % each[step] * own)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    A document is its text's ids (``tokenizer`` names the vocabulary file) and
    an end token.  Only longer ones are cut, into pieces of ``capacity``.
    Reads ``doc_id`` and ``text``; a null or empty text has the end token only,
    and rows that repeat a doc_id are packed separately.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` in the document's ids, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence.
    """
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = keep(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity), kinds))
    # ranks among pieces of one length; a very common length is ranked in many parts
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    counts = dealt.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    offsets = keep(counts.withColumn("before", before))
    totals = {r.length: r.n for r in offsets.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("within", within).join(offsets.drop("count"), ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within") - 1).alias("rank"))
    return ranked.mapInArrow(_place(packing_plan(totals, capacity)), f"{kinds}, sequence_id long, offset long")


def pack_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
