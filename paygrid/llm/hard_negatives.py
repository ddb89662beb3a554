"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Every vector is cut into segments, and each segment is summarised by its mean
and its deviation.  Over one segment, the inner product of two vectors lies
within the product of their deviations around that of their means.  Sums over
segments therefore bound the score of a pair, first from a few long segments,
then from shorter ones, and only pairs that the bounds can't rule out are scored
exactly.

Anchors and vectors meet in tiles: blocks of a fixed number of anchors with
blocks of a fixed number of vectors.  A tile passes on a few best matches per
anchor, so copies of one vector don't multiply the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.plans.storage import keep

# Segments per vector whose summaries bound the scores, from coarse to fine.
LEVELS = (4, 16)
ANCHOR_BLOCK, VECTOR_BLOCK = 16_384, 32_768
# Scores held at a time: so many anchors times so many vectors.
_ROWS, _COLUMNS = 512, 4096


class Vectors:
    """Rows of whole-numbered vectors with the summaries of their segments.

    Means and deviations are scaled by the root of the segment's length, so that
    their products need no factor.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.summaries = []
        for parts in LEVELS if rows.shape[1] else ():
            at = np.unique(np.arange(parts) * rows.shape[1] // parts)
            means = np.add.reduceat(rows, at, axis=1) / np.sqrt(np.diff(at, append=rows.shape[1]))
            squares = np.add.reduceat(rows * rows, at, axis=1) - means * means
            self.summaries.append((means, np.sqrt(np.maximum(squares, 0))))

    def matches(self, others: Vectors, wanted: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, other row and score of the ``wanted`` pairs whose score lies within the row's limits."""
        a, b = np.arange(wanted.shape[0]), np.arange(wanted.shape[1])
        for (mean, deviation), (other_mean, other_deviation) in zip(self.summaries, others.summaries):
            rows, columns = wanted.any(axis=1), wanted.any(axis=0)
            a, b, wanted = a[rows], b[columns], wanted[rows][:, columns]
            middle = mean[a] @ other_mean[b].T
            reach = deviation[a] @ other_deviation[b].T
            reach += 1e-9 * (np.abs(middle) + reach) + 0.5  # for rounding; scores are whole numbers
            wanted &= (middle + reach >= lowest[a, None]) & (middle - reach <= highest[a, None])
        exact = self.rows[a] @ others.rows[b].T
        row, column = np.nonzero(wanted & (exact >= lowest[a, None]) & (exact <= highest[a, None]))
        return a[row], b[column], exact[row, column]


def best_matches(anchors: pa.Table, vectors: pa.Table, same_label: bool, most: int) -> pa.Table:
    """Of a tile's vectors, the ``most`` best within each anchor's limits, as (anchor, highest, vec_id, score)."""
    vectors = vectors.sort_by("vec_id")
    ids, labels = (vectors.column(c).to_numpy() for c in ("vec_id", "label"))
    blocks = [(at, Vectors(_unpack(vectors.slice(at, _COLUMNS)))) for at in range(0, len(vectors), _COLUMNS)]
    out = []
    for begin in range(0, len(anchors), _ROWS):
        part = anchors.slice(begin, _ROWS)
        own, own_ids, own_labels = Vectors(_unpack(part)), *(part.column(c).to_numpy()[:, None] for c in ("vec_id", "label"))
        lowest, highest = (part.column(c).to_numpy().copy() for c in ("lowest", "highest"))
        row, place, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for at, block in blocks:
            wanted = ((own_labels == labels[at:at + _COLUMNS]) == same_label) & (own_ids != ids[at:at + _COLUMNS])
            new = own.matches(block, wanted, lowest, highest)
            row, place, score = np.append(row, new[0]), np.append(place, new[1] + at), np.append(score, new[2])
            order = np.lexsort((place, -score, row))
            order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < most]
            row, place, score = row[order], place[order], score[order]
            last = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == most - 1)
            # what follows has larger ids, so it has to score higher than the last one held
            lowest[row[last]] = score[last] + 1
        held = part.select(["anchor", "highest"]).take(pa.array(row))
        out.append(held.append_column("vec_id", pa.array(ids[place])).append_column("score", pa.array(score.astype(np.int64))))
    return pa.concat_tables(out)


def _pack(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            values = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy()
            ends = np.cumsum(pc.list_value_length(vectors).to_numpy())
            whole = np.floor(scale * values)
            packed = []
            for row in np.split(whole, ends[:-1]) if len(batch) else []:
                small = np.abs(row).max(initial=0) < 2**15
                packed.append(row.astype(np.int16 if small else np.float64).tobytes() if np.isfinite(row).all() else None)
            sizes = pc.list_value_length(vectors).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), sizes, pa.array(packed, pa.binary())], names=["vec_id", "label", "size", "packed"])
    return run


def _unpack(table: pa.Table) -> np.ndarray:
    size = table.column("size")[0].as_py()
    rows = [v.as_buffer() for v in table.column("packed")]
    return np.array([np.frombuffer(r, np.int16 if len(r) == 2 * size else np.float64) if size else [] for r in rows], dtype=np.float64).reshape(len(rows), size)


def _search(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], same_label: bool, most: int) -> DataFrame:
    """The ``most`` best vectors within each anchor's limits: anchor, highest, vec_id, score and rank."""
    by_anchor, by_vector = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks)
    left = anchors.withColumn("a", F.expr(f"cast(pmod(anchor, {blocks[0]}) as int)")).withColumn("v", by_vector)
    right = vectors.withColumn("v", F.expr(f"cast(pmod(xxhash64(vec_id, packed), {blocks[1]}) as int)")).withColumn("a", by_anchor)
    tiles = left.groupBy("size", "a", "v").cogroup(right.groupBy("size", "a", "v"))

    def tile(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.float64(), pa.int64(), pa.int64())], names=["anchor", "highest", "vec_id", "score"])
        return best_matches(own, others, same_label, most)

    found = tiles.applyInArrow(tile, "anchor long, highest double, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "highest").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, scale: float = 256, least_percent: int = 80, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score close below the positive.

    Reads ``vec_id``, ``label`` and ``embedding``.  Components are rounded down
    to multiples of 1 / ``scale``, and scores are inner products of the whole
    numbers (exact up to 2^53).  Positives have the anchor's label; negatives
    have another one and score at least ``least_percent`` % of the positive and at
    most as much.  Higher scores come first, then smaller ids.  Rows with a null
    in any of the three columns, or a component that is null or not finite, take
    no part.  Vectors of different lengths are never compared.  Rows that repeat
    an id are separate vectors but never partners of each other; an anchor that is
    repeated as a whole counts once.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    present = embeddings.where("vec_id is not null and label is not null and embedding is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    vectors = keep(present.mapInArrow(_pack(scale), "vec_id long, label long, size int, packed binary").where("packed is not null"))
    anchors = keep(vectors.where(is_anchor).distinct().withColumn("anchor", F.xxhash64("vec_id", "label", "packed")))
    blocks = tuple(max(1, -(-df.count() // most)) for df, most in ((anchors, ANCHOR_BLOCK), (vectors, VECTOR_BLOCK)))
    anything = anchors.withColumns({"lowest": F.lit(float("-inf")), "highest": F.lit(float("inf"))})
    found = keep(_search(anything, vectors, blocks, True, positives).select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    lowest = F.expr(f"cast(({least_percent} * positive_score + 99) div 100 as double)")
    limits = found.where("positive_score >= 0").select("anchor", lowest.alias("lowest"), F.col("positive_score").cast("double").alias("highest")).distinct()
    below = _search(anchors.join(limits, "anchor"), vectors, blocks, False, negatives)
    pairs = found.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").withColumn("highest", F.col("positive_score").cast("double"))
    return pairs.join(below, ["anchor", "highest"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
