"""Exact duplicates of long documents, found by lists of chunk identifiers.

Texts are compared without ASCII white space.  Each is cut where its own bytes
say so (a hash of the last eight bytes has its top bits clear), so equal
passages give equal chunks wherever they stand.  A document's recipe is the
ordered list of its chunks' identifiers; equal recipes mean equal texts.

The chunks' bytes cross the network once, to verify that every identifier
stands for one content only.  Everything else works on recipes, which are
hundreds of times shorter than the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.rows import repeated, row_key
from paygrid.llm.words import SPACES
from paygrid.plans.storage import keep

MEAN_CHUNK_BITS = 12
MIN_CHUNK = 1 << 10
MAX_CHUNK = 1 << 16

EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_points DESC, doc_id)
"""


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut at places that its content decides; an empty text has no chunk."""
    if len(data) <= MIN_CHUNK:
        return [data] if data else []
    last_eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    marks = np.flatnonzero(last_eight * np.uint64(0x9E3779B97F4A7C15) < np.uint64(1 << (64 - MEAN_CHUNK_BITS))) + 8
    cuts = [0]
    for mark in (*marks.tolist(), len(data)):
        while mark - cuts[-1] > MAX_CHUNK:
            cuts.append(cuts[-1] + MAX_CHUNK)
        if mark - cuts[-1] >= MIN_CHUNK or mark == len(data):
            cuts.append(mark)
    return [data[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:]) if hi > lo]


def _identifier(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _bare(texts: pa.Array) -> Iterator[bytes]:
    spaces = SPACES.tobytes()
    for text in texts:
        yield (text.as_py() or "").encode().translate(None, spaces)


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        recipes, digests = [], []
        for data in _bare(batch.column("text")):
            recipes.append(b"".join(map(_identifier, chunks(data))))
            digests.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "row", "row_key", "n_points")), pa.array(recipes, pa.binary()), pa.array(digests, pa.string())],
                                         names=["doc_id", "row", "row_key", "n_points", "recipe", "text_sha256"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [c for data in _bare(batch.column("text")) for c in chunks(data)]
        yield pa.RecordBatch.from_arrays([pa.array(map(_identifier, found), pa.binary()), pa.array(found, pa.binary())], names=["chunk_id", "content"])


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Of each group
    the row with the most code points stays, then the smallest doc_id, then
    (for rows that repeat a doc_id) any one of them; a null doc_id comes last.
    Null, empty and blank texts are equal to each other.  Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the text without white space, and ``row_key``, by which
    ``paygrid.llm.rows`` finds the row again.

    Raises ValueError if one chunk identifier stands for different contents.
    """
    clash = (docs.select("text").mapInArrow(_contents, "chunk_id binary, content binary")
             .groupBy("chunk_id", "content").agg(F.lit(1)).groupBy("chunk_id").count().where("count > 1").take(1))
    if clash:
        raise ValueError(f"chunk identifier {clash[0].chunk_id.hex()} stands for different contents")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), row_key().alias("row_key"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"), "text")
    recipes = keep(rows.mapInArrow(_recipes, "doc_id long, row long, row_key long, n_points long, recipe binary, text_sha256 string"))
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row")))
    # as a written table, so that a recipe with very many documents can be split in the join
    groups = keep(recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("size")).where("size > 1"))
    told = recipes.join(groups, "recipe", "left")
    alone = F.col("best").isNull()
    return told.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(-F.col("best.id")).alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                       (alone | (F.col("row") == -F.col("best.row"))).alias("kept"), "text_sha256", "row_key")


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return repeated(docs, exact_copies(docs).where("kept").select("row_key", F.lit(1).alias("times")))


def exact_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key")
