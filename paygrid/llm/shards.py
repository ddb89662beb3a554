"""Contiguous shards of equal size in bytes, from global prefix sums.

Rows are put in order of doc_id over many partitions.  Each partition sums its
own sizes; the partitions' totals, one row each, give every partition the bytes
and rows that stand before it.  A row's place in the whole corpus then decides
its shard, and no task sees more than one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.plans.storage import keep

ROW_OVERHEAD_BYTES = 8


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size_before, rows_before = 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        sums = np.cumsum(sizes)
        place = pa.array(rows_before + np.arange(len(sizes)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(size_before + sums - sizes), place], names=[*batch.schema.names, "size_before", "rows_before"])
        size_before += int(sums[-1]) if len(sums) else 0
        rows_before += len(sizes)


def byte_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal ``docs`` into ``shards`` contiguous ranges of doc_id with nearly equal bytes.

    A document counts its text's UTF-8 bytes (a null text: none) plus
    ``ROW_OVERHEAD_BYTES``, and goes where its middle byte falls, so a shard
    differs from the mean by less than its largest document.  Reads ``doc_id``
    and ``text``.  Null doc_ids come first; rows that repeat a doc_id stand
    next to each other.  Returns ``doc_id``, ``size``, ``text_crc32`` (null
    text: that of an empty one), ``shard`` and ``slot``, the row's place in its
    shard from 0.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    order = ["doc_id", "text_crc32", "size", "row"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "size", "text_crc32", F.spark_partition_id().alias("part"))
    placed = keep(dealt.mapInArrow(_running, "doc_id long, size long, text_crc32 long, part int, size_before long, rows_before long"))
    totals = placed.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("part").collect()
    total = sum(t["size"] for t in totals)
    starts = zip((t.part for t in totals), accumulate((t["size"] for t in totals), initial=0), accumulate((t.rows for t in totals), initial=0))
    spark = docs.sparkSession
    offsets = F.broadcast(spark.createDataFrame(list(starts), "part int, part_size long, part_rows long"))  # one row per partition
    middle = (F.col("size_before") + F.col("part_size")) * 2 + F.col("size")
    sharded = placed.join(offsets, "part").select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("part_rows")).alias("place"),
        F.floor(middle.cast("decimal(38,0)") * shards / F.lit(max(2 * total, 1)).cast("decimal(38,0)")).cast("int").alias("shard"))
    first = F.broadcast(spark.createDataFrame(sharded.groupBy("shard").agg(F.min("place")).collect(), "shard int, first long"))  # one row per shard
    return sharded.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def byte_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    sharded = byte_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
