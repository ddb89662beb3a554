"""Running a stream to the end of its input and keeping its output table.

Every micro-batch's output is written to its own folder ``batch=<id>`` of
the output table with overwrite.  Spark replays an unfinished batch with the
same id after a restart, so a replay rewrites the same folder: nothing is
lost or counted twice.  Aggregating streams emit the changed keys of each
batch (update mode); the current value of a key is its row in the latest
batch folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH = "batch"
# Most files that one micro-batch reads, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def batch_writer(table: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that writes (the transform of) each batch to ``table/batch=<id>``."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        out = transform(batch_df) if transform is not None else batch_df
        out.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    return write


def progress_dir(table: str) -> str:
    """Where a stream keeps its progress: inside its output, so that neither can be lost without the other."""
    return f"{table}/_progress"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in as many micro-batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch folders of ``table`` with their ``batch`` id (empty if nothing was written yet)."""
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key from the latest batch that changed it."""
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
