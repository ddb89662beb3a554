"""Streaming loaders of delivered extract lines.

Lines are parsed in each micro-batch as they arrive (parsing needs nothing
but the line and its file's kind) and written to the batch's folder of the
load table, loaded and rejected lines alike.  A file's lines may arrive
over several batches and a file may be delivered again: the current table
keeps, per file, only the rows of its latest delivery seen so far, so a
redelivery replaces the earlier load; the rejected lines of those
deliveries form the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators.joins import join_spread
from paygrid.plans.storage import output_dir
from paygrid.sources import extract_lines as el
from paygrid.sources.tables import EXTRACT_FILES_TABLE, read_extract_table, stream_path
from paygrid.streaming.state import FILES_PER_BATCH, batch_writer, progress_dir, read_batches, run_available


def current_rows(parsed: DataFrame, fmt: el.ExtractFormat, status: str = "loaded") -> DataFrame:
    """Rows of the latest delivery of every file among the parsed batches, with the given status."""
    latest = parsed.groupBy(el.FILE).agg(F.max(el.DELIVERED).alias("_latest"))
    cur = join_spread(parsed, latest, on=el.FILE).where(F.col(el.DELIVERED) == F.col("_latest"))
    cur = cur.where(F.col("status") == status)
    if status == "loaded":
        return cur.select(*el.KEY, *fmt.names)
    return cur.select(*el.KEY, el.LINE, "reason")


def stream_extract_lines(spark: SparkSession, source: str, schema, fmt: el.ExtractFormat, table: str,
                         checkpoint: str, status: str = "loaded") -> DataFrame:
    """Parse every line available at ``source`` into ``table`` and return the current rows of ``status``."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source)
    writer = lines.writeStream.foreachBatch(batch_writer(table, lambda b: el.parse(b, fmt)))
    run_available(writer, checkpoint)
    fields = ", ".join(f"{name} {'bigint' if kind == 'number' else 'string'}" for name, kind in fmt.columns)
    parsed = read_batches(spark, table, f"file_name string, delivered_at timestamp, line_no bigint, line string, "
                                        f"status string, reason string, {fields}")
    return current_rows(parsed, fmt, status)


def _stream(spark: SparkSession, data_dir: str, fmt: el.ExtractFormat, job: str, status: str = "loaded") -> DataFrame:
    schema = read_extract_table(spark, data_dir, EXTRACT_FILES_TABLE).schema
    table = output_dir(spark, job, data_dir)
    return stream_extract_lines(spark, stream_path(data_dir, EXTRACT_FILES_TABLE), schema, fmt, table, progress_dir(table), status)


def stream_subscription_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscription rows kept current by a restartable stream over the delivered lines."""
    return _stream(spark, data_dir, el.SUBSCRIPTION_FILES, "stream_subscription_extracts")


def stream_activity_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cookie rows kept current by a restartable stream over the delivered lines."""
    return _stream(spark, data_dir, el.ACTIVITY_FILES, "stream_activity_extracts")


def stream_extract_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines of the latest deliveries of both kinds of file, from the tables that the two loaders keep."""
    return _stream(spark, data_dir, el.SUBSCRIPTION_FILES, "stream_subscription_extracts", "rejected").unionByName(
        _stream(spark, data_dir, el.ACTIVITY_FILES, "stream_activity_extracts", "rejected"))
