"""Streaming rollups of the extracts: adjusted revenue per cookie and level, untracked revenue per extract.

The adjusted revenue of a row depends on the totals of the whole table
(U = untracked revenue, T = tracked revenue), which change as rows arrive.
The stream therefore keeps, per cookie, level and raw revenue value, the
number of rows (plus the untracked revenue under its own key), and the
adjusted rollup is computed from that state whenever it is read, so earlier
results are revised as rows arrive.  The state grows with the distinct
(cookie, level, revenue) combinations, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paygrid.operators import redistribute as rd
from paygrid.plans.redistribution import balanced
from paygrid.plans.storage import output_dir
from paygrid.sources.tables import (
    ACTIVITY,
    ACTIVITY_TABLE,
    SUBSCRIPTION_EXCL_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    ExtractSpec,
    read_extract_table,
    stream_path,
)
from paygrid.streaming.state import FILES_PER_BATCH, batch_writer, latest_per_key, progress_dir, read_batches, run_available

CLEAN = "clean"
UNTRACKED = "untracked"


def rollup_state(rows: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Streaming aggregate: rows per (cookie, level, revenue) of complete rows, and the untracked revenue."""
    complete = rd.is_complete(spec)
    kind = F.when(complete, F.lit(CLEAN)).when(F.col(spec.id_col).isNull(), F.lit(UNTRACKED))
    keyed = rows.select(
        kind.alias("kind"),
        F.when(complete, F.col(spec.id_col)).alias(spec.id_col),
        F.when(complete, F.col(spec.segment_col)).alias(spec.segment_col),
        F.when(complete, F.col(spec.revenue_col)).alias("r"),
        F.col(spec.revenue_col).alias("_rev"),
    ).where(F.col("kind").isNotNull())
    return keyed.groupBy("kind", spec.id_col, spec.segment_col, "r").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_rev"), F.lit(0)).cast("bigint").alias("revenue"))


def adjusted_rollup(state: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Adjusted revenue per (cookie, level) from the current rollup state."""
    totals = state.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == UNTRACKED, F.col("revenue"))), F.lit(0)).cast("bigint").alias("_u"),
        F.coalesce(F.sum(F.when(F.col("kind") == CLEAN, F.col("r") * F.col("rows"))), F.lit(0))
        .cast("bigint").alias("_t"),
    )
    clean = state.where(F.col("kind") == CLEAN).crossJoin(F.broadcast(totals))
    adj = rd.adjusted_value(F.col("r"), F.col("_t"), F.col("_u"))
    return clean.groupBy(spec.id_col, spec.segment_col).agg(
        F.sum(adj * F.col("rows")).cast("bigint").alias(rd.ADJUSTED))


_STATE_SCHEMA = "kind string, {id} string, {seg} string, r bigint, rows bigint, revenue bigint"


def stream_activity_rollup(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                           spec: ExtractSpec = ACTIVITY) -> DataFrame:
    """Run the rollup stream over everything available at ``source`` and return the current adjusted rollup."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source)
    writer = rollup_state(rows, spec).writeStream.outputMode("update").foreachBatch(batch_writer(table))
    run_available(writer, checkpoint)
    batches = read_batches(spark, table, _STATE_SCHEMA.format(id=spec.id_col, seg=spec.segment_col))
    state = latest_per_key(batches, ["kind", spec.id_col, spec.segment_col, "r"], ["rows", "revenue"])
    return adjusted_rollup(state, spec)


def activity_rollup_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted cookie revenue per cookie and level, maintained by a restartable stream over the cookie extract."""
    schema = read_extract_table(spark, data_dir, ACTIVITY_TABLE).schema
    return stream_activity_rollup(spark, stream_path(data_dir, ACTIVITY_TABLE), schema,
                                  output_dir(spark, "activity_rollup_stream", data_dir),
                                  progress_dir(output_dir(spark, "activity_rollup_stream", data_dir)))


SOURCES = ((SUBSCRIPTION_TABLE, SUBSCRIPTIONS), (SUBSCRIPTION_EXCL_TABLE, SUBSCRIPTIONS), (ACTIVITY_TABLE, ACTIVITY))


def untracked_state(streams: list[tuple[str, DataFrame, ExtractSpec]]) -> DataFrame:
    """One streaming aggregate over all extracts: NULL-id rows and their revenue per source."""
    parts = None
    for name, rows, spec in streams:
        part = rows.where(F.col(spec.id_col).isNull()).select(
            F.lit(name).alias("source"), F.col(spec.revenue_col).alias("_rev"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("source").agg(
        F.count(F.lit(1)).alias("null_id_rows"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("bigint").alias("untracked_revenue"))


def untracked_revenue_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untracked revenue per extract, maintained by one restartable stream over the three extracts."""
    streams = []
    for name, spec in SOURCES:
        schema = read_extract_table(spark, data_dir, name).schema
        streams.append((name, spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(stream_path(data_dir, name)), spec))
    table = output_dir(spark, "untracked_revenue_stream", data_dir)
    writer = untracked_state(streams).writeStream.outputMode("update").foreachBatch(batch_writer(table))
    run_available(writer, progress_dir(table))
    batches = read_batches(spark, table, "source string, null_id_rows bigint, untracked_revenue bigint")
    state = latest_per_key(batches, ["source"], ["null_id_rows", "untracked_revenue"])
    names = spark.createDataFrame([(n,) for n, _ in SOURCES], "source string")
    return names.join(state, on="source", how="left").select(
        "source", F.coalesce("null_id_rows", F.lit(0)).cast("bigint").alias("null_id_rows"),
        F.coalesce("untracked_revenue", F.lit(0)).cast("bigint").alias("untracked_revenue"))


LOST = "lost"


def revenue_counts(rows: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Rows per kind (clean, untracked, lost) and revenue: all that an audit needs of a batch."""
    kind = F.when(rd.is_complete(spec), CLEAN).when(F.col(spec.id_col).isNull(), UNTRACKED).otherwise(LOST)
    return rows.groupBy(kind.alias("kind"), F.col(spec.revenue_col).alias("r")).agg(F.count(F.lit(1)).alias("n"))


def stream_redistribution_audit(spark: SparkSession, inputs: list[tuple[str, str, StructType, ExtractSpec]], table: str) -> DataFrame:
    """Audit of every input, (name, path, schema, spec), after all rows that are there now.

    Each batch adds its own counts to ``table/<name>`` and no state is held;
    the counts of all batches give the totals, and with them every earlier
    row's adjusted revenue.  An input without rows has 0 everywhere.
    """
    counts = None
    for name, path, schema, spec in inputs:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)
        own = f"{table}/{name}"
        run_available(rows.writeStream.foreachBatch(batch_writer(own, lambda b, spec=spec: revenue_counts(b, spec))), progress_dir(own))
        part = read_batches(spark, own, "kind string, r bigint, n bigint").select(F.lit(name).alias("source"), "kind", "r", "n")
        counts = part if counts is None else counts.unionByName(part)
    held = counts.groupBy("source", "kind", "r").agg(F.sum("n").alias("n"))

    def total(value, kind: str | None = None):
        return F.coalesce(F.sum(value if kind is None else F.when(F.col("kind") == kind, value)), F.lit(0)).cast("bigint")

    revenue = F.col("r") * F.col("n")
    totals = held.groupBy("source").agg(
        total(F.col("n")).alias("_rows"), total(F.col("n"), CLEAN).alias("_clean_rows"), total(revenue, CLEAN).alias("_tracked"),
        total(revenue, UNTRACKED).alias("_untracked"), total(revenue, LOST).alias("_lost"))
    value = rd.adjusted_value(F.col("r"), F.col("_tracked"), F.col("_untracked"))
    # one row of totals per input
    adjusted = held.where(F.col("kind") == CLEAN).join(F.broadcast(totals), "source").groupBy("source").agg(total(value * F.col("n")).alias("_adjusted"))
    names = spark.createDataFrame([(name,) for name, *_ in inputs], "source string")
    return balanced(names.join(totals, "source", "left").join(adjusted, "source", "left").na.fill(0))


def redistribution_audit_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, dropped, untracked and adjusted revenue per extract, kept current by restartable streams."""
    inputs = [(name, stream_path(data_dir, name), read_extract_table(spark, data_dir, name).schema, spec) for name, spec in SOURCES]
    return stream_redistribution_audit(spark, inputs, output_dir(spark, "redistribution_audit_stream", data_dir))
