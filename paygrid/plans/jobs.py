"""Whole jobs: read the extracts, compute, write result tables, return the main one.

Every job writes its tables with overwrite, so a rerun or a restart after a
failure replaces them whole.  The returned DataFrame is read back from the
written table, which also ends the lineage of the computation.  The loader
of raw extract files is incremental: a ledger of loaded deliveries makes a
rerun skip what is already loaded, and a redelivered file replaces the
earlier load of that file.
"""

from __future__ import annotations

import datetime
import random

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import concentration as cc
from paygrid.operators import pricing as pr
from paygrid.operators import profiles as pf
from paygrid.operators import redistribute as rd
from paygrid.operators import segments as sg
from paygrid.operators.joins import join_spread
from paygrid.operators.reshape import scenario_long
from paygrid.plans.concentration import SEGMENT_DIVIDER
from paygrid.plans.storage import keep, output_dir, temporary_tables
from paygrid.sources import extract_lines as el
from paygrid.sources.csv_files import read_csv_extracts
from paygrid.sources.tables import (
    ACTIVITY,
    ACTIVITY_TABLE,
    EXTRACT_FILES_TABLE,
    ROW_KEY,
    SUBSCRIPTION_EXCL_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    read_extract_table,
    read_keyed_table,
)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# ------------------------------------------------------------------ segmentation

def segment_subscribers(spark: SparkSession, subscriptions: DataFrame, out: str,
                        divider: float = SEGMENT_DIVIDER) -> DataFrame:
    """Label ids High/Low-Value and write the per-id table and the counts per label."""
    adjusted = rd.adjusted_rows(subscriptions, SUBSCRIPTIONS)
    with temporary_tables(spark):
        _write(cc.id_segments(adjusted, SUBSCRIPTIONS, divider), f"{out}/id_segments")
    segments = spark.read.parquet(f"{out}/id_segments")
    _write(cc.segment_counts(segments), f"{out}/id_segment_counts")
    return segments


def segment_subscribers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation job over the subscription extract of ``data_dir``."""
    out = output_dir(spark, "segment_subscribers", data_dir)
    return segment_subscribers(spark, read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), out)


# ------------------------------------------------------------------ segment statistics

def segment_statistics(spark: SparkSession, subscriptions: DataFrame, cookies: DataFrame, out: str) -> DataFrame:
    """Box statistics, outliers and summaries of both segmentations, written beside each other.

    What several tables need is written once: revenue totals, the revenue per cookie, histograms and fences.
    """
    with temporary_tables(spark):
        subs = rd.adjusted_rows(subscriptions, SUBSCRIPTIONS, totals=keep(rd.revenue_totals(subscriptions, SUBSCRIPTIONS)))
        cook = rd.adjusted_rows(cookies, ACTIVITY, totals=keep(rd.revenue_totals(cookies, ACTIVITY)))
        cat_values = sg.category_values(subs, SUBSCRIPTIONS)
        act_values = keep(sg.cookie_values(cook, ACTIVITY))
        row_counts = sg.value_counts(sg.row_values(subs, SUBSCRIPTIONS))
        # the plotted categories are two of the summarised ones
        cat_counts = row_counts.where(F.col(sg.SEGMENT).isin(rd.PRINT, rd.DIGITAL))
        act_counts = sg.value_counts(act_values)
        cat_fences, act_fences = keep(sg.fences(cat_counts)), keep(sg.fences(act_counts))
        _write(sg.axis_limits(cat_counts, act_counts), f"{out}/box_axis_limits")
        limits = spark.read.parquet(f"{out}/box_axis_limits")
        full = limits.where(F.col("plot").endswith("_full")).select(
            F.regexp_replace("plot", "_full$", "").alias("segmentation"), F.col("y_upper").alias("y_upper_full"))
        box = sg.box_stats(cat_values, cat_counts, cat_fences).withColumn("segmentation", F.lit("category")).unionByName(
            sg.box_stats(act_values, act_counts, act_fences).withColumn("segmentation", F.lit("activity")))
        box = box.join(full, on="segmentation", how="left").select(
            "segmentation", sg.SEGMENT, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers",
            "y_upper_full")
        _write(box, f"{out}/box_stats")
        _write(sg.outliers(cat_values, "splus_id", cat_fences), f"{out}/box_outliers_category")
        _write(sg.outliers(act_values, "rc_cookie", act_fences), f"{out}/box_outliers_activity")
        _write(sg.summary(sg.row_values(subs, SUBSCRIPTIONS), row_counts), f"{out}/aggregate_values_category")
        _write(sg.summary(sg.row_values(cook, ACTIVITY)), f"{out}/aggregate_values_activity")
    return spark.read.parquet(f"{out}/box_stats")


def segment_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segment-statistics job over the extracts of ``data_dir``."""
    out = output_dir(spark, "segment_statistics", data_dir)
    return segment_statistics(spark, read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE),
                              read_extract_table(spark, data_dir, ACTIVITY_TABLE), out)


# ------------------------------------------------------------------ pricing scenarios

def new_seed() -> int:
    """A fresh seed for one run of the random models."""
    return random.SystemRandom().randrange(1, 2**31)


def breakeven_scenarios(spark: SparkSession, full: DataFrame, excl: DataFrame, out: str,
                        seed: int | None = None) -> DataFrame:
    """Model every adoption level on both extracts; write the wide and long tables and the run's seed.

    ``full`` must carry a ``_row_key`` column (the random model samples
    rows by it).  Key values and thresholds of each extract are computed once.
    """
    seed = new_seed() if seed is None else int(seed)
    with temporary_tables(spark):
        full_base = pr.pricing_base(spark, full, SUBSCRIPTIONS)
        excl_base = pr.pricing_base(spark, excl, SUBSCRIPTIONS)
        _write(pr.scenario_grid(full_base, excl_base, seed), f"{out}/scenario_grid")
    wide = spark.read.parquet(f"{out}/scenario_grid")
    _write(scenario_long(wide), f"{out}/scenario_long")
    run = spark.range(1).select(F.lit(seed).cast("bigint").alias("seed"),
                                F.lit(datetime.datetime.now(datetime.timezone.utc)).alias("run_at"))
    _write(run, f"{out}/run")
    return wide


def breakeven_scenario_job(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Whole pricing job over both subscription extracts of ``data_dir``."""
    out = output_dir(spark, "breakeven_scenarios", data_dir)
    return breakeven_scenarios(spark, read_keyed_table(spark, data_dir, SUBSCRIPTION_TABLE),
                               read_extract_table(spark, data_dir, SUBSCRIPTION_EXCL_TABLE), out, seed)


# Seeds of the runs that show how much the randomised prices vary.
SENSITIVITY_SEEDS = tuple(range(1, 21))


def scenario_sensitivity(spark: SparkSession, full: DataFrame, excl: DataFrame, out: str,
                         seeds: tuple[int, ...] = SENSITIVITY_SEEDS) -> DataFrame:
    """Model every adoption level once per seed, write all scenario tables and how far their prices lie apart.

    ``full`` must carry a ``_row_key`` column.  The same seeds give the same tables.
    """
    with temporary_tables(spark):
        runs = pr.scenario_runs(pr.pricing_base(spark, full, SUBSCRIPTIONS), pr.pricing_base(spark, excl, SUBSCRIPTIONS), seeds)
        _write(runs, f"{out}/scenario_runs")
    _write(pr.price_spread(spark.read.parquet(f"{out}/scenario_runs")), f"{out}/price_spread")
    return spark.read.parquet(f"{out}/price_spread")


def scenario_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the randomised break-even prices of both subscription extracts vary over 20 seeds."""
    out = output_dir(spark, "scenario_sensitivity", data_dir)
    return scenario_sensitivity(spark, read_keyed_table(spark, data_dir, SUBSCRIPTION_TABLE),
                                read_extract_table(spark, data_dir, SUBSCRIPTION_EXCL_TABLE), out)


# ------------------------------------------------------------------ loading delivered files

def load_deliveries(spark: SparkSession, lines: DataFrame, fmt: el.ExtractFormat, table: str) -> DataFrame:
    """Load the latest delivery of every file of ``fmt`` into ``table``, each delivery once.

    The typed rows and the quarantined lines are partitioned by file name; a
    file's newest delivery overwrites its partition if the ledger lacks it, so
    a redelivery replaces the earlier load.  An older delivery that arrives
    late is only noted in the ledger, which lists every delivery seen.  It is
    appended after the rows are written: a run that stops in between loads the
    same deliveries again into the same partitions, without duplicates.
    Returns the current typed rows.
    """
    ledger_path = f"{table}/deliveries"
    seen = el.of_format(lines, fmt).select(el.FILE, el.DELIVERED).distinct()
    try:
        done = spark.read.parquet(ledger_path)
        started = True
    except AnalysisException:
        # no ledger yet: nothing was loaded before, and the tables are made even if no file has arrived
        done = spark.createDataFrame([], seen.schema)
        started = False
    with temporary_tables(spark):
        # Written once, so that the rows and the ledger describe the same deliveries; Spark knows the
        # written table's size and picks the join strategy from it.
        new = keep(seen.join(done, on=[el.FILE, el.DELIVERED], how="left_anti"))
        if not started or not new.isEmpty():
            latest = new.unionByName(done).groupBy(el.FILE).agg(F.max(el.DELIVERED).alias(el.DELIVERED))
            todo = keep(new.join(latest, on=[el.FILE, el.DELIVERED], how="left_semi"))
            parsed = el.parse(join_spread(lines, todo, on=[el.FILE, el.DELIVERED]), fmt)
            for status, name, cols in (("loaded", "rows", fmt.names), ("rejected", "quarantine", [el.LINE, "reason"])):
                part = parsed.where(F.col("status") == status).select(*el.KEY, *cols)
                if started:
                    part = part.unionByName(_emptied(spark, f"{table}/{name}", todo, part), allowMissingColumns=True)
                (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(el.FILE).parquet(f"{table}/{name}"))
            new.write.mode("append").parquet(ledger_path)
    return loaded_rows(spark, fmt, table)


def _emptied(spark: SparkSession, stored: str, todo: DataFrame, part: DataFrame) -> DataFrame:
    """A row without a line number for each redelivered file that has stored rows but brings none.

    Only partitions that get a row are overwritten, so this row clears the file's old ones.
    """
    held = spark.read.schema(f"line_no bigint, {el.FILE} string").parquet(stored).where("line_no is not null")
    files = held.select(el.FILE).distinct().join(todo, el.FILE).join(part.select(el.FILE).distinct(), el.FILE, "left_anti")
    return keep(files.select(el.FILE, el.DELIVERED))


def _current(spark: SparkSession, table: str, name: str, columns: str) -> DataFrame:
    """Rows of ``table/name`` that belong to the latest loaded delivery of their file.

    A load that stopped before its entry in the ledger does not count yet.
    """
    rows = spark.read.schema(f"line_no bigint, delivered_at timestamp, {columns}, file_name string").parquet(f"{table}/{name}")
    latest = spark.read.parquet(f"{table}/deliveries").groupBy(el.FILE).agg(F.max(el.DELIVERED).alias(el.DELIVERED))
    return rows.where("line_no is not null").join(latest, on=[el.FILE, el.DELIVERED])


def loaded_rows(spark: SparkSession, fmt: el.ExtractFormat, table: str) -> DataFrame:
    """The current typed rows of a table that ``load_deliveries`` keeps."""
    kinds = {"text": "string", "number": "bigint"}
    rows = _current(spark, table, "rows", ", ".join(f"{name} {kinds[kind]}" for name, kind in fmt.columns))
    return rows.select(*el.KEY, *fmt.names)


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """The current rejected lines of a table that ``load_deliveries`` keeps, with their reasons."""
    return _current(spark, table, "quarantine", f"{el.LINE} string, reason string").select(*el.KEY, el.LINE, "reason")


def file_summary(spark: SparkSession, fmt: el.ExtractFormat, table: str) -> DataFrame:
    """What each file of a table that ``load_deliveries`` keeps now holds: one row per file, also without valid lines."""
    user, revenue = fmt.names[0], F.col("total_revenue").cast("decimal(19,0)")
    files = spark.read.parquet(f"{table}/deliveries").groupBy(el.FILE).agg(
        F.max(el.DELIVERED).alias(el.DELIVERED), F.countDistinct(el.DELIVERED).alias("deliveries"))
    held = loaded_rows(spark, fmt, table).groupBy(el.FILE).agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.sum(revenue).alias("revenue"),
        F.sum(F.when(F.col(user).isNull(), revenue)).alias("untracked_revenue"))
    bad = quarantined_lines(spark, table).groupBy(el.FILE).agg(F.count(F.lit(1)).alias("rejected_rows"))
    kinds = {"loaded_rows": "bigint", "rejected_rows": "bigint", "revenue": "decimal(38,0)", "untracked_revenue": "decimal(38,0)"}
    return files.join(held, el.FILE, "left").join(bad, el.FILE, "left").select(
        el.FILE, F.lit(fmt.kind).alias("kind"), el.DELIVERED, "deliveries",
        *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


def load_extract_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring new deliveries of both kinds of file into their tables and report what each file holds."""
    lines = read_extract_table(spark, data_dir, EXTRACT_FILES_TABLE)
    parts = []
    for fmt, job in ((el.SUBSCRIPTION_FILES, "subscription_extracts"), (el.ACTIVITY_FILES, "activity_extracts")):
        table = output_dir(spark, job, data_dir)
        load_deliveries(spark, lines, fmt, table)
        parts.append(file_summary(spark, fmt, table))
    return parts[0].unionByName(parts[1])


def load_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Type the extract files in a folder; write the valid rows, and beside them the invalid lines with file and reason."""
    rows, invalid = read_csv_extracts(spark, folder)
    _write(invalid, f"{out}/invalid_lines")
    _write(rows, f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def load_subscription_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of the subscription extract files of ``data_dir``."""
    table = output_dir(spark, "subscription_extracts", data_dir)
    return load_deliveries(spark, read_extract_table(spark, data_dir, EXTRACT_FILES_TABLE),
                           el.SUBSCRIPTION_FILES, table)


def load_activity_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of the activity extract files of ``data_dir``."""
    table = output_dir(spark, "activity_extracts", data_dir)
    return load_deliveries(spark, read_extract_table(spark, data_dir, EXTRACT_FILES_TABLE), el.ACTIVITY_FILES, table)


def breakeven_scenarios_from_files(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Pricing from raw delivered files: load, derive the extract without the top 100 accounts, model.

    Loaded rows carry their line key (file, delivery, line) as the row key
    of the random model.
    """
    loaded = load_subscription_extracts_job(spark, data_dir)
    full = loaded.select(*SUBSCRIPTIONS.columns,
                         F.concat_ws(":", el.FILE, F.col(el.DELIVERED).cast("string"),
                                     F.col(el.LINE_NO).cast("string")).alias(ROW_KEY))
    excl = pf.without_top_accounts(loaded.select(*SUBSCRIPTIONS.columns), SUBSCRIPTIONS)
    out = output_dir(spark, "breakeven_scenarios_from_files", data_dir)
    return breakeven_scenarios(spark, full, excl, out, seed)
