"""Queries over the delivered extract files: typed loads, quarantine and delivery summary.

Each ``*_query(spark, data_dir)`` reads the ``extract_files`` table of
``data_dir`` (one row per physical line) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.sources import extract_lines as el
from paygrid.sources.tables import EXTRACT_FILES_TABLE, read_extract_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract_table(spark, data_dir, EXTRACT_FILES_TABLE)


def load_subscription_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscription rows of the latest delivery of every subscription extract file."""
    return el.load(_lines(spark, data_dir), el.SUBSCRIPTION_FILES)


def load_activity_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cookie rows of the latest delivery of every activity extract file."""
    return el.load(_lines(spark, data_dir), el.ACTIVITY_FILES)


def extract_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line of the latest deliveries, with the reason."""
    return el.quarantine(_lines(spark, data_dir))


def extract_delivery_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per file delivery and whether a later delivery superseded it."""
    return el.delivery_summary(_lines(spark, data_dir))
