"""Column roles of the extracts and the parquet reader.

An extract is a table with one user id column (NULL = revenue nobody
carries), a segment column, optionally impressions, and a whole-number
revenue column.  The operators take an :class:`ExtractSpec` so they serve
any table with these roles; the two extracts of a publisher's ad revenue are
predefined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExtractSpec:
    """Which column plays which role in an extract."""

    id_col: str
    segment_col: str
    revenue_col: str
    impressions_col: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The declared columns, in table order; a row is complete when all are set."""
        cols = [self.id_col, self.segment_col]
        if self.impressions_col is not None:
            cols.append(self.impressions_col)
        cols.append(self.revenue_col)
        return tuple(cols)


# Subscription extract: one row per subscription account.
SUBSCRIPTIONS = ExtractSpec(
    id_col="splus_id",
    segment_col="product_category_end",
    revenue_col="total_revenue",
    impressions_col="impressions",
)

# Cookie extract: rows per browser cookie and activity level.
ACTIVITY = ExtractSpec(
    id_col="rc_cookie",
    segment_col="activity",
    revenue_col="total_revenue",
)

SUBSCRIPTION_TABLE = "subscriber_revenue"
SUBSCRIPTION_EXCL_TABLE = "subscriber_revenue_excl_top100"
ACTIVITY_TABLE = "cookie_activity"
EXTRACT_FILES_TABLE = "extract_files"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of ``data_dir``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


ROW_KEY = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a stable identity of each physical parquet row (file path and row index).

    Exact copies of a row get different keys, so a sample can take some
    copies and not others.  The key stays the same across reruns over the
    same files.
    """
    return df.withColumn(ROW_KEY, F.concat_ws(":", F.col("_metadata.file_path"),
                                              F.col("_metadata.row_index").cast("string")))


def read_keyed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a parquet table with its ``_row_key`` column."""
    return with_row_key(read_extract_table(spark, data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A file-stream source path for table ``name`` of ``data_dir``.

    A file stream watches a folder or a glob; the glob matches exactly this
    table's file, so other tables in the folder are not picked up.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
