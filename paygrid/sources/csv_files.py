"""Reading a folder of extract CSV files directly, when they are not stored as line tables.

Files are read as plain lines and parsed by the rules of delivered line tables
(:mod:`paygrid.sources.extract_lines`), so a line with a missing or extra field
or a malformed number is kept with its reason instead of being filled with
NULLs.  Only a line feed ends a line.  Large files are split across tasks like
those of any Spark source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.sources.extract_lines import FILE, FORMATS, LINE, ExtractFormat, parse_text


def parse_csv_files(spark: SparkSession, folder: str, fmt: ExtractFormat) -> DataFrame:
    """Every line of the folder's ``fmt`` files (found by name) with its file, status, reason and typed fields."""
    # Spark's line reader drops a byte-order mark at the start of a file itself
    files = spark.read.option("pathGlobFilter", f"{fmt.prefix}*.csv").option("lineSep", "\n").text(folder)
    lines = files.select(F.col("_metadata.file_name").alias(FILE), F.col("value").alias(LINE))
    return parse_text(lines, fmt, (FILE,), F.regexp_replace(LINE, r"\r\z", ""))


def read_csv_extracts(spark: SparkSession, folder: str, formats: tuple[ExtractFormat, ...] = FORMATS) -> tuple[DataFrame, DataFrame]:
    """The valid rows of all extract files in a folder, and the invalid lines with file and reason.

    Rows of every kind of file have ``file_name``, ``user_id``, ``segment``,
    ``impressions`` (NULL where the format has none) and ``total_revenue``.
    Repeated lines stay repeated rows.
    """
    rows, rejected = [], []
    for fmt in formats:
        parsed = parse_csv_files(spark, folder, fmt)
        impressions = F.col("impressions") if "impressions" in fmt.names else F.lit(None).cast("bigint")
        rows.append(parsed.where("status = 'loaded'").select(
            FILE, F.col(fmt.names[0]).alias("user_id"), F.col(fmt.names[1]).alias("segment"), impressions.alias("impressions"), "total_revenue"))
        rejected.append(parsed.where("status = 'rejected'").select(FILE, LINE, "reason"))
    every, invalid = rows[0], rejected[0]
    for more, bad in zip(rows[1:], rejected[1:]):
        every, invalid = every.unionByName(more), invalid.unionByName(bad)
    return every, invalid
