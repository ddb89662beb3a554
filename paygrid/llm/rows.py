"""Applying decisions about documents to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key() -> Column:
    """A hash by which a row of documents is found again: equal for rows with equal doc_id and text only."""
    return F.xxhash64("doc_id", "text")


def repeated(docs: DataFrame, times: DataFrame) -> DataFrame:
    """Each document as often as ``times`` (row_key, times) says; those it doesn't name are left out.

    All columns of ``docs`` are kept, whatever their names.  Rows that agree in
    doc_id and text count as one document, whose ``times`` add up.
    """
    wanted = times.groupBy("row_key").agg(F.sum("times").cast("int").alias("times")).where("times > 0")
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), row_key().alias("row_key"))
    number = F.row_number().over(Window.partitionBy("row_key", "doc.doc_id").orderBy("row_key"))
    first = whole.join(wanted, "row_key").withColumn("number", number).where("number = 1")
    return first.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
