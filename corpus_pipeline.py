"""From raw documents to training sequences, as stages over written tables.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
and read again as the next stage's documents.  All stages but the last return
the columns of ``documents``:

1. quality: documents that the classifier scores below its threshold go.  It
   learns from the folder's ``labels``.
2. exact copies: one document of each group of equal texts stays.
3. near copies: one document of each group of near-duplicates stays.
4. mixing: documents are repeated, or left out, as the sources' targets ask.
5. packing: the documents' tokens are packed into training sequences.

No stage fails on nulls, empty texts, repeated rows or an empty table.  A null
text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.llm import exact_copies, mixing, near_copies, packing, quality
from paygrid.llm.tokens import tokenizer_path
from paygrid.plans.storage import keep, temporary_tables


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, repeated rows included; all of them if none is labelled."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.accepted(docs, model)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; of rows that repeat a whole document, one."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, of a similarity of 0.8 or more; texts without words all stay."""
    return near_copies.without_near_copies(docs, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; texts without words are left out, and null is a source."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences; a text without words is one end mark."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_exact_copies),
    ("near-duplicate removal", without_near_copies),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; what a stage wrote on its way is deleted with its end."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = keep(stage(spark, docs, sf_dir), result=True)
    return docs
