"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of nearly equal numbers of words.  Slot i looks
up point i of the golden-ratio sequence in the sources' cumulative targets, so
every stretch of the mix has the sources close to their shares.  The k-th slot
of a source takes the k-th block of that source's shuffled documents; a source
that gives more than it has starts over.  Everything here is DataFrame
operations, and no window or join key holds more than a slice of a source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.llm.rows import repeated, row_key
from paygrid.plans.storage import keep

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2
BLOCK_WORDS = 256
SEED = 17
# Slices of a source's shuffled order, of the slots, and of the cumulative targets.
SOURCE_SLICES = 1024
SLOT_SLICE = 1 << 16
CELLS = 4096
# the golden ratio's fraction in steps of 2**-31
_GOLDEN, _TURN = 1327217885, 1 << 31


@dataclass
class Mix:
    """``documents``: row, row_key, doc_id, source, size and its source's totals.  ``spans``: slot, row, first word, words."""

    documents: DataFrame
    spans: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """Words that each source should give: (source, source_size) with ``target`` added.

    Sources in order of their names (null last) have ``weights`` in turn and
    split ``share`` times all words.  None gives more than ``passes`` times its
    size; what it can't give goes to the others by weight.  Sources that reach
    their limit are those with the least room for their weight, so running
    sums in that order find them in one step.  Holds one row per source.
    """
    every = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(passes))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    told = sizes.withColumns({"weight": weight, "limit": limit, "all": F.sum("source_size").over(every) * F.lit(share)})
    left = F.col("all") - F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    told = told.withColumn("each", left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    # the level at which the first source stays below its limit
    told = told.withColumn("level", F.min(F.when(F.col("each") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "each"))).over(every)["each"])
    return told.select("source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Slots (slot, source, rank): the rank counts a source's own slots."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    upto = F.sum("target").over(order)
    shares = targets.where("words > 0").withColumns({"to": upto, "all": F.sum("target").over(Window.partitionBy())})
    shares = shares.select("source", ((F.col("to") - F.col("target")) / F.col("all")).alias("from"), F.when(F.col("to") == F.col("all"), 1.0).otherwise(F.col("to") / F.col("all")).alias("to"))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("to") * CELLS), F.lit(CELLS - 1)))))
    point = (F.col("slot") % _TURN * _GOLDEN % _TURN) / _TURN
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").where("point >= `from` and point < `to`").select("slot", "source", F.floor(F.col("slot") / SLOT_SLICE).alias("slice"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("slice")) - F.col("n")
    counts = drawn.groupBy("source", "slice").agg(F.count("*").alias("n")).withColumn("before", before).withColumnsRenamed({"source": "s", "slice": "k"})
    within = F.row_number().over(Window.partitionBy("source", "slice").orderBy("slot")) - 1
    ranked = drawn.withColumn("within", within).join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
    return ranked.select("slot", "source", (F.col("before") + F.col("within")).alias("rank"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES, block_words: int = BLOCK_WORDS, seed: int = SEED) -> Mix:
    """Draw a mix of ``share`` times all words with sources near their weights.

    Reads ``doc_id``, ``source`` and ``text``.  Words are separated by ASCII
    white space; null, empty and blank texts have none and are never drawn.  A
    null source is a source of its own.  Rows that repeat a doc_id are drawn
    separately.  A source gives its target to the word, cut into as many nearly
    equal blocks as it has slots; one too small for a slot gets one at the end.
    The same input and ``seed`` give the same mix.
    """
    # one more word at either end, so that no split leaves an empty string there
    size = (F.size(F.split(F.concat(F.lit("x "), F.coalesce("text", F.lit("")), F.lit(" x")), r"[\x20\x09-\x0D]+")) - 2).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"), F.monotonically_increasing_id().alias("row"), row_key().alias("row_key"))
    rows = keep(rows.withColumn("part", F.pmod("place", F.lit(SOURCE_SLICES))))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("n")).withColumn("before", F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n"))
    parts = keep(parts)
    targets = keep(source_targets(parts.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, passes).withColumn("words", F.floor("target").cast("long")))
    words = targets.agg(F.sum("words")).first()[0] or 0
    slots = -(-words // block_words)
    drawn = keep(_schedule(targets, slots))
    counts = drawn.groupBy("source").agg(F.count("*").alias("n")).withColumnRenamed("source", "s")
    told = keep(targets.join(counts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))
    late = told.where("n is null and words > 0").select((F.lit(slots) + F.row_number().over(Window.orderBy("source")) - 1).alias("slot"), "source", F.lit(0).cast("long").alias("rank"))

    facts = parts.withColumnsRenamed({"source": "of", "n": "part_size"}).join(told, F.col("of").eqNullSafe(F.col("source"))).select(
        F.col("of").alias("s"), F.col("part").alias("p"), "before", "source_size", "words", F.coalesce("n", F.lit(1)).alias("blocks"))
    running = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = rows.withColumn("within", running).join(facts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    passed = placed.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).withColumn("from", F.expr("before + within + turn * source_size")).withColumn("to", F.expr("least(`from` + size, words)")).where("`from` < `to`")
    # the first (words mod blocks) blocks have one word more
    cut = passed.withColumns({"short": F.expr("words div blocks"), "longer": F.expr("words % blocks")})

    def block(word: str) -> str:
        return f"if({word} < longer * (short + 1), {word} div (short + 1), longer + ({word} - longer * (short + 1)) div greatest(short, 1))"

    def begin(at: str) -> str:
        return f"({at} * short + least({at}, longer))"

    pieces = cut.withColumn("block", F.explode(F.sequence(F.expr(block("`from`")), F.expr(block("(`to` - 1)")))))
    pieces = pieces.select("row", F.col("source").alias("s"), "block", F.expr(f"greatest(`from`, {begin('block')}) - `from`").alias("first"), F.expr(f"least(`to`, {begin('(block + 1)')}) - greatest(`from`, {begin('block')})").alias("n_words"))
    spans = drawn.union(late).join(pieces, F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") == F.col("block"))).select("slot", "row", "first", "n_words")
    named = told.select(F.col("source").alias("s"), "source_size", "target")
    documents = rows.join(named, F.col("source").eqNullSafe(F.col("s"))).select("row", "row_key", "doc_id", "source", "size", "source_size", "target")
    return Mix(documents, spans)


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """Each document as often as the mix takes it, with all its columns.

    A source's mix ends within a document, which is taken whole.
    """
    mix = mix_sources(docs, **settings)
    taken = mix.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return repeated(docs, mix.documents.join(taken, "row").select("row_key", F.ceil(F.col("taken") / F.col("size")).alias("times")))


def mix_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = mix.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
