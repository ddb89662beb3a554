"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct windows of five words (A-Z lower-cased).
Two documents are linked when the sets' Jaccard similarity reaches a
threshold; a linked group is everything reachable over links.

1. One pass over the texts gives each set a 128-bit identifier, band keys made
   of groups of minima, and a signature of the minima's low bits.  Documents
   with equal sets are one node from here on.
2. Nodes that share a band key are candidates.  They are sorted by key and
   signature and compared in blocks: bit counts over the packed signatures,
   corrected for low bits that agree by chance, estimate the similarity of all
   pairs of a block.  A block passes on only spanning forests of its most
   similar pairs, which connect whatever the block's pairs connect at any
   threshold, so a bucket of n nodes costs O(n) pairs however large it is.
3. The pairs are confirmed on the full sets, and links give components.
4. In a bucket of more than one block, nodes of different components are all
   compared by their signatures, in pairs of tiles spread over tasks.
5. Groups that unconfirmed pairs join form a family.  A true link may hide among
   the pairs that no forest held, so every pair of documents of different
   groups of a family is compared on the full sets, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.components import components
from paygrid.llm.rows import repeated, row_key
from paygrid.llm.words import mix, slices, windows, word_hashes
from paygrid.plans.storage import keep, temporary_tables

WINDOW_WORDS = 5
BANDS = 24
BAND_ROWS = 5
SIGNATURE_BITS = 4
SIGNATURE_MINIMA = 256
# Pairs whose estimate lies this far below the threshold are not confirmed:
# over four standard deviations of the estimate at the threshold.
MARGIN = 0.10
BLOCK = 256
FORESTS = 2
# Full sets that are compared with each other at a time: so many sets and bytes at most, on average.
TILE_SETS = 256
TILE_BYTES = 8 << 20
_COLUMNS = 8192
# Signatures that are compared with each other at a time, on average.
TILE_SIGNATURES = 512
# Size of the bit map that finds wanted rows before they are shuffled: 15 MB.
# A broadcast table of more than 16 MB would take 32 MB.
_MAP_BITS = 120 << 20

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, SIGNATURE_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Hashes multiplied at a time, and text whose signatures are computed together.
_SLICE = 1 << 15
SKETCH_BYTES = 128 << 10


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    hashes, at = windows(*word_hashes(texts, fold_case=True), WINDOW_WORDS)
    for lo, hi in zip(at[:-1], at[1:]):
        yield np.unique(hashes[lo:hi])


def _minima(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row per text that has windows: the least product of their hashes with each multiplier."""
    starts = at[:-1][np.diff(at) > 0]
    least = np.full((SIGNATURE_MINIMA, len(starts)), 2**64 - 1, dtype=np.uint64)
    for lo in range(0, len(hashes), _SLICE):
        part = hashes[lo:lo + _SLICE]
        texts = slice(np.searchsorted(starts, lo, side="right") - 1, np.searchsorted(starts, lo + len(part)))
        first = np.maximum(starts[texts] - lo, 0)
        for of_texts, factor in zip(least[:, texts], _MULTIPLIERS):
            np.minimum(of_texts, np.minimum.reduceat(part * factor, first), out=of_texts)
    return least.T


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SKETCH_BYTES):
        hashes, at = windows(*word_hashes(batch.column("text"), fold_case=True), WINDOW_WORDS)
        least = mix(_minima(hashes, at))
        rows = least[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
        keys = np.arange(BANDS, dtype=np.uint64)
        for r in range(BAND_ROWS):
            keys = mix(keys + rows[:, :, r])
        low = (least & np.uint64(15)).astype(np.uint8)
        sketches = zip(keys.view(np.int64), low[:, ::2] << 4 | low[:, 1::2])
        out: dict[str, list] = {"n": [], "set_id": [], "bands": [], "signature": []}
        for lo, hi in zip(at[:-1], at[1:]):
            values = np.unique(hashes[lo:hi])
            out["n"].append(len(values))
            if not len(values):
                for name in ("set_id", "bands", "signature"):
                    out[name].append(None)
                continue
            bands, signature = next(sketches)
            out["set_id"].append(np.array([values.sum(), mix(values).sum()]).tobytes())
            out["bands"].append(bands)
            out["signature"].append(signature.tobytes())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_hash", "row_key")), pa.array(out["n"], pa.int64()), pa.array(out["set_id"], pa.binary()), pa.array(out["bands"], pa.list_(pa.int64())), pa.array(out["signature"], pa.binary())],
                                         names=["doc_id", "text_hash", "row_key", "n_shingles", "set_id", "bands", "signature"])


def estimates(signatures: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs of rows of packed signatures (uint64 words of 4-bit lanes)."""
    ones = np.uint64(0x1111111111111111)
    differ = np.zeros((len(signatures), len(signatures)), dtype=np.int64)
    for word in signatures.T:
        x = word[:, None] ^ word[None, :]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        differ += np.bitwise_count(x & ones)
    by_chance = 1 / 2**SIGNATURE_BITS
    return (1 - differ / SIGNATURE_MINIMA - by_chance) / (1 - by_chance)


def _forest(weight: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest over the pairs of at least that weight."""
    n = len(weight)
    inside = np.zeros(n, dtype=bool)
    best, via = np.full(n, -1.0), np.full(n, -1)
    edges = []
    for _ in range(n):
        k = int(np.argmax(np.where(inside, -2.0, best)))
        if via[k] >= 0:
            edges.append((int(via[k]), k))
        inside[k] = True
        nearer = (weight[k] > best) & (weight[k] >= least) & ~inside
        best[nearer], via[nearer] = weight[k][nearer], k
    return edges


def _block_pairs(ids: list[bytes], signatures: list[bytes], least: float) -> Iterator[tuple[bytes, bytes]]:
    weight = estimates(np.frombuffer(b"".join(signatures), dtype=np.uint64).reshape(len(ids), -1))
    np.fill_diagonal(weight, -1)
    for _ in range(FORESTS):
        for i, j in _forest(weight, least):
            yield min(ids[i], ids[j]), max(ids[i], ids[j])
            weight[i, j] = weight[j, i] = -1


def _bucket_pairs(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, signatures, fresh, seen = None, [], [], 0, set()

        def flush() -> pa.RecordBatch:
            # a partition meets the same pair in many bands; later ones need not be sent
            new = set(_block_pairs(ids, signatures, least)) - seen if len(ids) > 1 and fresh else set()
            if len(seen) > 1_000_000:
                seen.clear()
            seen.update(new)
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in new], pa.binary()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for k, i, s in zip(*(batch.column(c).to_pylist() for c in ("band", "set_id", "signature"))):
                if k != key or len(ids) == BLOCK:
                    yield flush()
                    # a bucket's next block overlaps the last one by half
                    keep_from = BLOCK // 2 if k == key else len(ids)
                    key, ids, signatures, fresh = k, ids[keep_from:], signatures[keep_from:], 0
                ids.append(i)
                signatures.append(s)
                fresh += 1
        yield flush()
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array([s.tobytes() for s in _sets(batch.column("text"))], pa.binary())], names=["set_id", "members"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _links(percent: int):
    """Links between sets of different groups in a pair of tiles, as a spanning forest."""
    def run(table: pa.Table) -> pa.Table:
        ids, roots = table.column("set_id").to_pylist(), np.unique(table.column("root").to_pylist(), return_inverse=True)[1]
        sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in table.column("payload")]
        sizes = np.array([len(v) for v in sets])
        shared = _shared(sets)
        good = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) & (roots[:, None] != roots[None, :])
        edges = _forest(np.where(good, 1.0, -1.0), 1.0) if good.any() else []
        return pa.table([pa.array([ids[e[k]] for e in edges], pa.binary()) for k in (0, 1)], names=["a", "b"])
    return run


def _likely(least: float):
    """Similar signatures of different groups in a pair of tiles, as a spanning forest."""
    def run(table: pa.Table) -> pa.Table:
        ids, roots = table.column("set_id").to_pylist(), np.unique(table.column("root").to_pylist(), return_inverse=True)[1]
        weight = estimates(np.frombuffer(b"".join(table.column("payload").to_pylist()), dtype=np.uint64).reshape(len(ids), -1))
        weight[roots[:, None] == roots[None, :]] = -1
        edges = _forest(weight, least) if (weight >= least).any() else []
        return pa.table([pa.array([ids[e[k]] for e in edges], pa.binary()) for k in (0, 1)], names=["a", "b"])
    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(v) for v in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[member] > 1
    owner, member = owner[common], (np.cumsum(times > 1) - 1)[member[common]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for lo in range(0, int(member[-1]) + 1 if len(member) else 0, _COLUMNS):
        a, b = np.searchsorted(member, [lo, lo + _COLUMNS])
        holds = np.zeros((len(sets), int(member[b - 1]) - lo + 1), dtype=np.float32)
        holds[owner[a:b], member[a:b] - lo] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared


def _tiles(members: DataFrame) -> DataFrame:
    """Pairs of tiles in which any two members of a family that have different roots meet.

    ``members`` has family, root, set_id and weight, a member's share of a full
    tile.  A root that fills a tile has tiles of its own, which are never
    compared with each other; the others share tiles.  Returns a row per member
    and pair of tiles: family, low, high, set_id and root.
    """
    filled = members.groupBy("family", "root").agg(F.sum("weight").alias("weight"))
    owner = F.when(F.col("weight") >= 1, F.hex("root")).otherwise("")
    sizes = filled.groupBy("family", owner.alias("owner")).agg(F.ceil(F.sum("weight")).cast("int").alias("parts"), F.count("*").alias("roots"))
    lists = sizes.groupBy("family").agg(F.collect_list(F.struct("owner", "parts")).alias("tiles"), F.sum("roots").alias("roots")).where("roots > 1")
    own = F.expr("coalesce(get(filter(tiles, t -> t.owner = hex(root)), 0), get(filter(tiles, t -> t.owner = ''), 0))")
    placed = members.select("family", "root", "set_id").join(lists, "family").withColumn("own", own)
    others = F.expr("flatten(transform(filter(tiles, t -> t.owner = '' or t.owner != own.owner), t -> transform(sequence(0, t.parts - 1), p -> concat(t.owner, ':', p))))")
    met = placed.select("family", "root", "set_id", F.expr("concat(own.owner, ':', pmod(xxhash64(set_id), own.parts))").alias("tile"), F.explode(others).alias("other"))
    return met.select("family", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "set_id", "root")


def _across_blocks(nodes: DataFrame, large: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Likely pairs of different groups in the buckets of more than one block.

    ``large`` has the band and set_id of those buckets' nodes.
    """
    members = large.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(F.col("band").alias("family"), "set_id", F.coalesce("root", "set_id").alias("root"), F.lit(1 / TILE_SIGNATURES).alias("weight"))
    signatures = nodes.select("set_id", F.col("signature").alias("payload"))
    return _tiles(members).join(signatures, "set_id").groupBy("family", "low", "high").applyInArrow(_likely(least), "a binary, b binary")


def _missed(docs: DataFrame, nodes: DataFrame, sets: DataFrame, pairs: DataFrame, likely: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between groups that the confirmed pairs leave apart, as pairs of the groups' roots.

    ``pairs`` have been tried on the full sets, ``likely`` ones have not.
    """
    a, b = (roots.select(F.col("node").alias(k), F.col("root").alias(f"root_{k}")) for k in "ab")
    both = pairs.withColumn("tried", F.lit(1)).union(likely.withColumn("tried", F.lit(0)))
    ends = both.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"), "tried").where("a != b")
    apart = keep(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "tried").groupBy("a", "b").agg(F.sum("tried").alias("tried")))
    families = keep(components(apart.select("a", "b")).select(F.col("node").alias("root"), F.col("root").alias("family")))
    grouped = nodes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    members = keep(grouped.join(families, "root"))
    # a family whose pairs have all been tried is done
    tried = apart.join(families.withColumnRenamed("root", "a"), "a").groupBy("family").agg(F.sum("tried").alias("tried"))
    sizes = members.groupBy("family", "root").count().groupBy("family").agg(F.expr("(sum(count) * sum(count) - sum(count * count)) / 2").alias("all"))
    open_ = sizes.join(tried, "family").where("tried < all").select("family")
    weight = F.greatest(F.lit(1 / TILE_SETS), F.col("n_shingles") * 8 / TILE_BYTES)
    compared = keep(members.join(open_, "family").withColumn("weight", weight))
    unread = keep(compared.select("set_id").join(sets, "set_id", "left_anti"))
    if not unread.isEmpty():
        sets = sets.union(_read_sets(docs, nodes, unread))
    tiles = _tiles(compared)
    found = tiles.join(sets.withColumnRenamed("members", "payload"), "set_id").groupBy("family", "low", "high").applyInArrow(_links(percent), "a binary, b binary")
    linked = found.join(a, "a", "left").join(b, "b", "left")
    return keep(linked.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).distinct())


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose five-word windows overlap by at least ``percent`` % (Jaccard).

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest doc_id of its group) and ``kept`` (it is
    that document), and ``row_key``, by which ``paygrid.llm.rows`` finds the
    row again.  Texts of one to four words have their whole word sequence
    as only member.  Texts that are null, empty or only white space have an
    empty set and stay alone.  Rows that repeat a doc_id are separate
    documents; a null doc_id never names a group that has another id.

    The groups are written once.  The sets and signatures written on the way,
    about as large as the texts, are deleted before this returns.
    """
    with temporary_tables(docs.sparkSession):
        return keep(_grouped(docs, percent), result=True)


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    sketch = keep(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), row_key().alias("row_key")).mapInArrow(
        _sketch, "doc_id long, text_hash long, row_key long, n_shingles long, set_id binary, bands array<long>, signature binary"))
    nodes = keep(sketch.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.min("bands").alias("bands"), F.min("signature").alias("signature")))
    members = nodes.select(F.explode("bands").alias("band"), "set_id")
    shared = keep(members.groupBy("band").count().where("count > 1"))
    order = F.expr("concat(substring(signature, 1 + pmod(band, 128)), signature)")
    # most bands are of one node only; they are left out where they lie, and what follows reads the others
    members = keep(_likely_rows(members, shared, "band").join(shared, "band"))
    buckets = members.join(nodes.select("set_id", "signature"), "set_id")
    # only a bucket of more than one block may be cut between partitions
    cut = F.when(F.col("count") > BLOCK, F.col("place"))
    spread = buckets.withColumn("place", order).repartitionByRange(F.col("band"), cut).sortWithinPartitions("band", "place")
    least_likely = percent / 100 - MARGIN
    pairs = keep(spread.select("band", "set_id", "signature").mapInArrow(_bucket_pairs(least_likely), "a binary, b binary").distinct())
    sets = _read_sets(docs, nodes, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct())
    roots = keep(components(_confirmed(sets, pairs, percent)))
    large = members.where(F.col("count") > BLOCK).select("band", "set_id")
    likely = _across_blocks(nodes, large, roots, least_likely)
    joined = components(_missed(docs, nodes, sets, pairs, likely, roots, percent)).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    grouped = nodes.select("set_id", "first_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    grouped = grouped.join(joined, "root", "left").withColumn("root", F.coalesce("joined", "root"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "root").select("set_id", "component_id")
    out = sketch.select("doc_id", "n_shingles", "set_id", "row_key").join(named, "set_id", "left")
    group = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"), "row_key")


def _likely_rows(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """The rows whose ``key`` columns may be those of a ``wanted`` row, found where they lie; most others never move.

    The wanted rows' hashes mark bits of a map of fixed size (15 MB, whatever the
    input), so the more rows are wanted, the more others pass with them.
    """
    bit = F.pmod(F.xxhash64(*key), F.lit(_MAP_BITS)).alias("bit")
    marks = wanted.select(bit).groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("marks"))
    placed = rows.withColumn("bit", bit).withColumn("bucket", F.expr("bitmap_bucket_number(bit)")).withColumn("at", F.expr("cast(bitmap_bit_position(bit) as int)"))
    # a row reads one 64-bit word in place; to read a byte of the binary value, it would copy all 4 KB of it
    words = marks.select("bucket", F.expr("transform(sequence(0, 511), i -> cast(conv(hex(substring(marks, 8 * i + 1, 8)), 16, -10) as bigint))").alias("words"))
    marked = F.expr("getbit(words[at div 64], 56 - at % 64 div 8 * 8 + at % 8) = 1")
    return placed.join(F.broadcast(words), "bucket").where(marked).select(*rows.columns)


def _read_sets(docs: DataFrame, nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """The full sets with these identifiers, each read from one document that has it."""
    wanted = keep(nodes.join(ids, "set_id").select("set_id", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    texts = _likely_rows(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), wanted.select(F.col("id").alias("doc_id"), F.col("hash").alias("text_hash")), "doc_id", "text_hash")
    found = texts.join(wanted.hint("shuffle_hash"), texts["doc_id"].eqNullSafe(wanted["id"]) & (texts["text_hash"] == wanted["hash"]))
    # a repeated row would give its set twice
    return keep(found.select("set_id", "text").mapInArrow(_full_sets, "set_id binary, members binary").groupBy("set_id").agg(F.min("members").alias("members")))


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("members").alias("x")), "a")
    both = left.join(sets.select(F.col("set_id").alias("b"), F.col("members").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a binary, b binary")


def without_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    return repeated(docs, near_copies(docs, percent).where("kept").select("row_key", F.lit(1).alias("times")))


def near_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key")
