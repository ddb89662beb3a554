"""Break-even prices of an ad-free add-on over the adoption grid.

If the share p of subscribers with the highest adjusted revenue adopt an
ad-free add-on, the publisher loses their ad revenue; the break-even price
is what those adopters must pay to replace it.  Three deterministic models:

* everyone pays: mean revenue of all rows at or above q(1 - p);
* Digital pays for corresponding Print: Print revenue is first moved onto
  Digital rows (in proportion to their revenue); mean of the moved Digital
  values at or above their own q(1 - p);
* Digital pays for all Print: the Digital rows at or above the all-rows
  q(1 - p) pay their own mean plus all Print revenue spread over
  n_digital * p adopters (1 adopter at p = 0).

All work runs on value histograms of one scan per extract: counts and sums
for every grid point and threshold come from one aggregate per histogram.  They
are 101 numbers each and enter the price expressions as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.plans.storage import keep
from paygrid.functions import round_decimals, to_whole
from paygrid.functions.literals import literal_array
from paygrid.operators import redistribute as rd
from paygrid.operators.quantiles import (
    GRID_POINTS,
    GRID_STEP,
    adoption_grid,
    exact_quantiles,
    grid_probabilities,
    grid_totals,
    histogram,
)
from paygrid.operators.ranking import Cumulative, cumulative_histogram, running_totals
from paygrid.operators.reshape import scenario_long
from paygrid.operators.sampling import DEFAULT_SEED, sample_sums
from paygrid.sources.tables import ROW_KEY, ExtractSpec

V = rd.ADJUSTED

# Probability columns of the adoption grid that the models take thresholds at.
GRID_PROBS = ("p_top", "p_half")


def of_level(numbers: list[int]) -> Column:
    """The grid point's own of 101 whole numbers."""
    return F.element_at(literal_array(numbers, T.LongType()), F.col("k") + 1)


class PricingBase:
    """Everything the pricing models need from one extract, built once and shared.

    ``adjusted``: complete rows with adjusted revenue (plus ``_row_key`` if
    the input has it).  ``hist``: one row per adjusted value with ``n``,
    ``n_digital`` and ``n_print``; it is written once, since every model reads
    it several times and it is far smaller than the rows.  ``key_values``:
    one row with n_digital, print_total, digital_total.  ``moved_hist``:
    histogram of Digital values after Print revenue is moved onto them.
    Grid thresholds are computed once per kind and kept as plain numbers.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, spec: ExtractSpec):
        self.spark = spark
        self.spec = spec
        carry = (ROW_KEY,) if ROW_KEY in df.columns else ()
        totals = rd.revenue_totals(df, spec).first()
        self.tracked, self.untracked = int(totals["_tracked"]), int(totals["_untracked"])
        self.adjusted = rd.adjusted_rows_given(df, spec, self.tracked, self.untracked, carry=carry)
        seg = F.col(spec.segment_col)
        self.hist = keep(histogram(self.adjusted, V, {"n_digital": seg == rd.DIGITAL, "n_print": seg == rd.PRINT}))
        self.key_values = self.hist.agg(
            F.coalesce(F.sum("n_digital"), F.lit(0)).cast("bigint").alias("n_digital"),
            F.coalesce(F.sum(F.col(V) * F.col("n_print")), F.lit(0)).cast("bigint").alias("print_total"),
            F.coalesce(F.sum(F.col(V) * F.col("n_digital")), F.lit(0)).cast("bigint").alias("digital_total"),
        )
        self._kv = None
        self._moved = None
        self._cums: dict[str, Cumulative] = {}
        self._ths: dict[tuple[str, str], list] = {}
        self._below: dict[tuple[str, str], list] = {}
        self._totals: dict[str, dict[tuple[str, str], list[int]]] = {}

    def kv(self) -> dict:
        """Row count, Digital row count and Print / Digital totals as numbers."""
        if self._kv is None:
            r = self.hist.agg(
                F.count(F.lit(1)).alias("values"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                F.coalesce(F.sum("n_digital"), F.lit(0)).alias("n_digital"),
                F.coalesce(F.sum(F.col(V) * F.col("n_print")), F.lit(0)).alias("print_total"),
                F.coalesce(F.sum(F.col(V) * F.col("n_digital")), F.lit(0)).alias("digital_total"),
            ).first()
            self._kv = r.asDict()
        return self._kv

    @property
    def moved_hist(self) -> DataFrame:
        """Histogram of the Digital values with Print revenue moved onto them (written once)."""
        if self._moved is None:
            kv = self.kv()
            self._moved = keep(
                self.hist.where(F.col("n_digital") > 0)
                .select(rd.moved_value(F.col(V), F.lit(kv["digital_total"]), F.lit(kv["print_total"])).alias(V),
                        F.col("n_digital").alias("n"))
                .where(F.col(V).isNotNull())
                .groupBy(V).agg(F.sum("n").alias("n"))
            )
        return self._moved

    def values(self, kind: str) -> DataFrame:
        return self.hist.select(V, "n") if kind == "all" else self.moved_hist

    def cumulative(self, kind: str = "all") -> Cumulative:
        if kind not in self._cums:
            # The moved histogram has at most one value per Digital value of the full one, so the
            # full histogram's size bounds both; it only sizes the key ranges, no count job needed.
            distinct = self.kv()["values"]
            self._cums[kind] = cumulative_histogram(self.values(kind), V, "n", n_rows=distinct)
        return self._cums[kind]

    def count(self, kind: str) -> int:
        """Number of values of ``all`` rows or of the ``moved`` Digital rows."""
        kv = self.kv()
        if kind == "all":
            return int(kv["n"])
        return int(kv["n_digital"]) if kv["digital_total"] != 0 else 0

    def _grid_quantiles(self, kind: str) -> None:
        probs = grid_probabilities()
        cols = list(GRID_PROBS)
        flat = [p for c in cols for p in probs[c]]
        got = exact_quantiles(self.cumulative(kind), self.count(kind), flat)
        for i, c in enumerate(cols):
            part = got[i * GRID_POINTS:(i + 1) * GRID_POINTS]
            self._ths[(kind, c)] = [q for q, _ in part]
            self._below[(kind, c)] = [b for _, b in part]

    def thresholds(self, kind: str, prob_col: str) -> list:
        """Grid thresholds q(prob) over ``all`` values or the ``moved`` Digital values.

        Both grid probabilities (1 - p and 1 - p/2) of a kind are looked up in
        one pass and kept.
        """
        if (kind, prob_col) not in self._ths:
            self._grid_quantiles(kind)
        return self._ths[(kind, prob_col)]

    def below(self, kind: str, prob_col: str) -> list[int]:
        """Per grid point, the number of values strictly below the threshold."""
        if (kind, prob_col) not in self._below:
            self._grid_quantiles(kind)
        return self._below[(kind, prob_col)]

    def total(self, kind: str, prob_col: str, name: str) -> Column:
        """Per grid point ``k``, a total over the values at or above the threshold.

        ``name`` is ``n`` (rows) or ``sum`` (revenue), or for ``all`` values also
        ``n_digital`` or ``sum_digital``.
        """
        if kind not in self._totals:
            sums = {"n": F.col("n"), "sum": F.col(V) * F.col("n")}
            if kind == "all":
                sums |= {"n_digital": F.col("n_digital"), "sum_digital": F.col(V) * F.col("n_digital")}
            hist = self.hist if kind == "all" else self.moved_hist
            self._totals[kind] = grid_totals(hist, V, {c: self.thresholds(kind, c) for c in GRID_PROBS}, sums)
        return of_level(self._totals[kind][prob_col, name])

    def grid(self) -> DataFrame:
        return adoption_grid(self.spark)


def pricing_base(spark: SparkSession, df: DataFrame, spec: ExtractSpec) -> PricingBase:
    """Redistribute, then build histogram and key values of an extract.

    A ``_row_key`` column of ``df`` (a unique row identity) is carried along
    for the random model.
    """
    return PricingBase(spark, df, spec)


def _mean_price(total: Column, count: Column) -> Column:
    return F.when(count > 0, to_whole(total.cast("double") / count.cast("double")))


def _everyone_price(base: PricingBase) -> Column:
    return _mean_price(base.total("all", "p_top", "sum"), base.total("all", "p_top", "n"))


def _matching_print_price(base: PricingBase) -> Column:
    return _mean_price(base.total("moved", "p_top", "sum"), base.total("moved", "p_top", "n"))


def _all_print_price(base: PricingBase) -> Column:
    kv, p, count = base.kv(), F.col("percentile"), base.total("all", "p_top", "n_digital")
    adopters = F.when(p != 0.0, F.lit(float(kv["n_digital"])) * p).otherwise(F.lit(1.0))
    mean = base.total("all", "p_top", "sum_digital").cast("double") / count.cast("double")
    return F.when(count > 0, to_whole(mean + F.lit(float(kv["print_total"])) / adopters))


def subscribers_per_percentile(base: PricingBase) -> DataFrame:
    """Rows at or above q(1 - p) for every grid point."""
    return base.grid().select("percentile", base.total("all", "p_top", "n").alias("subscribers"))


def breakeven_everyone(base: PricingBase) -> DataFrame:
    """Mean adjusted revenue of the top share p of all rows, per grid point."""
    return base.grid().select("percentile", _everyone_price(base).alias("price"))


def price_outcomes(base: PricingBase) -> DataFrame:
    """Gain or loss of every price of the everyone-pays model at every adoption level that may follow.

    One row per pair of grid levels above 0: the price is planned for one
    level, adopters and their lost revenue are those of the other.
    """
    grid = base.grid().where("k > 0")
    actual = grid.select(F.col("percentile").alias("actual_percentile"), base.total("all", "p_top", "n").alias("adopters"),
                         base.total("all", "p_top", "sum").alias("lost_revenue"))
    planned = breakeven_everyone(base).where("percentile > 0").withColumnRenamed("percentile", "planned_percentile")
    # 100 levels on either side
    return planned.crossJoin(F.broadcast(actual)).select(
        "planned_percentile", "actual_percentile", "price", "adopters", "lost_revenue",
        (F.col("price") * F.col("adopters") - F.col("lost_revenue")).alias("net_revenue"))


def print_digital_similarity(base: PricingBase) -> DataFrame:
    """How far the revenue distributions of Print and Digital rows lie apart.

    One row per adjusted revenue of either category, with the share of each
    category's rows at or below it and the gap between the shares.
    """
    hist = base.hist.where("n_print + n_digital > 0").select(V, "n_print", "n_digital")
    totals = hist.agg(F.sum("n_print").alias("_print"), F.sum("n_digital").alias("_digital"))
    upto = running_totals(hist, [F.col(V)], ["n_print", "n_digital"]).crossJoin(F.broadcast(totals))

    def share(of: str):
        return F.when(F.col(f"_{of}") > 0, (F.col(f"n_{of}_before") + F.col(f"n_{of}")) / F.col(f"_{of}"))

    return upto.select(F.col(V).alias("revenue"), F.col("n_print").alias("print_rows"), F.col("n_digital").alias("digital_rows"),
                       share("print").alias("print_share"), share("digital").alias("digital_share")) \
        .withColumn("gap", F.abs(F.col("print_share") - F.col("digital_share")))


def breakeven_matching_print(base: PricingBase) -> DataFrame:
    """Mean of the top share p of Digital values after Print revenue is moved onto them."""
    return base.grid().select("percentile", _matching_print_price(base).alias("price"))


def breakeven_all_print(base: PricingBase) -> DataFrame:
    """Digital rows above the all-rows threshold pay their mean plus all Print revenue per adopter."""
    return base.grid().select("percentile", _all_print_price(base).alias("price"))


def revenue_quantiles(base: PricingBase) -> DataFrame:
    """101-point type-7 quantile table labelled 0% .. 100%."""
    probs = grid_probabilities()["percentile"]
    values = [q for q, _ in exact_quantiles(base.cumulative(), base.count("all"), probs)]
    lits = literal_array(values, T.DoubleType())
    return base.grid().select(F.concat(F.col("k").cast("string"), F.lit("%")).alias("label"),
                              F.col("percentile").alias("prob"),
                              F.element_at(lits, F.col("k") + 1).alias("value"))


def revenue_quantiles_approx(base: PricingBase, accuracy: int = 10_000) -> DataFrame:
    """Approximate 101-point quantile table from a mergeable sketch (one pass, no sort).

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so its cost does not grow with the number of distinct values; its
    rank error is at most n / accuracy.
    """
    probs = [k * 0.01 for k in range(101)]
    approx = base.adjusted.agg(F.percentile_approx(F.col(V), probs, accuracy).alias("_q"))
    grid = base.grid().select("k", F.col("percentile").alias("prob"))
    return grid.crossJoin(F.broadcast(approx)).select(
        F.concat(F.col("k").cast("string"), F.lit("%")).alias("label"),
        "prob",
        F.element_at(F.col("_q"), F.col("k") + 1).cast("double").alias("value"),
    )


SHARE_PERCENTILES = (0.99, 0.95, 0.5)


def share_of_revenue(base: PricingBase, percentiles: tuple[float, ...] = SHARE_PERCENTILES) -> DataFrame:
    """Share of all adjusted revenue held by rows at or above q(percentile), to 2 decimals.

    The thresholds are the quantile at the percentile itself (not 1 - it);
    one aggregate over the histogram gives all shares.
    """
    ths = [q for q, _ in exact_quantiles(base.cumulative(), base.count("all"), list(percentiles))]
    v, n = F.col(V), F.col("n")
    aggs = [F.sum(v * n).alias("_all")]
    for i, t in enumerate(ths):
        aggs.append(F.coalesce(F.sum(F.when(v.cast("double") >= F.lit(t), v * n)), F.lit(0)).alias(f"_top{i}"))
    totals = base.hist.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("percentile"), F.col(f"_top{i}").alias("_top"))
        for i, p in enumerate(percentiles)
    ]))
    per = totals.select("_all", rows.alias("_r")).select("_all", "_r.percentile", "_r._top")
    share = F.when(F.col("_all") != 0, round_decimals(F.col("_top").cast("double") / F.col("_all").cast("double"), 2))
    return per.select("percentile", share.alias("share"))


def quantile_value(base: PricingBase, prob: float) -> float | None:
    """One type-7 quantile of all adjusted values, as a number."""
    return exact_quantiles(base.cumulative(), base.count("all"), [prob])[0][0]


def fraction_rows(base: PricingBase, prob: float, side: str) -> DataFrame:
    """Rows with adjusted revenue >= q(prob) (``top``) or < q(prob) (``rest``); the filter reaches the rows."""
    th = quantile_value(base, prob)
    spec = base.spec
    t = F.lit(th).cast("double")
    cond = F.col(V) >= t if side == "top" else F.col(V) < t
    return base.adjusted.where(cond).select(spec.id_col, spec.segment_col, V)


def _random_model(base: PricingBase, rows: DataFrame, kind: str, seeds: tuple[int, ...]) -> DataFrame:
    """Top half of adopters from the top, the other half sampled from the rest, per seed and grid point.

    Returns seed, k, percentile, top_mean, rest_rows, sample_size, sample_sum and price.
    """
    probs, rest = grid_probabilities(), base.below(kind, "p_half")
    sizes = [round(float(r) * ((p / 2.0) / ph)) for r, p, ph in zip(rest, probs["percentile"], probs["p_half"])]
    sums = sample_sums(rows, V, ROW_KEY, base.thresholds(kind, "p_half"), sizes, n_rows=base.count(kind), seeds=seeds)
    sampled = F.col("sample_size") > 0
    sample_mean = F.when(sampled, to_whole(F.col("sample_sum").cast("double") / F.col("sample_size").cast("double"))).otherwise(F.lit(0).cast("bigint"))
    parts = sums.select("seed", "k", (F.col("k").cast("double") * F.lit(GRID_STEP)).alias("percentile"),
                        _mean_price(base.total(kind, "p_half", "sum"), base.total(kind, "p_half", "n")).alias("top_mean"),
                        of_level(rest).alias("rest_rows"), of_level(sizes).alias("sample_size"), "sample_sum")
    return parts.withColumn("price", to_whole((F.col("top_mean") + sample_mean).cast("double") / F.lit(2.0)))


def _keyed_rows(base: PricingBase) -> DataFrame:
    if ROW_KEY not in base.adjusted.columns:
        raise ValueError("the random model needs a _row_key column (see paygrid.sources.tables.with_row_key)")
    return base.adjusted


def random_everyone(base: PricingBase, *seeds: int) -> DataFrame:
    """Randomised model over all rows, with all parts per seed and grid point."""
    return _random_model(base, _keyed_rows(base).select(V, ROW_KEY), "all", seeds)


def random_matching_print(base: PricingBase, *seeds: int) -> DataFrame:
    """Randomised model over Digital rows after Print revenue is moved onto them, per seed and grid point."""
    kv = base.kv()
    moved = _keyed_rows(base).where(F.col(base.spec.segment_col) == rd.DIGITAL).select(
        rd.moved_value(F.col(V), F.lit(kv["digital_total"]), F.lit(kv["print_total"])).alias(V), ROW_KEY
    ).where(F.col(V).isNotNull())
    return _random_model(base, moved, "moved", seeds)


def breakeven_random_everyone(base: PricingBase, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomised break-even price over all rows."""
    return random_everyone(base, seed).select("percentile", "top_mean", "rest_rows", "sample_size", "price")


def breakeven_random_matching_print(base: PricingBase, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomised break-even price over Digital rows after Print revenue is moved onto them."""
    return random_matching_print(base, seed).select("percentile", "top_mean", "rest_rows", "sample_size", "price")


def sample_exact_rest(base: PricingBase, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per grid point: rest rows, sample size and the sampled revenue of the random model."""
    return random_everyone(base, seed).select("percentile", "rest_rows", "sample_size",
                                              F.col("sample_sum").alias("sample_revenue"))


def scenario_runs(full: PricingBase, excl: PricingBase, seeds: tuple[int, ...]) -> DataFrame:
    """The wide scenario table once per seed, with the column ``seed``.

    Models 1 and 3 run on the full extract, model 2 on the extract without
    organisation accounts.  The first two don't depend on the seed; the samples of
    all seeds are drawn in the same passes over the rows.
    """
    drawn = [model(full, *seeds).select("seed", "k", F.col("price").alias(name)) for model, name in
             ((random_everyone, "m3_everyone_pays"), (random_matching_print, "m3_digital_pays_corresponding_print"))]
    # a row per seed and grid point on either side
    return drawn[0].join(drawn[1], ["seed", "k"]).withColumn("percentile", F.col("k").cast("double") * F.lit(GRID_STEP)).select(
        "seed", "percentile", full.total("all", "p_top", "n").alias("subscribers"),
        _everyone_price(full).alias("m1_everyone_pays"),
        _matching_print_price(full).alias("m1_digital_pays_corresponding_print"),
        _all_print_price(full).alias("m1_digital_pays_all_print"),
        _everyone_price(excl).alias("m2_everyone_pays"),
        _matching_print_price(excl).alias("m2_digital_pays_corresponding_print"),
        _all_print_price(excl).alias("m2_digital_pays_all_print"),
        "m3_everyone_pays", "m3_digital_pays_corresponding_print")


def scenario_grid(full: PricingBase, excl: PricingBase, seed: int = DEFAULT_SEED) -> DataFrame:
    """Wide scenario table: subscribers and the eight model prices for each of the 101 adoption levels."""
    return scenario_runs(full, excl, (seed,)).drop("seed")


def price_spread(runs: DataFrame) -> DataFrame:
    """Per adoption level above zero and model: how far the prices of several runs lie apart.

    ``runs`` are scenario tables with a ``seed``.  A price that is null in every run
    has no lowest, highest, mean or deviation.
    """
    value = F.col("value")
    return scenario_long(runs, "seed").groupBy("percentile", "variable", "variable_ord").agg(
        F.countDistinct("seed").alias("seeds"), F.min(value).alias("lowest"), F.max(value).alias("highest"),
        F.avg(value).alias("mean_price"), F.stddev_samp(value).alias("stddev_price"))
