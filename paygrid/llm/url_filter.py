"""URL filtering with rules, and character language models where no rule applies.

Rules for hosts and paths accept or reject a part of the URLs.  From these, two
character models learn how accepted and rejected URLs look.  They are Markov
models of variable order: the distribution after a context of three characters is
smoothed with that after its last two, and so on, so a context counts as much as
it has been seen.  An URL's score is the difference of both models'
log-likelihoods per character, and the limit between accepted and rejected is
the one that separates the URLs with a rule best.

URLs are folded to 32 symbols before they meet the models.  So there are at most
32^4 different character sequences, whatever the number of URLs, and both models
together are one table of that size, small enough to meet the URLs as a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.plans.storage import keep

# Symbols by their number: 0 edge of the URL, 1 to 26 letters, then digits, slash, dot, hyphen and all else.
SYMBOLS = 32
CONTEXT = 3
# Weight of the shorter context's distribution, in characters seen.
SMOOTHING = 2.0
# Limits that calibration tries, per unit of score.
STEPS = 100


@dataclass(frozen=True)
class Rule:
    """Accepts or rejects the URLs of a host and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) of the URLs in a column, and their path up to a query or fragment; both empty without "://"."""
    rest = F.expr(f"case when contains({url}, '://') then substring({url}, locate('://', {url}) + 3) else '' end")
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _ruled(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (rule, allow)."""
    out = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(out)
    return out


def _sequences(url: str) -> Column:
    """Every character of an URL, and its end, with the three before it, as numbers below 32^4."""
    symbols = f"""transform(split(lower({url}), ''), c -> case when c between 'a' and 'z' then ascii(c) - 96 when c between '0' and '9' then 27
        when c = '/' then 28 when c = '.' then 29 when c = '-' then 30 else 31 end)"""
    padded = f"concat(array(0, 0, 0), case when {url} = '' then array() else {symbols} end, array(0))"
    return F.expr(f"""transform(array({padded}), s -> transform(sequence(3, size(s) - 1),
        i -> ((s[i - 3] * 32 + s[i - 2]) * 32 + s[i - 1]) * 32 + s[i]))[0]""")


def _log_ratios(known: DataFrame) -> DataFrame:
    """For every sequence of four symbols: the log of how much likelier accepted URLs continue like that."""
    spark = known.sparkSession
    seen = keep(known.select("allow", F.explode(_sequences("url")).alias("code")).groupBy("code").agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")))
    level = spark.range(SYMBOLS).select(F.col("id").alias("code"), F.lit(1 / SYMBOLS).alias("p_good"), F.lit(1 / SYMBOLS).alias("p_bad"))
    for order in range(CONTEXT + 1):
        size = SYMBOLS**(order + 1)
        counts = seen.groupBy((F.col("code") % size).alias("code")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        contexts = counts.groupBy(F.expr(f"code div {SYMBOLS}").alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        shorter = level.select(F.col("code").alias("shorter"), F.col("p_good").alias("q_good"), F.col("p_bad").alias("q_bad"))
        each = spark.range(size).select(F.col("id").alias("code"), F.expr(f"id div {SYMBOLS}").alias("context"), (F.col("id") % max(size // SYMBOLS, SYMBOLS)).alias("shorter"))
        joined = each.join(counts, "code", "left").join(contexts, "context", "left").join(shorter, "shorter").na.fill(0)
        level = joined.select("code", *[((F.col(k) + SMOOTHING * F.col(f"q_{k}")) / (F.col(f"all_{k}") + SMOOTHING)).alias(f"p_{k}") for k in ("good", "bad")])
    return level.select("code", F.log(F.col("p_good") / F.col("p_bad")).cast("float").alias("ratio"))


def _limit(scored: DataFrame) -> DataFrame:
    """The score from which on URLs are accepted: with the least sum of both kinds' shares of errors."""
    steps = scored.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad"))
    # scores are bounded by the smoothing, so there are a few thousand steps at most
    below = "sum({0}) over (order by step rows between unbounded preceding and 1 preceding)"
    lost, kept_out = (F.expr(f"try_divide(coalesce({below.format(k)}, 0), sum({k}) over ())") for k in ("good", "bad"))
    # halfway to the next lower score that occurs
    middle = F.expr("(step + coalesce(lag(step) over (order by step) + 1, step)) / 2") / STEPS
    errors = steps.select("step", middle.alias("limit"), (lost + 1 - kept_out).alias("errors")).where("errors is not null")
    return errors.agg(F.min_by("limit", F.struct("errors", "step")).alias("limit"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Accept or reject every page by its URL.

    Reads ``page_id`` and ``url``; repeated rows are judged alike and kept.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the
    longest that fits, null if none does), ``score`` (per character; from 0 on,
    the URL looks more like accepted ones) and ``allow``.  A null URL is an empty
    one, and an URL without "://" has neither host nor path.  Where the rules
    accept or reject no URL of the table, there is nothing to tell the two apart:
    the score is null, and URLs without a rule are accepted.
    """
    judged = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).withColumns(dict(zip(("host", "path"), host_and_path("url"))))
    judged = judged.withColumn("known", _ruled(rules))
    known = judged.where("known is not null").select("url", "known.allow")
    ratios = F.broadcast(keep(_log_ratios(known)))  # 32^4 rows, whatever the number of URLs

    def scored(urls: DataFrame, *others: str) -> DataFrame:
        # each URL's characters come one after another, so they are summed up before the shuffle
        rows = urls.select("url", *others, F.monotonically_increasing_id().alias("row"))
        characters = rows.select("url", *others, "row", F.explode(_sequences("url")).alias("code"))
        return characters.join(ratios, "code").groupBy("row", "url", *others).agg(F.avg("ratio").alias("score"))

    limit = keep(_limit(scored(known, "allow"))).scalar()
    out = scored(judged, "page_id", "host", "path", "known").withColumn("score", F.col("score") - limit)
    return out.select("page_id", "host", "path", "known.rule", "score", F.coalesce("known.allow", F.col("score") >= 0, F.lit(True)).alias("allow"))


# The URL rules of the corpus: what its maintainers accept and reject by hand.
RULES = [Rule(True, "org", "/"), Rule(False, "example.org", "/es/"), Rule(False, "example.org", "/en/1"), Rule(True, "com", "/fr/"), Rule(False, "com", "/de/")]


def judge_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    judged = judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
    return judged.select("page_id", "host", "path", "rule", F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"), "score")
