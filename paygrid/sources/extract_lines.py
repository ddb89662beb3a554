"""Typed rows from delivered extract files, stored one physical line per row.

Extracts arrive as comma-separated files; a file may be delivered again later
with the same name, and then only its latest delivery counts.  Each line is
cleaned (one trailing carriage return dropped, a byte-order mark dropped on
line 1), headers and blank lines are skipped, and the rest is split on
commas outside double quotes.  A quoted field loses its quotes and a doubled
quote inside stands for one quote.  Fields that read '' or 'n/a' after
unquoting are NULL ('N/A' and 'NA' are text).  A number field must be ASCII
digits with an optional leading '-' once ASCII spaces around it are trimmed.
Lines with the wrong number of fields or a bad number are quarantined with
the reason instead of loaded.

Everything is column expressions on the line table, so parsing runs in the
scan's tasks; the only shuffle is the per-file latest-delivery aggregate
joined back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.operators.joins import join_spread

FILE = "file_name"
DELIVERED = "delivered_at"
LINE_NO = "line_no"
LINE = "line"
KEY = (FILE, DELIVERED, LINE_NO)

NULL_TOKENS = ("", "n/a")

# A field: runs of characters other than comma and quote, or quoted stretches
# (a quote up to the next quote, or to the end of the line when unclosed).
# Every field is matched together with the comma before it (a comma is put in
# front of the line), so no match is empty.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
# \z, since $ would also match before a final line break
_NUMBER = r"^-?[0-9]+\z"


@dataclass(frozen=True)
class ExtractFormat:
    """Name prefix, header and column types of one kind of extract file."""

    kind: str
    prefix: str
    header: str
    columns: tuple[tuple[str, str], ...]   # (output name, 'text' | 'number')

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


SUBSCRIPTION_FILES = ExtractFormat(
    kind="subs",
    prefix="subs_extract_",
    header="splus_id,ProductCategoryEnd,impressions,total_revenue",
    columns=(("splus_id", "text"), ("product_category_end", "text"),
             ("impressions", "number"), ("total_revenue", "number")),
)

ACTIVITY_FILES = ExtractFormat(
    kind="activity",
    prefix="activity_extract_",
    header="rc_cookie,activity,total_revenue",
    columns=(("rc_cookie", "text"), ("activity", "text"), ("total_revenue", "number")),
)

FORMATS = (SUBSCRIPTION_FILES, ACTIVITY_FILES)


def of_format(lines: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Lines of the files of one kind (the name prefix decides; the filter reaches the scan)."""
    return lines.where(F.col(FILE).startswith(fmt.prefix) & F.col(FILE).endswith(".csv"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery.

    One aggregate gives the latest delivery time per file name (map-side
    combined, a row per file); the lines are joined to it.  The join
    spreads the lines of a large file, so they never shuffle into one task.
    """
    latest = lines.groupBy(FILE).agg(F.max(DELIVERED).alias("_latest"))
    return join_spread(lines, latest, on=FILE).where(F.col(DELIVERED) == F.col("_latest")).drop("_latest")


def cleaned_text(line: Column, line_no: Column) -> Column:
    """The line without one trailing CR and, on line 1, without a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(text: Column) -> Column:
    """Fields of a line: split on commas outside quotes, quotes removed, NULL tokens as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    unq = F.transform(raw, _unquote)
    return F.transform(unq, lambda f: F.when(f.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(f))


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +\z", "")


def as_number(field: Column) -> tuple[Column, Column]:
    """A text field as bigint, and whether it is missing or a whole number in ASCII digits that fits."""
    trimmed = _trim_spaces(field)
    number = trimmed.try_cast("bigint")
    return number, field.isNull() | (trimmed.rlike(_NUMBER) & number.isNotNull())


def parse(lines: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Every line of ``fmt`` files with its status and, for data lines, typed fields."""
    return parse_text(of_format(lines, fmt), fmt, KEY, cleaned_text(F.col(LINE), F.col(LINE_NO)))


def parse_text(lines: DataFrame, fmt: ExtractFormat, key: tuple[str, ...], text: Column) -> DataFrame:
    """Every line with its status and, for data lines, typed fields; ``text`` is the line without line-end marks.

    Columns: ``key``, ``line``, ``status`` ('header', 'blank', 'loaded'
    or 'rejected'), ``reason`` ('field_count' or 'bad_number' for rejected
    lines) and one column per field of the format.
    """
    base = lines.select(*key, LINE, text.alias("_text"))
    base = base.withColumn("_fields", F.when((F.col("_text") != "") & (F.col("_text") != fmt.header),
                                             split_fields(F.col("_text"))))
    n = len(fmt.columns)
    typed = []
    bad = F.lit(False)
    for i, (name, kind) in enumerate(fmt.columns):
        f = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        if kind == "number":
            as_long, ok = as_number(f)
            bad = bad | ~ok
            typed.append(F.when(f.isNull(), F.lit(None).cast("bigint")).otherwise(as_long).alias(name))
        else:
            typed.append(f.alias(name))
    count_ok = F.size(F.col("_fields")) == n
    status = (F.when(F.col("_text") == "", "blank")
              .when(F.col("_text") == fmt.header, "header")
              .when(~count_ok | bad, "rejected")
              .otherwise("loaded"))
    reason = F.when(F.col("_fields").isNull(), F.lit(None).cast("string")) \
        .when(~count_ok, "field_count").when(bad, "bad_number")
    fields_ok = count_ok & ~bad
    return base.select(
        *key, LINE, status.alias("status"), reason.alias("reason"),
        *[F.when(fields_ok, c) for c in typed],
    ).toDF(*key, LINE, "status", "reason", *fmt.names)


def load(lines: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Typed rows of the valid data lines of the latest delivery of every ``fmt`` file."""
    parsed = parse(latest_deliveries(of_format(lines, fmt)), fmt)
    return parsed.where(F.col("status") == "loaded").select(*KEY, *fmt.names)


def quarantine(lines: DataFrame, formats: tuple[ExtractFormat, ...] = FORMATS) -> DataFrame:
    """Rejected lines of the latest deliveries, with the line as stored and the reason."""
    out = None
    for fmt in formats:
        part = parse(latest_deliveries(of_format(lines, fmt)), fmt) \
            .where(F.col("status") == "rejected").select(*KEY, LINE, "reason")
        out = part if out is None else out.unionByName(part)
    return out


def delivery_summary(lines: DataFrame, formats: tuple[ExtractFormat, ...] = FORMATS) -> DataFrame:
    """Per file delivery: header, blank, loaded and rejected line counts and whether a later delivery replaced it."""
    out = None
    for fmt in formats:
        parsed = parse(lines, fmt)
        part = parsed.groupBy(FILE, DELIVERED).agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count(F.when(F.col("status") == "header", 1)).alias("header_lines"),
            F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
            F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded_lines"),
            F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected_lines"),
        ).withColumn("kind", F.lit(fmt.kind))
        out = part if out is None else out.unionByName(part)
    latest = out.groupBy(FILE).agg(F.max(DELIVERED).alias("_latest"))
    return out.join(latest, on=FILE).select(
        FILE, DELIVERED, "kind", "total_lines", "header_lines", "blank_lines", "loaded_lines",
        "rejected_lines", (F.col(DELIVERED) < F.col("_latest")).alias("superseded"),
    )
