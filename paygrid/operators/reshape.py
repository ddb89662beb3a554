"""Wide and long forms of the break-even scenario table.

The wide table has one row per adoption level with the subscriber count and
eight model prices; the long table (one row per level above zero and model
variant) is what a line chart of prices per model draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Price columns of the wide table with the chart label of each, in legend order.
SCENARIO_COLUMNS = (
    ("m1_everyone_pays", "M1: Everyone pays"),
    ("m1_digital_pays_corresponding_print", "M1: Digital pays for corresponding print"),
    ("m1_digital_pays_all_print", "M1: Digital pays for all print"),
    ("m2_everyone_pays", "M2: Everyone pays"),
    ("m2_digital_pays_corresponding_print", "M2: Digital pays for corresponding print"),
    ("m2_digital_pays_all_print", "M2: Digital pays for all print"),
    ("m3_everyone_pays", "M3: Everyone pays"),
    ("m3_digital_pays_corresponding_print", "M3: Digital pays for corresponding print"),
)


def scenario_long(wide: DataFrame, *keep: str) -> DataFrame:
    """Drop the subscriber count and the zero adoption level, then one row per level and model variant.

    Columns named in ``keep`` come first.  A projection with explode: no shuffle.
    """
    entries = F.array(*[
        F.struct(F.lit(label).alias("variable"), F.lit(i + 1).alias("variable_ord"),
                 F.col(col).cast("bigint").alias("value"))
        for i, (col, label) in enumerate(SCENARIO_COLUMNS)
    ])
    return wide.where(F.col("percentile") > 0.0).select(*keep, "percentile", F.explode(entries).alias("_e")).select(
        *keep, "percentile", "_e.variable", F.col("_e.variable_ord").cast("int").alias("variable_ord"), "_e.value")
