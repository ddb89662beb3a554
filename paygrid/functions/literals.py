"""Literal values written as SQL text, so large constants cost one call into the JVM.

Plans here carry fixed-size constants computed on the driver (101 grid
thresholds, sample sizes, range bounds).  Building them with one
``F.lit`` per element costs several JVM round trips per element; written as
one SQL expression they are parsed once and Catalyst folds them into a
constant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(value: object, data_type: T.DataType) -> str:
    """``value`` as a typed SQL literal of ``data_type``."""
    name = data_type.simpleString()
    if value is None:
        return f"CAST(NULL AS {name})"
    if isinstance(data_type, T.StringType):
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    if isinstance(data_type, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return f"CAST('{float(value)!r}' AS {name})"
    return f"CAST('{value}' AS {name})"


def column_ref(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: list, data_type: T.DataType) -> Column:
    """An array literal of ``values`` (all of ``data_type``)."""
    items = ", ".join(sql_literal(v, data_type) for v in values)
    return F.expr(f"array({items})")
