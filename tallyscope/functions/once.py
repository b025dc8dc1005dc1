"""Computing an expensive expression once per row.

When a filter sits above a projection, Catalyst pushes the filter below it and substitutes the
projected expressions into the condition, so an expensive expression (a JSON parse, a split
feeding many rule tests) is then evaluated once in the filter and again in the projection -
or dozens of times when the condition refers to it repeatedly. Producing the value through a
one-element ``explode`` (a Generate node) gives later filters a plain column to refer to.
The value itself is computed in an ordinary projection first, where code generation shares
common subexpressions (for example one ``split`` feeding several fields of a struct).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df.withColumn(name, expr)``, with ``expr`` evaluated exactly once per row."""
    staged = df.withColumn("_once", expr)
    return staged.select(*[c for c in df.columns if c != name], F.explode(F.array("_once")).alias(name))
