"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as a missing value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN for a floating column."""
    field = df.schema[name]
    col = F.col(f"`{name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 over no rows."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def safe_share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
