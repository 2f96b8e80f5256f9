"""Data-quality operators: key checks, shape and null profiles, audits.

Every report is a DataFrame so it can be stored and checked; only one-row
totals are brought to the driver, to decide whether a job may continue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from litlake.functions.columns import count_where, is_missing


class DuplicateKeyError(ValueError):
    """A composite key repeats; the table must not be published."""

    def __init__(self, table: str, keys: Sequence[str], surplus: int):
        self.table, self.keys, self.surplus = table, list(keys), surplus
        super().__init__(f"{table}: {surplus} surplus rows repeat key ({', '.join(keys)})")


class PeriodColumnError(ValueError):
    """A row's year has no matching goal column, or the year is null."""


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key tuple (nulls equal, strings exact) with its row count."""
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count("*").alias("copies"))


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_keys, surplus (rows - distinct keys) and keys_repeated.

    A single grouped pass: partial aggregation combines repeats before the
    shuffle, so a hot key costs one row per map task.
    """
    per_key = key_counts(df, keys)
    zero = F.lit(0).cast("bigint")
    return per_key.agg(
        F.coalesce(F.sum("copies"), zero).cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.col("copies") - 1), zero).cast("bigint").alias("surplus"),
        count_where(F.col("copies") > 1).alias("keys_repeated"),
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows and missing values, one pass per table."""
    parts = []
    for name, df in tables.items():
        exprs = [F.count("*").alias("__rows")] + [
            count_where(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)
        ]
        wide = df.agg(*exprs)
        stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', m{i}" for i, c in enumerate(df.columns))
        long = wide.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack}) AS (column_name, missing)",
            "__rows AS rows",
        )
        parts.append(long.select("table_name", "column_name", "rows", F.col("missing").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SHAPE_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("column_count", IntegerType(), False),
        StructField("column_names", ArrayType(StringType(), False), False),
    ]
)


def table_shape(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names (in order) of each table.

    Column facts come from the schemas; the counts are one aggregate per table,
    unioned into a single job.
    """
    parts = []
    for name, df in tables.items():
        cols = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
        parts.append(
            df.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                cols.alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_column_status(
    df: DataFrame, year_col: str, available_years: Sequence[int], first_year: int, by: Sequence[str] = ()
) -> DataFrame:
    """Rows per distinct year, and ``by`` columns, with a status: before_goals, ok, no_goal_column or null_year."""
    years = sorted(set(int(y) for y in available_years))
    has_col = F.col(year_col).isin(years) if years else F.lit(False)
    status = (
        F.when(F.col(year_col).isNull(), "null_year")
        .when(F.col(year_col) < first_year, "before_goals")
        .when(has_col, "ok")
        .otherwise("no_goal_column")
    )
    return (
        df.groupBy(year_col, *by)
        .agg(F.count("*").cast("bigint").alias("rows"))
        .select(F.col(year_col), *by, "rows", status.alias("status"))
    )
