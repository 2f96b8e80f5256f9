"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.session import fresh_workspace


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def column(name: str) -> F.Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name.replace('`', '``')}`")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    The copy cuts the lineage: a lost executor costs no earlier work, and later
    plans know the table's true size when they choose a join.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def where_once(df: DataFrame, flag: str) -> DataFrame:
    """Rows with a true ``flag``, a costly column that is computed once per row.

    A plain filter would be moved below the flag's own computation and repeat
    all of it. Spark does not move a filter past a column of row numbers.
    """
    number = free_name(df, "number")
    numbered = df.withColumn(number, F.monotonically_increasing_id())
    return numbered.where(F.col(flag) & (F.col(number) >= 0)).drop(number)
