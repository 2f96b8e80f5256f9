"""What a new version of a table changes against the present one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.functions.columns import nan_to_null


def table_changes(present: DataFrame, coming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per difference between two tables of numbers that share ``keys``.

    ``change`` is 'added' or 'removed' for a row that only one table holds. For a row in
    both, each column that differs gives a 'changed' row with ``column_name``, ``before``
    and ``after``. Null keys equal each other, and so do null and NaN values. A key that
    repeats in either table fails the query. Both tables are grouped together by key,
    so each is shuffled once and null keys need no join.
    """
    values = [c for c in present.columns if c not in keys]
    sides = []
    for rows, mine, other in ((present, "before", "after"), (coming, "after", "before")):
        own = [nan_to_null(F.col(f"`{c}`").cast("double")).alias(f"{mine}_{i}") for i, c in enumerate(values)]
        none = [F.lit(None).cast("double").alias(f"{other}_{i}") for i in range(len(values))]
        counts = [F.lit(1).alias(f"{mine}_rows"), F.lit(0).alias(f"{other}_rows")]
        sides.append(rows.select(*[F.col(f"`{k}`") for k in keys], *own, *none, *counts))
    numbers = [f"{side}_{i}" for side in ("before", "after") for i in range(len(values))]
    met = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in numbers], F.sum("before_rows").alias("before_rows"), F.sum("after_rows").alias("after_rows")
    )
    named = F.concat_ws(", ", *[F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("null")) for k in keys])
    repeated = F.raise_error(F.concat(F.lit(f"rows repeat key ({', '.join(keys)}): "), named)).cast("boolean")
    met = met.where(F.when(F.greatest("before_rows", "after_rows") > 1, repeated).otherwise(True))

    def entry(change: str, column: str | None, before: F.Column, after: F.Column) -> F.Column:
        name = F.lit(column).cast("string").alias("column_name")
        return F.struct(F.lit(change).alias("change"), name, before.alias("before"), after.alias("after"))

    nothing = F.lit(None).cast("double")
    changed = [
        F.when(~F.col(f"before_{i}").eqNullSafe(F.col(f"after_{i}")), entry("changed", c, F.col(f"before_{i}"), F.col(f"after_{i}")))
        for i, c in enumerate(values)
    ]
    found = (
        F.when(F.col("before_rows") == 0, F.array(entry("added", None, nothing, nothing)))
        .when(F.col("after_rows") == 0, F.array(entry("removed", None, nothing, nothing)))
        .otherwise(F.array_compact(F.array(*changed)) if changed else F.array())
    )
    return met.select(*[F.col(f"`{k}`") for k in keys], F.inline(found))
