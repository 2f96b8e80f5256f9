"""Row-wise transforms expressed as native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.functions.columns import nan_to_null


def recode_category(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map labels to codes by exact match; any other value, or null, gives null."""
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for label, code in mapping.items():
        pairs += [F.lit(label), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), c)


def period_columns(df: DataFrame, prefix: str) -> dict[int, str]:
    """Columns named ``<prefix><four digits>``, keyed by the year they name."""
    pattern = re.compile(re.escape(prefix) + r"(\d{4})$")
    found = {}
    for name in df.columns:
        m = pattern.match(name)
        if m:
            found[int(m.group(1))] = name
    return dict(sorted(found.items()))


def pick_period_column(df: DataFrame, year_col: str, prefix: str, first_year: int) -> Column:
    """Per row, the value of column ``<prefix><year>``; null before ``first_year``.

    Years with no such column also give null here; callers that must reject
    them check the years first (see :func:`litlake.operators.quality.period_column_status`).
    """
    year = F.col(year_col)
    expr = None
    for y, name in period_columns(df, prefix).items():
        if y < first_year:
            continue
        value = nan_to_null(F.col(name).cast("double"))
        expr = F.when(year == y, value) if expr is None else expr.when(year == y, value)
    if expr is None:
        return F.lit(None).cast("double")
    return expr


def meets_threshold(value: Column, threshold: Column) -> Column:
    """value >= threshold, where a missing operand (null or NaN) gives false."""
    return F.coalesce(nan_to_null(value) >= nan_to_null(threshold), F.lit(False))


def mask_when_null(col: Column, other: Column) -> Column:
    """``col`` where ``other`` is present, null where it is missing."""
    return F.when(nan_to_null(other).isNotNull(), col)
