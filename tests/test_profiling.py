"""Shape, null and schema reports against counts taken straight from the Parquet files."""

from __future__ import annotations

import math
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from litlake.operators.quality import null_profile
from litlake.plans import profiling


def _arrow(source_dir: str, name: str):
    return pq.read_table(os.path.join(source_dir, f"{name}.parquet"))


def test_table_shape_matches_files(spark, sf001):
    got = {r.table_name: r for r in profiling.table_shape_report(spark, sf001).collect()}
    assert set(got) == set(profiling.PROFILED_TABLES)
    for name in profiling.PROFILED_TABLES:
        table = _arrow(sf001, name)
        assert got[name].row_count == table.num_rows
        assert got[name].column_count == table.num_columns
        assert list(got[name].column_names) == table.column_names


def _missing(column) -> int:
    nulls = column.null_count
    if str(column.type) in ("double", "float"):
        nans = pc.sum(pc.is_nan(column.drop_null())).as_py() or 0
        return nulls + nans
    return nulls


def test_null_profile_matches_files(spark, sf001):
    got = {(r.table_name, r.column_name): (r.rows, r.missing) for r in profiling.null_profile_report(spark, sf001).collect()}
    expected = {}
    for name in profiling.PROFILED_TABLES:
        table = _arrow(sf001, name)
        for col in table.column_names:
            expected[(name, col)] = (table.num_rows, _missing(table.column(col)))
    assert got == expected


def test_null_profile_counts_nan_but_not_blank(spark):
    # Made-up rows: a NaN, a null and a blank string.
    df = spark.createDataFrame([(1.0, "a"), (math.nan, ""), (None, None)], "x double, s string")
    rows = {r.column_name: (r.rows, r.missing) for r in null_profile({"t": df}).collect()}
    assert rows == {"x": (3, 2), "s": (3, 1)}


def test_schema_validation_reports_every_required_column(spark, sf001):
    rows = profiling.validate_source_schemas(spark, sf001).collect()
    assert len(rows) == len(profiling.REQUIRED_COLUMNS)
    for r in rows:
        field = _arrow(sf001, r.table_name).schema
        actual = field.field(r.column_name).type if r.column_name in field.names else None
        arrow_name = {"int64": "bigint", "string": "string", "large_string": "string", "double": "double"}
        assert r.actual_type == (arrow_name.get(str(actual), str(actual)) if actual is not None else None)
        assert r.ok == (r.actual_type == r.expected_type)
