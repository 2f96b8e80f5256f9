"""Payload schema inference and field presence on hand-made payloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from litlake.plans.event_schema import field_types, payload_fields

# Made-up payloads covering each kind of value and their mixes.
PAYLOADS = [
    '{"i": 1, "f": 1.5, "e": 2, "s": "x", "n": null, "b": true, "m": 1, "nan": NaN, "z": 2.0}',
    '{"i": 2, "f": 3, "e": 1e3, "s": "3", "n": null, "b": false, "m": "1", "nan": 1}',
    '{"i": null, "late": "new"}',
]


def test_types_follow_value_kinds(spark):
    log = spark.createDataFrame([(p,) for p in PAYLOADS], "data string")
    got = {r.field: r.spark_type for r in field_types(payload_fields(log)).collect()}
    assert got == {
        "i": "bigint", "f": "double", "e": "double", "s": "string", "n": "string",
        "b": "boolean", "m": "string", "nan": "double", "z": "double", "late": "string",
    }


def test_presence_counts_fields_and_values(spark):
    log = spark.createDataFrame([(p,) for p in PAYLOADS], "data string")
    fields = payload_fields(log).groupBy("field").agg(
        F.count("*").alias("with_field"), F.sum(F.col("has_value").cast("int")).alias("with_value")
    )
    got = {r.field: (r.with_field, r.with_value) for r in fields.collect()}
    assert got["i"] == (3, 2)
    assert got["n"] == (2, 0)
    assert got["nan"] == (2, 1)
    assert got["late"] == (1, 1)
