"""Schema inference and field presence over the student event payloads.

Producers may add, drop or retype payload fields over time. These jobs look at
the JSON of every event, not a sample: each payload is parsed twice on the
executors, once into a map of variant values (which tells a string from a
number, a boolean or null) and once into a map of JSON texts (which tells an
integer literal from one with a fraction or exponent). One row per
(event, field) is then aggregated per field name, with map-side partial
aggregation, so the work spreads over all tasks whatever the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.columns import count_where
from litlake.plans.domain import Sources

_PARSE = {"allowNonNumericNumbers": "true"}
_INTEGER_TEXT = r"^-?[0-9]+$"


def payload_fields(log: DataFrame, data_col: str = "data") -> DataFrame:
    """One row per (event, top-level payload field): field, kind and whether it holds a value.

    kind is one of null, integer, fraction, boolean, string and nested; a bare
    NaN is a fraction that holds no value.
    """
    parsed = log.select(
        F.from_json(F.col(data_col), "map<string,variant>", _PARSE).alias("v"),
        F.from_json(F.col(data_col), "map<string,string>", _PARSE).alias("t"),
    )
    pairs = parsed.select(F.explode("v").alias("field", "value"), "t").select(
        "field", "value", F.element_at("t", F.col("field")).alias("text")
    )
    vtype = F.schema_of_variant(F.col("value"))
    number = F.try_variant_get(F.col("value"), "$", "double")
    is_number = vtype.startswith("BIGINT") | vtype.startswith("INT") | vtype.startswith("SMALLINT") | vtype.startswith(
        "TINYINT"
    ) | vtype.startswith("DECIMAL") | vtype.startswith("DOUBLE") | vtype.startswith("FLOAT")
    kind = (
        F.when(vtype == "VOID", "null")
        .when(vtype == "BOOLEAN", "boolean")
        .when(vtype == "STRING", "string")
        .when(is_number & F.col("text").rlike(_INTEGER_TEXT), "integer")
        .when(is_number, "fraction")
        .otherwise("nested")
    )
    has_value = (kind != "null") & ~((kind == "fraction") & F.isnan(number))
    return pairs.select("field", kind.alias("kind"), has_value.alias("has_value"))


def _count_kind(name: str) -> Column:
    return count_where(F.col("kind") == name)


def field_types(fields: DataFrame) -> DataFrame:
    """The Spark type of each field from the kinds of its values.

    bigint when every value is an integer, double when numbers include a
    fraction, exponent or NaN, boolean when all are true/false, otherwise
    (strings, mixed kinds, nested values or only nulls) string.
    """
    kinds = fields.groupBy("field").agg(
        *[_count_kind(k).alias(k) for k in ("integer", "fraction", "boolean", "string", "nested")]
    )
    numbers = F.col("integer") + F.col("fraction")
    others = F.col("boolean") + F.col("string") + F.col("nested")
    spark_type = (
        F.when((F.col("fraction") > 0) & (others == 0), "double")
        .when((F.col("integer") > 0) & (others == 0), "bigint")
        .when((F.col("boolean") > 0) & (numbers + F.col("string") + F.col("nested") == 0), "boolean")
        .otherwise("string")
    )
    return kinds.select("field", spark_type.alias("spark_type"))


def infer_event_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every top-level field seen in any student payload, with its inferred Spark type."""
    return field_types(payload_fields(Sources(spark, source_dir).alunos_eventos))


def event_field_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payload field: events carrying it and events carrying a value (not null, not NaN)."""
    fields = payload_fields(Sources(spark, source_dir).alunos_eventos)
    return fields.groupBy("field").agg(
        F.count("*").cast("bigint").alias("with_field"),
        count_where(F.col("has_value")).alias("with_value"),
    )


# Reference SQL (DuckDB dialect).
_FIELDS_SQL = """(SELECT k AS field, json_type(data, '$."' || k || '"') AS jt,
        json_extract_string(data, '$."' || k || '"') AS txt
 FROM (SELECT data, unnest(json_keys(data)) AS k FROM alunos_eventos))"""

INFER_EVENT_SCHEMA_SQL = f"""
SELECT field,
       CASE WHEN count(*) FILTER (WHERE jt IN ('BOOLEAN', 'VARCHAR', 'OBJECT', 'ARRAY')) = 0
                 AND count(*) FILTER (WHERE jt = 'DOUBLE') > 0 THEN 'double'
            WHEN count(*) FILTER (WHERE jt IN ('BOOLEAN', 'VARCHAR', 'OBJECT', 'ARRAY', 'DOUBLE')) = 0
                 AND count(*) FILTER (WHERE jt IN ('BIGINT', 'UBIGINT')) > 0 THEN 'bigint'
            WHEN count(*) FILTER (WHERE jt NOT IN ('BOOLEAN', 'NULL')) = 0
                 AND count(*) FILTER (WHERE jt = 'BOOLEAN') > 0 THEN 'boolean'
            ELSE 'string' END AS spark_type
FROM {_FIELDS_SQL} GROUP BY field
"""

EVENT_FIELD_PRESENCE_SQL = f"""
SELECT field, count(*)::BIGINT AS with_field,
       count(*) FILTER (WHERE jt <> 'NULL' AND NOT (jt = 'DOUBLE' AND txt = 'NaN'))::BIGINT AS with_value
FROM {_FIELDS_SQL} GROUP BY field
"""
