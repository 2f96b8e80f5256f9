"""Keyed JSON event logs: encoding rows as events, decoding payloads, landing streams.

A log is a folder of Parquet segment files with the columns of ``LOG_SCHEMA``
(producers may add columns such as an arrival time). Structured Streaming's
file source reads it from the oldest segment on; the checkpoint records which
segments were committed, so a restart neither loses nor repeats records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from litlake.functions.columns import nan_to_null

# Records as captured from the sharded student stream.
LOG_SCHEMA = StructType(
    [
        StructField("shard_id", StringType()),
        StructField("sequence_number", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("partition_key", StringType()),
        StructField("data", StringType()),
    ]
)

# The declared payload of one student event; later producers add id_turma.
STUDENT_PAYLOAD_SCHEMA = StructType(
    [
        StructField("ano", LongType()),
        StructField("id_aluno", StringType()),
        StructField("id_municipio", StringType()),
        StructField("id_escola", StringType()),
        StructField("serie", LongType()),
        StructField("rede", StringType()),
        StructField("presenca", StringType()),
        StructField("preenchimento_caderno", StringType()),
        StructField("proficiencia", DoubleType()),
        StructField("peso_aluno", DoubleType()),
        StructField("respostas", StringType()),
        StructField("id_turma", StringType()),
    ]
)

# from_json options: a payload that is not valid JSON fails the query, and a
# bare NaN is accepted as a number (it is turned into null afterwards).
DECODE_OPTIONS = {"mode": "FAILFAST", "allowNonNumericNumbers": "true"}


def decode_payloads(
    df: DataFrame,
    schema: StructType = STUDENT_PAYLOAD_SCHEMA,
    *,
    data_col: str = "data",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand each JSON payload into the declared columns (plus ``keep`` columns).

    Fields are matched by exact name; absent fields are null, undeclared ones
    dropped. Floating NaN becomes null. Works on batch and streaming frames.
    """
    parsed = df.select(*[F.col(k) for k in keep], F.from_json(F.col(data_col), schema, DECODE_OPTIONS).alias("__p"))
    cols = []
    for field in schema.fields:
        c = F.col("__p").getField(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return parsed.select(*[F.col(k) for k in keep], *cols)


def encode_rows(df: DataFrame, key_col: str) -> DataFrame:
    """One event per row: (partition_key, data), data holding every column, nulls included."""
    payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key_col).cast("string").alias("partition_key"), payload.alias("data"))


def shard_of(key: F.Column, shards: int) -> F.Column:
    """Shard name for a partition key: equal keys always share a shard."""
    return F.format_string("shardId-%012d", F.pmod(F.xxhash64(key), F.lit(shards)))


def publish_events(df: DataFrame, key_col: str, log_uri: str, *, shards: int = 4) -> DataFrame:
    """Append ``df`` as keyed JSON events to the sharded log at ``log_uri``.

    Each task writes its own rows straight to their shard folders, so a hot key
    costs no shuffle. Returns the events appended, as (partition_key, data).
    """
    events = encode_rows(df, key_col)
    logged = events.select(shard_of(F.col("partition_key"), shards).alias("shard_id"), "partition_key", "data")
    logged.write.mode("append").partitionBy("shard_id").parquet(log_uri)
    return events


def read_log_stream(
    spark: SparkSession,
    log_dir: str,
    *,
    max_bytes_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = LOG_SCHEMA,
) -> DataFrame:
    """The log at ``log_dir`` (a path, or a pattern of paths) as a stream, in the order in which its files arrived.

    A micro-batch takes whole files, up to one of the two limits.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(log_dir)
