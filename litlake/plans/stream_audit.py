"""Audits of the student event log: delivery, duplicates, shard load and arrival times.

The log is read as a batch table here (the landing jobs read it as a stream).
Each audit is a grouped aggregation whose map-side partial step folds a hot
key or shard into one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import count_where, safe_share
from litlake.plans.domain import STUDENT_KEY, Sources
from litlake.streaming.events import decode_payloads

_RECORD_ID = ("shard_id", "sequence_number")


def reconcile_published_received(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: student rows sent, log records and identities received, missing and unknown ones.

    Sent rows and received records are tagged and unioned, then counted per
    (ano, id_aluno) in one grouped pass (nulls form their own key, and partial
    aggregation runs before the single shuffle); a second, small aggregation
    classifies each identity per year. No join is needed.
    """
    src = Sources(spark, source_dir)
    keys = list(reversed(STUDENT_KEY))
    one, zero = F.lit(1), F.lit(0)
    sent = src.alunos.select(*keys, one.alias("s"), zero.alias("r"))
    received = decode_payloads(src.alunos_eventos).select(*keys, zero.alias("s"), one.alias("r"))
    per_key = sent.unionByName(received).groupBy(*keys).agg(F.sum("s").alias("sent"), F.sum("r").alias("received"))
    return per_key.groupBy("ano").agg(
        F.sum("sent").cast("bigint").alias("source_rows"),
        F.sum("received").cast("bigint").alias("received_records"),
        count_where(F.col("received") > 0).alias("received_keys"),
        count_where((F.col("sent") > 0) & (F.col("received") == 0)).alias("missing"),
        count_where((F.col("received") > 0) & (F.col("sent") == 0)).alias("unknown"),
    )


def event_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: log records, distinct records, distinct students, redelivered and re-published counts."""
    decoded = decode_payloads(Sources(spark, source_dir).alunos_eventos, keep=_RECORD_ID)
    record = F.struct(*[F.col(c) for c in _RECORD_ID])
    student = F.struct(*[F.col(c) for c in STUDENT_KEY])
    totals = decoded.agg(
        F.count("*").cast("bigint").alias("records"),
        F.count_distinct(record).cast("bigint").alias("distinct_records"),
        F.count_distinct(student).cast("bigint").alias("distinct_students"),
    )
    return totals.select(
        "records", "distinct_records", "distinct_students",
        (F.col("records") - F.col("distinct_records")).alias("redelivered"),
        (F.col("distinct_records") - F.col("distinct_students")).alias("republished"),
    )


def shard_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard: records, distinct partition keys, hottest key and its records, share of the log."""
    log = Sources(spark, source_dir).alunos_eventos
    per_key = log.groupBy("shard_id", "partition_key").agg(F.count("*").alias("n"))
    # Smallest (-records, key) is the most frequent key, ties to the smallest string.
    per_shard = per_key.groupBy("shard_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("partition_key").cast("bigint").alias("distinct_keys"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("partition_key").alias("key"))).alias("top"),
    )
    # One row per shard: the total over all shards is a small window.
    total = F.sum("records").over(Window.partitionBy())
    return per_shard.select(
        "shard_id", "records", "distinct_keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).cast("bigint").alias("top_key_records"),
        safe_share(F.col("records"), total).alias("share"),
    )


def arrival_profile_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per assessment year: records, first and last arrival, and distinct UTC arrival dates."""
    decoded = decode_payloads(Sources(spark, source_dir).alunos_eventos, keep=("arrival_ts",))
    # Whole days since the epoch name the UTC calendar date whatever the session time zone.
    utc_day = F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(86_400_000_000))
    return decoded.groupBy("ano").agg(
        F.count("*").cast("bigint").alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count_distinct(utc_day).cast("bigint").alias("arrival_days"),
    )


# Reference SQL (DuckDB dialect).
_DECODED = """(SELECT *, json_extract_string(data, '$.id_aluno') AS id_aluno,
       TRY_CAST(json_extract(data, '$.ano') AS BIGINT) AS ano FROM alunos_eventos)"""

RECONCILE_SQL = f"""
WITH s AS (SELECT ano, id_aluno, count(*) AS sent FROM alunos GROUP BY ano, id_aluno),
     r AS (SELECT ano, id_aluno, count(*) AS received FROM {_DECODED} GROUP BY ano, id_aluno),
     j AS (SELECT coalesce(s.ano, r.ano) AS ano, sent, received
           FROM s FULL OUTER JOIN r ON s.ano IS NOT DISTINCT FROM r.ano AND s.id_aluno IS NOT DISTINCT FROM r.id_aluno)
SELECT ano, coalesce(sum(sent), 0)::BIGINT AS source_rows, coalesce(sum(received), 0)::BIGINT AS received_records,
       count(received)::BIGINT AS received_keys, count(*) FILTER (WHERE received IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE sent IS NULL)::BIGINT AS unknown
FROM j GROUP BY ano
"""

EVENT_DUPLICATE_SQL = f"""
SELECT count(*)::BIGINT AS records, count(DISTINCT (shard_id, sequence_number))::BIGINT AS distinct_records,
       count(DISTINCT (id_aluno, ano))::BIGINT AS distinct_students,
       (count(*) - count(DISTINCT (shard_id, sequence_number)))::BIGINT AS redelivered,
       (count(DISTINCT (shard_id, sequence_number)) - count(DISTINCT (id_aluno, ano)))::BIGINT AS republished
FROM {_DECODED}
"""

SHARD_BALANCE_SQL = """
WITH k AS (SELECT shard_id, partition_key, count(*) AS n FROM alunos_eventos GROUP BY shard_id, partition_key),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY n DESC, partition_key) AS rk FROM k)
SELECT shard_id, sum(n)::BIGINT AS records, count(partition_key)::BIGINT AS distinct_keys,
       max(partition_key) FILTER (WHERE rk = 1) AS top_key, max(n) FILTER (WHERE rk = 1)::BIGINT AS top_key_records,
       sum(n) / (SELECT count(*) FROM alunos_eventos) AS share
FROM ranked GROUP BY shard_id
"""

ARRIVAL_PROFILE_SQL = f"""
SELECT ano, count(*)::BIGINT AS records, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(DISTINCT CAST(timezone('UTC', arrival_ts) AS DATE))::BIGINT AS arrival_days
FROM {_DECODED} GROUP BY ano
"""
