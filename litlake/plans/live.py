"""Jobs that run while the student stream is read: live counts, deduplicated landing, upserts.

Each job reads the student log with Structured Streaming, keeps its state in a
checkpoint under the lake, and stores its result so that a restart on the
same checkpoint neither loses nor repeats anything. The registered entry
points drain the log that is available now and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from litlake.functions.columns import count_where
from litlake.operators.joins import enrich_unique
from litlake.plans.bronze import raw_student_table, source_log_stream
from litlake.plans.domain import STUDENT_KEY, Sources
from litlake.plans.silver import add_state
from litlake.sources.catalog import STUDENT_DELIVERIES, STUDENT_EVENTS, source_path
from litlake.sources.lake import Lake
from litlake.sources.tables import read_table, replace_table
from litlake.streaming.events import LOG_SCHEMA, STUDENT_PAYLOAD_SCHEMA, decode_payloads
from litlake.streaming.merging import KeyedMerge, drop_merge_columns
from litlake.streaming.stateful import (
    numeric_text_order,
    read_running_aggregate,
    read_winners,
    run_to_end,
    start_key_staging,
    start_running_aggregate,
)

PAYLOAD_COLUMNS = [f.name for f in STUDENT_PAYLOAD_SCHEMA.fields]
_LOG_COLUMNS = ("shard_id", "sequence_number", "arrival_ts")
# Records later than this behind the latest arrival seen are dropped by the watermarked count.
WATERMARK_DELAY = "1 day"
WINDOW = "1 hour"
LATE_YEAR = 2023


def _paths(lake: Lake, name: str) -> tuple[str, str]:
    return f"{lake.bronze}/_live/{name}", f"{lake.bronze}/_checkpoints/{name}"


def decoded_log(log: DataFrame) -> DataFrame:
    """The payloads of a log with each record's place in it."""
    return decode_payloads(log, keep=_LOG_COLUMNS)


def arrival_order() -> list:
    return [F.col("arrival_ts"), *numeric_text_order(F.col("sequence_number")), F.col("shard_id")]


# --- running counts ------------------------------------------------------------------------

TOWN_KEYS = ("id_municipio", "ano")
TOWN_VALUES = ("records", "assessed", "sum_proficiencia")


def town_counts(decoded: DataFrame) -> DataFrame:
    """Streaming aggregate: records, assessed students and their score sum per (municipality, year).

    States are looked up when the counts are read. So no event meets the
    directory, however many events one municipality has.
    """
    return decoded.groupBy(*TOWN_KEYS).agg(
        F.count("*").cast("bigint").alias("records"),
        F.count("proficiencia").cast("bigint").alias("assessed"),
        F.sum("proficiencia").alias("sum_proficiencia"),
    )


def run_town_counts(log: DataFrame, lake: Lake, *, trigger=None):
    target, checkpoint = _paths(lake, "town_counts")
    return start_running_aggregate(town_counts(decoded_log(log)), target, checkpoint, trigger=trigger), target


def read_town_counts(spark: SparkSession, target: str, directory: DataFrame) -> DataFrame:
    """The current counts of every municipality and year, with its state."""
    return add_state(read_running_aggregate(spark, target, TOWN_KEYS, TOWN_VALUES), directory)


def counts_by_state(towns: DataFrame) -> DataFrame:
    """Records, assessed students and mean proficiency per (state, year)."""
    assessed = F.sum("assessed").cast("bigint")
    return towns.groupBy("sigla_uf", "ano").agg(
        F.sum("records").cast("bigint").alias("records"), assessed.alias("assessed"),
        F.try_divide(F.sum("sum_proficiencia"), assessed).alias("mean_proficiencia"),
    )


def stream_students_by_state(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Running counts of landed student events per state and year, kept in a checkpoint."""
    query, target = run_town_counts(source_log_stream(spark, source_dir), lake or Lake.fresh(spark, "live-by-state"))
    run_to_end(query)
    return counts_by_state(read_town_counts(spark, target, Sources(spark, source_dir).diretorio_municipio))


def stream_unmatched_students(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per year, landed student events and those whose municipality has no state, kept in a checkpoint."""
    query, target = run_town_counts(source_log_stream(spark, source_dir), lake or Lake.fresh(spark, "live-unmatched"))
    run_to_end(query)
    towns = read_town_counts(spark, target, Sources(spark, source_dir).diretorio_municipio)
    unmatched = F.when(F.col("sigla_uf").isNull(), F.col("records")).otherwise(0)
    return towns.groupBy("ano").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum(unmatched).cast("bigint").alias("unmatched")
    )


ARRIVAL_KEYS = ("shard_id", "window_start")
ARRIVAL_VALUES = ("records", "late_2023")


def arrivals_by_hour_counts(decoded: DataFrame) -> DataFrame:
    """Streaming aggregate: records per shard and whole UTC hour of arrival, none dropped."""
    return decoded.groupBy("shard_id", F.window("arrival_ts", WINDOW).start.alias("window_start")).agg(
        F.count("*").cast("bigint").alias("records"),
        count_where(F.col("ano") == LATE_YEAR).alias("late_2023"),
    )


def stream_arrivals_by_hour(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Records per shard in hourly arrival windows, late ones included, kept in a checkpoint."""
    lake = lake or Lake.fresh(spark, "live-arrivals")
    target, checkpoint = _paths(lake, "arrivals_by_hour")
    counts = arrivals_by_hour_counts(decoded_log(source_log_stream(spark, source_dir)))
    run_to_end(start_running_aggregate(counts, target, checkpoint))
    return read_running_aggregate(spark, target, ARRIVAL_KEYS, ARRIVAL_VALUES)


WATERMARK_KEYS = ("window_start", "window_end")


def watermarked_hourly_counts(decoded: DataFrame) -> DataFrame:
    """Streaming aggregate per hourly arrival window under a one-day watermark.

    Records within a day of the latest arrival seen are always counted. Spark
    drops a record whose hour ended before the watermark in force when its
    micro-batch was planned. That watermark trails by one batch, so a late record
    arriving right after the watermark moved may still count, and windows the
    watermark passed are evicted from the state.
    """
    return (
        decoded.withWatermark("arrival_ts", WATERMARK_DELAY)
        .groupBy(F.window("arrival_ts", WINDOW).alias("w"))
        .agg(F.count("*").cast("bigint").alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    )


def stream_windowed_counts_with_watermark(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Hourly arrival counts under a one-day watermark.

    The log is read in its own files, so a record is late only if it was
    captured after records that arrived more than a day later.
    """
    lake = lake or Lake.fresh(spark, "live-watermark")
    target, checkpoint = _paths(lake, "watermarked_counts")
    log = source_log_stream(spark, source_dir)
    run_to_end(start_running_aggregate(watermarked_hourly_counts(decoded_log(log)), target, checkpoint))
    return read_running_aggregate(spark, target, WATERMARK_KEYS, ("records",))


BATCH_KEYS = ("producer_batch",)
BATCH_VALUES = ("records", "late", "first_sent", "last_arrival")
DELIVERY_SCHEMA = StructType([*LOG_SCHEMA.fields]).add("batch_id", StringType()).add("sent_ts", TimestampType())


def batch_lateness_counts(log: DataFrame) -> DataFrame:
    """Streaming aggregate: records per producer batch and those that came more than 24 hours after they were sent."""
    late = F.col("arrival_ts") > F.col("sent_ts") + F.expr("INTERVAL 24 HOURS")
    return log.groupBy(F.col("batch_id").alias(*BATCH_KEYS)).agg(
        F.count("*").cast("bigint").alias("records"), count_where(late).alias("late"),
        F.min("sent_ts").alias("first_sent"), F.max("arrival_ts").alias("last_arrival"),
    )


def stream_batch_lateness(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """How many records of each producer batch came so late that a one-day watermark might drop them."""
    target, checkpoint = _paths(lake or Lake.fresh(spark, "live-lateness"), "batch_lateness")
    log = source_log_stream(spark, source_dir, STUDENT_DELIVERIES, DELIVERY_SCHEMA)
    run_to_end(start_running_aggregate(batch_lateness_counts(log), target, checkpoint))
    return read_running_aggregate(spark, target, BATCH_KEYS, BATCH_VALUES).withColumnRenamed("producer_batch", "batch_id")


# --- one row per student ---------------------------------------------------------------------

def run_dedup_landing(log: DataFrame, lake: Lake, *, trigger=None):
    staged, checkpoint = _paths(lake, "students_dedup")
    return start_key_staging(decoded_log(log), STUDENT_KEY, arrival_order(), staged, checkpoint, trigger=trigger), staged


def publish_first_arrivals(spark: SparkSession, staged: str, target: str) -> None:
    """Replace the table ``target`` by the earliest record of each student and year."""
    replace_table(read_winners(spark, staged, STUDENT_KEY, arrival_order(), PAYLOAD_COLUMNS), target)


def stream_dedup_students(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land one row per (id_aluno, ano): its earliest record, redeliveries and re-publications dropped."""
    lake = lake or Lake.fresh(spark, "live-dedup")
    query, staged = run_dedup_landing(source_log_stream(spark, source_dir), lake)
    run_to_end(query)
    target = f"{raw_student_table(lake)}_once"
    publish_first_arrivals(spark, staged, target)
    return read_table(spark, target)


def students_merge(spark: SparkSession, source: str, directory: DataFrame, uri: str, **options) -> KeyedMerge:
    """The merge of a student log into a clean student table: each student's latest arrival, with the state added.

    A municipality code that repeats in the directory would double its students,
    so a used one stops the job and leaves the table as it was.
    """
    return KeyedMerge(
        spark, uri, source, STUDENT_KEY, arrival_order(), PAYLOAD_COLUMNS,
        prepare=lambda rows: enrich_unique(rows, directory, "id_municipio", ["sigla_uf"]), **options,
    )


def read_merged_students(spark: SparkSession, uri: str) -> DataFrame:
    return drop_merge_columns(read_table(spark, uri)).select(*PAYLOAD_COLUMNS, "sigla_uf")


def silver_students_upsert(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the student stream into the clean student table, a later arrival replacing an earlier one."""
    lake = lake or Lake.fresh(spark, "live-upsert")
    directory = Sources(spark, source_dir).diretorio_municipio
    merge = students_merge(spark, source_path(source_dir, STUDENT_EVENTS), directory, lake.clean("alunos"))
    merge.drain(decoded_log(source_log_stream(spark, source_dir)))
    return read_merged_students(spark, lake.clean("alunos"))


# Reference SQL (DuckDB dialect): the stream's final results equal these batch queries.
def _decoded_field_sql(field) -> str:
    kind = field.dataType.simpleString()
    path = f"'$.{field.name}'"
    if kind == "bigint":
        return f"TRY_CAST(json_extract(data, {path}) AS BIGINT) AS {field.name}"
    if kind == "double":
        raw = f"TRY_CAST(json_extract(data, {path}) AS DOUBLE)"
        return f"CASE WHEN isnan({raw}) THEN NULL ELSE {raw} END AS {field.name}"
    return f"json_extract_string(data, {path}) AS {field.name}"


DECODED_EVENTS_SQL = (
    "(SELECT shard_id, sequence_number, arrival_ts, "
    + ", ".join(_decoded_field_sql(f) for f in STUDENT_PAYLOAD_SCHEMA.fields)
    + " FROM alunos_eventos)"
)
_WITH_STATE = f"""(SELECT e.*, d.sigla_uf FROM {DECODED_EVENTS_SQL} e
    LEFT JOIN diretorio_municipio d ON e.id_municipio IS NOT DISTINCT FROM d.id_municipio)"""

STUDENTS_BY_STATE_SQL = f"""
SELECT sigla_uf, ano, count(*)::BIGINT AS records, count(proficiencia)::BIGINT AS assessed,
       avg(proficiencia) AS mean_proficiencia
FROM {_WITH_STATE} GROUP BY sigla_uf, ano
"""

UNMATCHED_STUDENTS_SQL = f"""
SELECT ano, count(*)::BIGINT AS records, count(*) FILTER (WHERE sigla_uf IS NULL)::BIGINT AS unmatched
FROM {_WITH_STATE} GROUP BY ano
"""

ARRIVALS_BY_HOUR_SQL = f"""
SELECT shard_id, date_trunc('hour', timezone('UTC', arrival_ts)) AS window_start, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE ano = {LATE_YEAR})::BIGINT AS late_2023
FROM {DECODED_EVENTS_SQL} GROUP BY ALL
"""

BATCH_LATENESS_SQL = """
SELECT batch_id, count(*)::BIGINT AS records, count(*) FILTER (WHERE arrival_ts > sent_ts + INTERVAL 24 HOURS)::BIGINT AS late,
       min(timezone('UTC', sent_ts)) AS first_sent, max(timezone('UTC', arrival_ts)) AS last_arrival
FROM alunos_remessas GROUP BY batch_id
"""

_SEQ = "ltrim(sequence_number, '0')"
_PAYLOAD = ", ".join(PAYLOAD_COLUMNS)

DEDUP_STUDENTS_SQL = f"""
SELECT {_PAYLOAD} FROM (
    SELECT *, row_number() OVER (PARTITION BY id_aluno, ano
                                 ORDER BY arrival_ts, length({_SEQ}), {_SEQ}, shard_id) AS rk
    FROM {DECODED_EVENTS_SQL}) WHERE rk = 1
"""

STUDENTS_UPSERT_SQL = f"""
SELECT {", ".join("e." + c for c in PAYLOAD_COLUMNS)}, d.sigla_uf FROM (
    SELECT *, row_number() OVER (PARTITION BY id_aluno, ano
                                 ORDER BY arrival_ts DESC, length({_SEQ}) DESC, {_SEQ} DESC, shard_id DESC) AS rk
    FROM {DECODED_EVENTS_SQL}) e
LEFT JOIN diretorio_municipio d ON e.id_municipio IS NOT DISTINCT FROM d.id_municipio
WHERE rk = 1
"""
