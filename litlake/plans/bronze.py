"""Raw-layer jobs: batch ingestion and landing the student event stream.

The student stream is captured as a log of (shard, sequence, arrival time,
partition key, JSON payload) records. Landing decodes every payload with the
declared schema and appends one row per record, repeats included; Spark's
checkpoint makes a restart resume where the last committed batch ended.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from litlake.sources.catalog import BATCH_SOURCES, STUDENT_EVENTS, read_source, source_path
from litlake.sources.lake import Lake, ingest_manifest, ingest_snapshot
from litlake.sources.tables import BATCH, read_table
from litlake.streaming.events import (
    LOG_SCHEMA,
    STUDENT_PAYLOAD_SCHEMA,
    decode_payloads,
    publish_events,
    read_log_stream,
)
from litlake.streaming.landing import Landing, read_progress

RAW_STUDENTS = "alunos"
# Records read by one micro-batch when landing is rate-limited.
BATCH_RECORDS = 1000
# Streams that land such small micro-batches side by side.
BATCH_STREAMS = 8
# A micro-batch takes log files up to this size, so that a failure costs no more than that.
BATCH_BYTES = 256 << 30
# Parts that a log is cut into when landing is to be stopped in between.
STOPPABLE_PARTS = 4
# Students in the repeatable sample, the first ones by (id_aluno, ano).
SAMPLE_STUDENTS = 3000
# Shards of a published student log.
LOG_SHARDS = 4


def source_log_stream(spark: SparkSession, source_dir: str, log: str = STUDENT_EVENTS, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """A captured log as a stream, whether it is stored as one file or as a folder of files."""
    # A stream source takes a folder or a pattern, and this pattern fits only the log itself.
    path = source_path(source_dir, log)
    return read_log_stream(spark, f"{path[:-1]}[{path[-1]}]", max_bytes_per_trigger=BATCH_BYTES, schema=schema)


def segmented_log_streams(spark: SparkSession, source_dir: str, lake: Lake, max_records: int, streams: int) -> list[DataFrame]:
    """The captured log cut into segments of at most ``max_records`` records, read one per micro-batch.

    The segments are dealt to so many streams in turn. They are made by a stream of their
    own. So a later run only cuts what came since, and every segment stays the file that
    a landing may have read.
    """
    segments = f"{lake.bronze}/_log/{STUDENT_EVENTS}-{max_records}-{streams}"

    def cut(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("shard_id"), F.length("sequence_number"), F.col("sequence_number")]
        ranged = batch.repartitionByRange(*order).sortWithinPartitions(*order)
        # The lower 33 bits of this id count the rows of a task.
        row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        dealt = ranged.withColumn("stream", F.floor(row / int(max_records)) % streams)
        writer = dealt.write.mode("overwrite").option("maxRecordsPerFile", int(max_records))
        writer.partitionBy("stream").parquet(f"{segments}/{BATCH}={batch_id}")

    stream = source_log_stream(spark, source_dir).writeStream.option("checkpointLocation", f"{segments}/_checkpoint")
    stream.foreachBatch(cut).trigger(availableNow=True).start().awaitTermination()
    return [read_log_stream(spark, f"{segments}/{BATCH}=*/stream={i}", max_files_per_trigger=1) for i in range(streams)]


def segmented_log_stream(spark: SparkSession, source_dir: str, lake: Lake, max_records: int) -> DataFrame:
    """The segments of the captured log as one stream."""
    return segmented_log_streams(spark, source_dir, lake, max_records, 1)[0]


def student_landing(spark: SparkSession, source_dir: str, lake: Lake, *, reading: str = "files", **options) -> Landing:
    """The landing of the student log in the lake's raw student table.

    Landings that read the log in the same way go on from each other. One that reads it
    in another way starts a new version of the table.
    """
    source = f"{source_path(source_dir, STUDENT_EVENTS)} by {reading}"
    return Landing(spark, raw_student_table(lake), source, STUDENT_PAYLOAD_SCHEMA, **options)


def raw_student_table(lake: Lake) -> str:
    return f"{lake.bronze}/{RAW_STUDENTS}"


def stream_students_to_bronze(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land the student stream from its oldest record until drained; the raw table."""
    lake = lake or Lake.fresh(spark, "stream-bronze")
    student_landing(spark, source_dir, lake).drain(decode_payloads(source_log_stream(spark, source_dir)))
    return read_table(spark, raw_student_table(lake))


def stream_bounded_batches(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land the student stream reading at most 1,000 records per micro-batch."""
    lake = lake or Lake.fresh(spark, "stream-bounded")
    _land_bounded(spark, source_dir, lake)
    return read_table(spark, raw_student_table(lake))


def _land_bounded(spark: SparkSession, source_dir: str, lake: Lake) -> tuple[Landing, str]:
    progress = f"{lake.bronze}/progress_{RAW_STUDENTS}"
    landing = student_landing(spark, source_dir, lake, reading=f"{BATCH_RECORDS} records, {BATCH_STREAMS} streams", progress=progress)
    landing.drain(*map(decode_payloads, segmented_log_streams(spark, source_dir, lake, BATCH_RECORDS, BATCH_STREAMS)))
    return landing, progress


def stream_progress_report(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Records per micro-batch and the running total while landing in 1,000-record batches.

    Batches are numbered in the order in which they began. Each has its own progress row
    beside the raw student table, and adds to the total of the batch before it.
    """
    landing, progress = _land_bounded(spark, source_dir, lake or Lake.fresh(spark, "stream-progress"))
    return read_progress(spark, progress, landing)


def stop_after_first_batch(query: StreamingQuery, *, timeout_s: float = 600) -> None:
    """Stop a query that runs with a long trigger interval once its first micro-batch is committed."""
    deadline = time.monotonic() + timeout_s
    try:
        while not any(p["numInputRows"] > 0 for p in query.recentProgress):
            if query.exception() is not None:
                raise query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError("no micro-batch committed in time")
            time.sleep(0.1)
    finally:
        query.stop()


def stream_resume_after_stop(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land a part of the log, stop, restart on the same checkpoint until drained, restart again.

    Each run fills a new version of the table, which replaces the earlier one at the end.
    """
    lake = lake or Lake.fresh(spark, "stream-resume")
    records = read_source(spark, source_dir, STUDENT_EVENTS).count()
    part = max(-(-records // STOPPABLE_PARTS), 1)
    stream = decode_payloads(segmented_log_stream(spark, source_dir, lake, part))
    landing = student_landing(spark, source_dir, lake, reading=f"{part} records", renew=True)
    if records:
        stop_after_first_batch(landing.start(stream, trigger={"processingTime": "1 hour"}))
    for _ in range(2):
        landing.drain(stream)
    return read_table(spark, raw_student_table(lake))


def bronze_students_full_reload(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Reread the whole retained student log and replace the raw table.

    The new version comes with its own checkpoint, so a later landing goes on after
    the reloaded records. It shows once it is complete: a malformed payload
    fails the run and leaves the earlier table in place.
    """
    lake = lake or Lake.fresh(spark, "bronze-reload")
    student_landing(spark, source_dir, lake, renew=True).drain(decode_payloads(source_log_stream(spark, source_dir)))
    return read_table(spark, raw_student_table(lake))


def ingest_source_snapshot(spark: SparkSession, source_dir: str, name: str = "municipio", lake: Lake | None = None) -> DataFrame:
    """Copy one batch source unchanged into the raw layer."""
    lake = lake or Lake.fresh(spark, "ingest-snapshot")
    source = next(s for s in BATCH_SOURCES if s.name == name)
    ingest_snapshot(read_source(spark, source_dir, name), lake.raw(source))
    return read_table(spark, lake.raw(source))


def ingest_source_manifest(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Ingest the seven batch sources, one folder per dataset and table; rows landed per table."""
    lake = lake or Lake.fresh(spark, "ingest-manifest")
    landed = ingest_manifest(spark, source_dir, lake)
    return spark.createDataFrame(landed, "table_name string, rows bigint")


def _published_log(spark: SparkSession, students: DataFrame, label: str) -> DataFrame:
    lake = Lake.fresh(spark, label)
    log_uri = f"{lake.bronze}/_log/{RAW_STUDENTS}_published"
    publish_events(students, "id_municipio", log_uri, shards=LOG_SHARDS)
    return spark.read.parquet(log_uri).select("partition_key", "data")


def publish_student_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every student row as a keyed JSON event to a sharded log; the events logged.

    The partition key is the municipality code, so one municipality's events
    share a shard; the payload holds every column, nulls written out.
    """
    return _published_log(spark, read_source(spark, source_dir, RAW_STUDENTS), "publish-students")


def student_sample(students: DataFrame, size: int = SAMPLE_STUDENTS) -> DataFrame:
    """The first ``size`` students by (id_aluno, ano): a repeatable sample.

    Spark keeps a running top-``size`` per task and merges those, so only
    ``size`` rows per task ever leave the scan.
    """
    return students.orderBy("id_aluno", "ano").limit(size)


def publish_student_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the repeatable 3,000-student sample as keyed JSON events; the events logged."""
    sample = student_sample(read_source(spark, source_dir, RAW_STUDENTS))
    return _published_log(spark, sample, "publish-sample")


# Reference SQL (DuckDB dialect) for the batch copies.
SNAPSHOT_SQL = "SELECT * FROM municipio"

MANIFEST_SQL = """
SELECT 'dicionario' AS table_name, count(*)::BIGINT AS rows FROM dicionario
UNION ALL SELECT 'uf', count(*)::BIGINT FROM uf
UNION ALL SELECT 'municipio', count(*)::BIGINT FROM municipio
UNION ALL SELECT 'meta_alfabetizacao_brasil', count(*)::BIGINT FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_uf', count(*)::BIGINT FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_municipio', count(*)::BIGINT FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'diretorio_municipio', count(*)::BIGINT FROM diretorio_municipio
"""
