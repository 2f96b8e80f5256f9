"""Stateful stream jobs stopped after one micro-batch and restarted on the same checkpoint."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from litlake.plans import bronze, live
from litlake.plans.bronze import BATCH_RECORDS, segmented_log_stream, source_log_stream
from litlake.sources.catalog import read_source
from litlake.sources.lake import Lake
from litlake.sources.tables import current, read_table
from litlake.streaming import merging
from litlake.streaming.events import decode_payloads, read_log_stream
from litlake.streaming.stateful import read_running_aggregate, run_to_end
from tests.conftest import assert_same_rows, normalized

ONE_BATCH = {"processingTime": "1 hour"}


def _stop_after_first_batch(query, timeout_s: float = 300) -> None:
    deadline = time.monotonic() + timeout_s
    try:
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise query.exception()
            if any(p["numInputRows"] > 0 for p in query.recentProgress):
                return
            time.sleep(0.2)
        raise TimeoutError("no micro-batch in time")
    finally:
        query.stop()


def _segments(spark, sf001, tmp_path):
    lake = Lake.under(str(tmp_path))
    return lake, segmented_log_stream(spark, sf001, lake, BATCH_RECORDS)


def test_running_counts_survive_a_restart(spark, sf001, tmp_path):
    lake, log = _segments(spark, sf001, tmp_path)
    directory = read_source(spark, sf001, "diretorio_municipio")
    query, target = live.run_town_counts(log, lake, trigger=ONE_BATCH)
    _stop_after_first_batch(query)
    query, _ = live.run_town_counts(log, lake)
    run_to_end(query)
    got = live.counts_by_state(live.read_town_counts(spark, target, directory))
    assert_same_rows(got, live.STUDENTS_BY_STATE_SQL, sf001)


def _students_merge(spark, source, directory, lake, **options):
    return live.students_merge(spark, source, directory, lake.clean("alunos"), **options)


def test_upsert_is_current_after_every_batch_and_survives_a_restart(spark, sf001, tmp_path):
    lake, log = _segments(spark, sf001, tmp_path)
    log = live.decoded_log(log)
    directory = read_source(spark, sf001, "diretorio_municipio")
    merge = _students_merge(spark, "log", directory, lake, buckets=4)
    _stop_after_first_batch(merge.start(log, trigger=ONE_BATCH))
    first = live.read_merged_students(spark, lake.clean("alunos"))
    assert 0 < first.count() <= BATCH_RECORDS and first.count() == first.select("id_aluno", "ano").distinct().count()
    for _ in range(2):
        _students_merge(spark, "log", directory, lake, buckets=9).drain(log)
        assert_same_rows(live.read_merged_students(spark, lake.clean("alunos")), live.STUDENTS_UPSERT_SQL, sf001)


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, sf0001, tmp_path):
    lake = Lake.under(str(tmp_path))
    directory = read_source(spark, sf0001, "diretorio_municipio")
    events = read_source(spark, sf0001, "alunos_eventos")
    log = str(tmp_path / "log")
    events.write.parquet(log)
    read = lambda: live.decoded_log(read_log_stream(spark, log))
    _students_merge(spark, "log", directory, lake, buckets=8).drain(read())
    before = set(current(spark, lake.clean("alunos")).folders)
    events.limit(1).write.mode("append").parquet(log)
    _students_merge(spark, "log", directory, lake, buckets=8).drain(read())
    after = set(current(spark, lake.clean("alunos")).folders)
    assert len(before) == len(after) == 8 and len(before & after) == 7


def test_first_records_are_written_without_a_copy_in_memory(spark, sf0001, tmp_path, monkeypatch):
    written = []

    def stage(rows, *args, **options):
        written.append(rows._jdf.queryExecution().withCachedData().toString())
        return merging_stage(rows, *args, **options)

    merging_stage = merging.stage
    monkeypatch.setattr(merging, "stage", stage)
    lake, directory = Lake.under(str(tmp_path)), read_source(spark, sf0001, "diretorio_municipio")
    _students_merge(spark, "log", directory, lake).drain(live.decoded_log(source_log_stream(spark, sf0001)))
    assert len(written) == 1 and "InMemoryRelation" not in written[0]
    assert_same_rows(live.read_merged_students(spark, lake.clean("alunos")), live.STUDENTS_UPSERT_SQL, sf0001)


def test_dedup_keeps_the_earliest_record_across_restarts(spark, sf001, tmp_path):
    # The segments follow the shards, not the arrival times, so later batches hold earlier records.
    lake, log = _segments(spark, sf001, tmp_path)
    query, staged = live.run_dedup_landing(log, lake, trigger=ONE_BATCH)
    _stop_after_first_batch(query)
    query, _ = live.run_dedup_landing(log, lake)
    run_to_end(query)
    live.publish_first_arrivals(spark, staged, str(tmp_path / "students"))
    assert_same_rows(read_table(spark, str(tmp_path / "students")), live.DEDUP_STUDENTS_SQL, sf001)


def test_upsert_refuses_a_used_repeated_code(spark, sf0001, tmp_path):
    directory = read_source(spark, sf0001, "diretorio_municipio")
    used = decode_payloads(read_source(spark, sf0001, "alunos_eventos")).where("id_municipio IS NOT NULL").first()["id_municipio"]
    repeated = directory.unionByName(directory.where(F.col("id_municipio") == used))
    lake = Lake.under(str(tmp_path))
    with pytest.raises(Exception, match="repeat key"):
        _students_merge(spark, "log", repeated, lake).drain(live.decoded_log(source_log_stream(spark, sf0001)))
    assert current(spark, lake.clean("alunos")) is None


STREAM_JOBS = {
    "landing": bronze.stream_students_to_bronze, "by_state": live.stream_students_by_state,
    "unmatched": live.stream_unmatched_students, "by_hour": live.stream_arrivals_by_hour,
    "dedup": live.stream_dedup_students, "upsert": live.silver_students_upsert,
    "watermark": live.stream_windowed_counts_with_watermark,
}


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_a_log_of_many_files_gives_the_same_rows(spark, sf0001, tmp_path, name):
    log = tmp_path / "alunos_eventos.parquet"
    read_source(spark, sf0001, "alunos_eventos").repartitionByRange(3, "arrival_ts").write.parquet(str(log))
    (tmp_path / "diretorio_municipio.parquet").symlink_to(f"{sf0001}/diretorio_municipio.parquet")
    one, many = (normalized(STREAM_JOBS[name](spark, str(folder)).collect()) for folder in (sf0001, tmp_path))
    assert one and one == many


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_a_second_run_in_one_lake_gives_the_same_rows(spark, sf0001, tmp_path, name):
    lake = Lake.under(str(tmp_path))
    first, second = (normalized(STREAM_JOBS[name](spark, sf0001, lake=lake).collect()) for _ in range(2))
    assert first and first == second


def test_watermarked_counts_hold_the_whole_log(spark, sf001):
    got = live.stream_windowed_counts_with_watermark(spark, sf001).collect()
    assert sum(r.records for r in got) == read_source(spark, sf001, "alunos_eventos").count()
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in got)


def test_watermark_drops_only_records_a_day_behind(spark, tmp_path):
    from datetime import datetime, timedelta

    from litlake.streaming.events import LOG_SCHEMA
    from litlake.streaming.stateful import start_running_aggregate

    # Made-up log in three segments, read one per micro-batch. The watermark set
    # by the first two drops the third segment's record from two days earlier
    # and keeps the one that is an hour late.
    base = datetime(2025, 3, 10, 12, 30)
    segments = [
        [("s0", "1", base, "k", '{"ano": 2024, "id_aluno": "a"}')],
        [("s0", "2", base + timedelta(minutes=1), "k", '{"ano": 2024, "id_aluno": "b"}')],
        [
            ("s0", "3", base - timedelta(days=2), "k", '{"ano": 2024, "id_aluno": "c"}'),
            ("s0", "4", base - timedelta(hours=1), "k", '{"ano": 2024, "id_aluno": "d"}'),
        ],
    ]
    log_dir = tmp_path / "log"
    for i, rows in enumerate(segments):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(str(log_dir / f"seg{i}"))
        time.sleep(1.1)
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(str(log_dir))
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    counts = live.watermarked_hourly_counts(decode_payloads(stream, keep=("arrival_ts",)))
    run_to_end(start_running_aggregate(counts, target, checkpoint))
    got = {r.window_start: r.records for r in read_running_aggregate(spark, target, live.WATERMARK_KEYS, ("records",)).collect()}
    assert got == {datetime(2025, 3, 10, 12, 0): 2, datetime(2025, 3, 10, 11, 0): 1}
