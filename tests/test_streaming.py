"""Landing the student stream: every path gives the batch decoding of the whole log."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from litlake.plans import bronze
from litlake.sources.catalog import read_source
from litlake.sources.lake import Lake
from litlake.sources.tables import read_table
from litlake.streaming.events import STUDENT_PAYLOAD_SCHEMA, decode_payloads, encode_rows
from tests.conftest import normalized


@pytest.fixture(scope="module")
def batch_decoded(spark, sf001):
    return normalized(decode_payloads(read_source(spark, sf001, "alunos_eventos")).collect())


def test_decode_keeps_every_record_and_maps_nan_to_null(spark):
    # Made-up payloads: a NaN score, an explicit null, a missing and an extra field.
    rows = [
        ('{"ano": 2023, "id_aluno": "a", "proficiencia": NaN, "rede": null}',),
        ('{"ano": 2024, "id_aluno": "a", "extra": 1, "id_turma": "t1"}',),
        ('{"ano": 2024, "id_aluno": "a", "extra": 1, "id_turma": "t1"}',),
    ]
    out = decode_payloads(spark.createDataFrame(rows, "data string")).collect()
    assert len(out) == 3
    assert out[0]["proficiencia"] is None and out[0]["rede"] is None
    assert out[1]["id_turma"] == "t1" and out[1]["respostas"] is None


def test_malformed_payload_fails(spark):
    # Made-up broken payload.
    df = spark.createDataFrame([('{"ano": 2024, "id_aluno": ',)], "data string")
    with pytest.raises(Exception):
        decode_payloads(df).collect()


def test_encode_then_decode_round_trips(spark, sf0001):
    students = read_source(spark, sf0001, "alunos")
    events = encode_rows(students, "id_municipio")
    schema = STUDENT_PAYLOAD_SCHEMA
    back = decode_payloads(events, schema).select(*students.columns)
    assert normalized(back.collect()) == normalized(students.collect())
    first = json.loads(events.first()["data"])
    assert set(first) == set(students.columns)


def test_stream_landing_equals_batch_decode(spark, sf001, batch_decoded):
    assert normalized(bronze.stream_students_to_bronze(spark, sf001).collect()) == batch_decoded


def test_bounded_batches_same_rows(spark, sf001, batch_decoded):
    assert normalized(bronze.stream_bounded_batches(spark, sf001).collect()) == batch_decoded


def test_resume_after_stop_same_rows(spark, sf001, batch_decoded):
    assert normalized(bronze.stream_resume_after_stop(spark, sf001).collect()) == batch_decoded


def test_full_reload_same_rows(spark, sf001, batch_decoded):
    assert normalized(bronze.bronze_students_full_reload(spark, sf001).collect()) == batch_decoded


def test_progress_report_laws(spark, sf001, batch_decoded):
    rows = sorted(bronze.stream_progress_report(spark, sf001).collect())
    assert rows, "no micro-batch recorded"
    assert all(1 <= r["num_input_rows"] <= 1000 for r in rows)
    totals = [r["running_total"] for r in rows]
    assert totals == sorted(set(totals))
    assert totals[-1] == len(batch_decoded)


LANDINGS = {
    "plain": bronze.stream_students_to_bronze, "bounded": bronze.stream_bounded_batches,
    "progress": bronze.stream_progress_report, "resumed": bronze.stream_resume_after_stop,
    "reload": bronze.bronze_students_full_reload,
}


@pytest.fixture
def growing_log(spark, sf0001, tmp_path):
    """A copy of the log as a folder, a neighbour with a similar name, and a way to add ten records."""
    log = read_source(spark, sf0001, "alunos_eventos")
    folder = tmp_path / "alunos_eventos.parquet"
    log.write.parquet(str(folder))
    log.write.parquet(str(tmp_path / "alunos_eventos.parquet_old"))

    def grow():
        log.limit(10).write.mode("append").parquet(str(folder))

    return str(tmp_path), log.count(), grow


@pytest.mark.parametrize("first", sorted(LANDINGS))
def test_landings_share_a_lasting_lake(spark, growing_log, first):
    source, records, grow = growing_log
    lake = Lake.under(f"{source}/lake")
    landed = lambda: read_table(spark, bronze.raw_student_table(lake)).count()
    for _ in range(2):
        LANDINGS[first](spark, source, lake)
        assert landed() == records
    for name in ("reload", "plain"):
        LANDINGS[name](spark, source, lake)
        assert landed() == records
    grow()
    LANDINGS["plain"](spark, source, lake)
    assert landed() == records + 10
    LANDINGS[first](spark, source, lake)
    assert landed() == records + 10
    assert read_table(spark, bronze.raw_student_table(lake)).columns == STUDENT_PAYLOAD_SCHEMA.fieldNames()


def test_a_malformed_payload_leaves_the_landed_table(spark, growing_log):
    source, records, _ = growing_log
    lake = Lake.under(f"{source}/lake")
    bronze.stream_students_to_bronze(spark, source, lake)
    # A made-up record that is not valid JSON.
    broken = read_source(spark, source, "alunos_eventos").limit(1).withColumn("data", F.lit("{"))
    broken.write.mode("append").parquet(f"{source}/alunos_eventos.parquet")
    for landing in (bronze.stream_students_to_bronze, bronze.bronze_students_full_reload):
        with pytest.raises(Exception):
            landing(spark, source, lake)
        assert read_table(spark, bronze.raw_student_table(lake)).count() == records


def test_an_empty_log_gives_an_empty_table(spark, growing_log, tmp_path):
    source, _, _ = growing_log
    empty = tmp_path / "empty"
    read_source(spark, source, "alunos_eventos").limit(0).write.parquet(str(empty / "alunos_eventos.parquet"))
    for name in ("plain", "bounded", "resumed"):
        assert LANDINGS[name](spark, str(empty), Lake.under(str(empty / name))).count() == 0


def test_small_batches_are_dealt_to_all_streams(spark, sf001, tmp_path):
    streams = bronze.segmented_log_streams(spark, sf001, Lake.under(str(tmp_path)), 500, 4)
    files = [len(list(tmp_path.glob(f"**/stream={i}/*.parquet"))) for i in range(len(streams))]
    assert min(files) > 0 and max(files) - min(files) <= 2
