"""Deliveries into a lasting lake: changes, successive student logs, and events set aside."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from litlake.operators.changes import table_changes
from litlake.plans import bronze, delivery, live
from litlake.plans.delivery import deliver_students, reload_students, replace_municipal_results
from litlake.plans.quarantine import QUARANTINE, checked_payloads, promote_sound_students
from litlake.sources.catalog import BATCH_SOURCES, read_source
from litlake.sources.lake import Lake
from litlake.sources.tables import commit_number, current, publish, read_table, replace_table, stage
from litlake.streaming.events import LOG_SCHEMA, read_log_stream
from litlake.streaming.merging import KeyedMerge, replaced_rows
from tests.conftest import assert_same_rows, normalized

NAN = float("nan")


def test_changes_name_every_difference(spark):
    schema = "k string, a double, b double"
    old = spark.createDataFrame([("same", 1.0, NAN), ("gone", 1.0, 1.0), (None, 1.0, None), ("x", None, 2.0)], schema)
    new = spark.createDataFrame([("same", 1.0, None), ("new", 1.0, 1.0), (None, 2.0, 3.0), ("x", 0.0, 2.0)], schema)
    got = table_changes(old, new, ["k"]).collect()
    assert normalized(got) == normalized([
        ("gone", "removed", None, None, None), ("new", "added", None, None, None),
        (None, "changed", "a", 1.0, 2.0), (None, "changed", "b", None, 3.0), ("x", "changed", "a", None, 0.0),
    ])
    assert table_changes(old.limit(0), old.limit(0), ["k"]).count() == 0


def test_a_repeated_key_leaves_copy_and_report_alone(spark, sf0001, tmp_path):
    lake, results = Lake.under(str(tmp_path)), read_source(spark, sf0001, "municipio")
    copy = lake.raw(next(s for s in BATCH_SOURCES if s.name == "municipio"))
    replace_table(results, copy)
    with pytest.raises(Exception, match="repeat key"):
        replace_municipal_results(results.unionByName(results.limit(1)), lake)
    assert commit_number(spark, copy) == 1
    assert replace_municipal_results(results, lake).count() == 0


def test_deliveries_and_a_reload_add_up_to_one_run(spark, sf0001, tmp_path):
    lake, log = Lake.under(str(tmp_path / "lake")), str(tmp_path / "alunos_eventos.parquet")
    events, directory = (read_source(spark, sf0001, name) for name in ("alunos_eventos", "diretorio_municipio"))
    events.limit(3).write.parquet(f"{log}_old")  # a neighbour that no run may read
    middle = events.select(F.median(F.unix_micros("arrival_ts"))).first()[0]
    early = F.unix_micros("arrival_ts") < middle
    events.where(early).write.parquet(log)
    first = deliver_students(spark, str(tmp_path), directory, lake, "first").first()
    assert first.read_records == first.raw_rows == events.where(early).count() and first.updated_rows == 0
    clean = current(spark, lake.clean("alunos"))
    assert reload_students(spark, str(tmp_path), lake, "reload").first()[1:] == (first.raw_rows, first.raw_rows, first.clean_rows, 0)
    assert current(spark, lake.clean("alunos")) == clean
    events.where(~early).write.mode("append").parquet(log)
    last = deliver_students(spark, str(tmp_path), directory, lake, "last").first()
    assert last.read_records == events.where(~early).count() and last.raw_rows == events.count()
    keys = lambda rows: live.decoded_log(rows).select("id_aluno", "ano").distinct()
    assert last.updated_rows == keys(events.where(early)).intersect(keys(events.where(~early))).count() > 0
    numbers = [commit_number(spark, uri) for uri in (bronze.raw_student_table(lake), lake.clean("alunos"))]
    again = deliver_students(spark, str(tmp_path), directory, lake, "again").first()
    assert again[1:] == (0, last.raw_rows, last.clean_rows, 0)
    assert numbers == [commit_number(spark, uri) for uri in (bronze.raw_student_table(lake), lake.clean("alunos"))]
    assert_same_rows(live.read_merged_students(spark, lake.clean("alunos")), live.STUDENTS_UPSERT_SQL, sf0001)
    whole = normalized(bronze.stream_students_to_bronze(spark, sf0001).collect())
    assert normalized(read_table(spark, bronze.raw_student_table(lake)).collect()) == whole


@pytest.mark.parametrize("earlier_layout", [False, True])
def test_replaced_rows_are_counted_without_joining_the_tables(spark, tmp_path, monkeypatch, earlier_layout):
    uri, log, schema = str(tmp_path / "table"), str(tmp_path / "log"), "k string, at long, v string"

    def merge(*batches):
        for batch in batches:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(log)
        stream = read_log_stream(spark, log, schema=schema, max_files_per_trigger=1)
        KeyedMerge(spark, uri, log, ["k"], [F.col("at")], ["k", "at", "v"], buckets=2).drain(stream)
        return current(spark, uri)

    before = merge([("a", 1, "a1"), ("b", 5, "b5"), ("c", 1, "c1"), (None, 1, "n1"), ("d", 1, "d1")])
    if earlier_layout:
        old = stage(read_table(spark, uri).drop("merge_batch"), uri, partition_by="bucket")
        publish(spark, {uri: replace(old, notes=before.notes)})
        before = current(spark, uri)
    # Replaced twice; too old; sent again; replaced without a key; new and then replaced.
    after = merge([("a", 2, "a2"), ("b", 4, "b4"), ("c", 1, "c1"), (None, 2, "n2"), ("e", 1, "e1")], [("a", 3, "a3"), ("e", 2, "e2")])
    monkeypatch.setattr(type(spark.range(0)), "join", None)
    assert replaced_rows(spark, uri, before, after, ["k"]) == 2
    assert replaced_rows(spark, uri, after, after, ["k"]) == 0
    rows = {(r.k, r.v) for r in read_table(spark, uri).collect()}
    assert rows == {("a", "a3"), ("b", "b5"), ("c", "c1"), (None, "n2"), ("d", "d1"), ("e", "e2")}


def test_a_delivery_reports_the_raw_rows_without_reading_them(spark, sf0001, tmp_path, monkeypatch):
    lake, directory, opened = Lake.under(str(tmp_path)), read_source(spark, sf0001, "diretorio_municipio"), []
    monkeypatch.setattr(delivery, "read_table", lambda session, uri: opened.append(uri) or read_table(session, uri))
    report = deliver_students(spark, sf0001, directory, lake, "first").first()
    assert opened == [lake.clean("alunos")]
    assert report.raw_rows == read_table(spark, bronze.raw_student_table(lake)).count()


# Payloads made up for the test, and whether they are one object with values of the declared kinds.
PAYLOADS = {
    '{"ano": 2024, "id_aluno": "a", "proficiencia": NaN}': True,
    ' {"ano": null, "id_aluno": "a", "peso_aluno": 1, "other": {"x": [1]}} ': True,
    '{"ano": NaN, "proficiencia": 1.5e2}': True,
    "{}": True,
    "": False,
    None: False,
    "null": False,
    "[]": False,
    "7": False,
    '{"ano": 2024': False,
    '{"ano": 2024} x': False,
    '{"ano": 2024}{"ano": 2025}': False,
    '{"ano": 2024}, {"ano": 2025}': False,
    '{"ano": 2024}] x': False,
    '{"ano": 2024}} x': False,
    '{"ano": 2024}, "more": {}': False,
    '{"ano": "2024"}': False,
    '{"ano": 2024.0}': False,
    '{"ano": 2e3}': False,
    '{"ano": 99999999999999999999}': False,
    '{"ano": true}': False,
    '{"id_aluno": 5}': False,
    '{"id_aluno": {"x": 1}}': False,
    '{"proficiencia": "700"}': False,
    '{"proficiencia": Infinity}': False,
}


def _log(spark, payloads):
    start = datetime(2025, 3, 3)
    rows = [("s", str(i), start + timedelta(minutes=i), "k", data) for i, data in enumerate(payloads)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_malformed_payloads_are_told(spark):
    got = {r["data"]: r["well_formed"] for r in checked_payloads(_log(spark, PAYLOADS)).collect()}
    assert got == PAYLOADS


def test_clean_and_set_aside_events_add_up(spark, sf0001, tmp_path):
    lake = Lake.under(str(tmp_path))
    events, directory = (read_source(spark, sf0001, name) for name in ("alunos_eventos", "diretorio_municipio"))
    bad = _log(spark, [data for data, fits in PAYLOADS.items() if not fits])
    log = events.unionByName(bad).unionByName(bad.limit(2))
    for _ in range(2):
        promote_sound_students(log, directory, lake)
        clean, aside = read_table(spark, lake.clean("alunos")), read_table(spark, lake.clean(QUARANTINE))
        assert clean.count() + aside.count() == log.count()
        assert aside.where("reason = 'malformed'").count() == bad.count() + 2
        once = normalized(live.stream_dedup_students(spark, sf0001).collect())
        assert normalized(clean.drop("sigla_uf").collect()) == once
    found = {r.finding: r.value for r in read_table(spark, lake.findings).collect()}
    assert found["malformed_events"] == bad.count() + 2 and found["rows_without_state"] == clean.where("sigla_uf IS NULL").count()


def test_an_empty_log_gives_two_empty_tables(spark, sf0001, tmp_path):
    lake = Lake.under(str(tmp_path))
    promote_sound_students(_log(spark, PAYLOADS).limit(0), read_source(spark, sf0001, "diretorio_municipio"), lake)
    assert read_table(spark, lake.clean("alunos")).count() == read_table(spark, lake.clean(QUARANTINE)).count() == 0
