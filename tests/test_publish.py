"""Publishing students as keyed events, and promoting landed students to the clean layer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from litlake.operators.quality import DuplicateKeyError, key_profile
from litlake.plans import bronze, silver
from litlake.plans.domain import STUDENT_KEY
from litlake.sources.catalog import read_source
from litlake.sources.lake import Lake
from litlake.sources.tables import read_table
from litlake.streaming.events import decode_payloads, publish_events
from tests.conftest import duck, normalized


def _decoded(df, schema):
    return df.select(F.from_json("data", schema, {"allowNonNumericNumbers": "true"}).alias("r")).select("r.*")


def test_published_events_decode_to_every_student(spark, sf0001):
    students = read_source(spark, sf0001, "alunos")
    events = bronze.publish_student_events(spark, sf0001)
    assert events.columns == ["partition_key", "data"]
    assert normalized(_decoded(events, students.schema).collect()) == normalized(students.collect())
    keyed = events.select("partition_key").collect()
    assert sorted(r[0] for r in keyed) == sorted(r[0] for r in students.select("id_municipio").collect())


def test_equal_keys_share_a_shard(spark, sf0001, tmp_path):
    students = read_source(spark, sf0001, "alunos")
    uri = str(tmp_path / "log")
    publish_events(students, "id_municipio", uri, shards=3)
    per_key = spark.read.parquet(uri).groupBy("partition_key").agg(F.count_distinct("shard_id").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_sample_is_the_first_students(spark, sf0001):
    students = read_source(spark, sf0001, "alunos")
    events = bronze.publish_student_sample(spark, sf0001)
    want = duck(sf0001).execute(
        f"SELECT * FROM alunos ORDER BY id_aluno, ano LIMIT {bronze.SAMPLE_STUDENTS}"
    ).fetchall()
    assert normalized(_decoded(events, students.schema).collect()) == normalized(want)


def test_clean_students_refuse_repeated_events(spark, sf0001):
    surplus = key_profile(decode_payloads(read_source(spark, sf0001, "alunos_eventos")), STUDENT_KEY).first()["surplus"]
    assert surplus > 0
    with pytest.raises(DuplicateKeyError) as err:
        silver.silver_students(spark, sf0001)
    assert err.value.surplus == surplus


def test_clean_students_add_the_state(spark, sf0001, tmp_path):
    raw = decode_payloads(read_source(spark, sf0001, "alunos_eventos")).dropDuplicates(list(STUDENT_KEY))
    directory = read_source(spark, sf0001, "diretorio_municipio")
    lake = Lake.under(str(tmp_path))
    report = silver.promote_students(raw, directory, lake)
    got = read_table(spark, lake.clean("alunos"))
    assert got.columns == raw.columns + ["sigla_uf"]
    want = raw.join(directory.select("id_municipio", "sigla_uf"), "id_municipio", "left")
    assert got.count() == want.count() == report["rows"]
    assert report["rows_without_state"] == got.where(F.col("sigla_uf").isNull()).count()
    assert os.path.isdir(lake.clean("alunos"))
