"""Versioned tables, and jobs that replace them in a lasting lake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litlake.plans import gold, silver
from litlake.sources.lake import Lake
from litlake.sources.tables import (
    MissingTableError,
    current,
    publish,
    read_commit,
    read_table,
    replace_partition,
    replace_table,
    stage,
)
from tests.conftest import duck


def values(spark, uri):
    return sorted(tuple(row) for row in read_table(spark, uri).collect())


def test_a_table_is_replaced_whole_and_may_read_itself(spark, tmp_path):
    uri = str(tmp_path / "t")
    with pytest.raises(MissingTableError):
        read_table(spark, uri)
    replace_table(spark.range(5), uri)
    replace_table(read_table(spark, uri).where("id > 2"), uri)
    assert values(spark, uri) == [(3,), (4,)]
    commit = current(spark, uri)
    assert [read_commit(spark, uri, commit).columns for _ in range(2)] == [["id"], ["id"]] and commit.schema.names == ["id"] and len(commit.schema.fields) == 1
    replace_table(spark.range(0), uri)
    assert values(spark, uri) == []


def test_a_run_that_stops_before_its_commit_leaves_the_old_table(spark, tmp_path):
    uri = str(tmp_path / "t")
    replace_table(spark.range(4), uri)
    staged = stage(spark.range(9), uri)
    assert len(values(spark, uri)) == 4
    publish(spark, {uri: staged})
    assert len(values(spark, uri)) == 9


def test_failed_write_keeps_the_table_and_leaves_no_files(spark, tmp_path):
    uri = tmp_path / "t"
    replace_table(spark.range(4), str(uri))
    before = sorted(p.name for p in uri.iterdir())
    # A made-up payload that is not valid JSON makes the write fail.
    bad = spark.createDataFrame([("{",)], "data string").select(F.from_json("data", "a int", {"mode": "FAILFAST"}).alias("r"))
    with pytest.raises(Exception):
        replace_table(bad, str(uri))
    assert len(values(spark, str(uri))) == 4 and sorted(p.name for p in uri.iterdir()) == before


def test_tables_committed_together_change_together(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for uri in (a, b):
        replace_table(spark.range(1), uri)
    publish(spark, {a: stage(spark.range(2), a), b: stage(spark.range(2), b)})
    assert len(values(spark, a)) == len(values(spark, b)) == 2
    publish(spark, {a: stage(spark.range(3), a), b: stage(spark.range(3), b)})
    # Without the file that completes it, a joint commit is void in both tables.
    newest = max((tmp_path / "a" / "_commits").glob("*.together"), key=lambda p: p.stat().st_mtime_ns)
    assert current(spark, a).together == current(spark, b).together == str(newest)
    newest.unlink()
    assert len(values(spark, a)) == len(values(spark, b)) == 2


def test_a_year_is_replaced_alone_and_can_become_empty(spark, tmp_path):
    uri = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 2023), (2, 2024), (3, 2025), (4, None)], "v int, ano long")
    replace_table(rows, uri, partition_by="ano")
    untouched = [folder for folder in current(spark, uri).folders if "2023" in folder]
    replace_partition(spark.createDataFrame([(9, 2024), (8, 2023)], rows.schema), uri, "ano", 2024)
    replace_partition(rows.where("ano = 2023"), uri, "ano", 2025)
    assert {tuple(r) for r in read_table(spark, uri).collect()} == {(1, 2023), (9, 2024), (4, None)}
    assert [folder for folder in current(spark, uri).folders if "2023" in folder] == untouched
    assert read_table(spark, uri).schema["ano"].dataType.simpleString() == "bigint"


def test_a_year_filter_reads_only_that_year(spark, sf0001, tmp_path):
    one_year = gold.gold_goal_attainment(spark, sf0001, lake=Lake.under(str(tmp_path))).where("ano = 2024")
    read = {name.split("ano=")[1][:4] for name in one_year.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {"2024"}
    assert "PartitionFilters: [isnotnull(ano" in one_year._jdf.queryExecution().toString()


def test_a_second_run_replaces_tables_and_findings(spark, sf0001, tmp_path):
    lake = Lake.under(str(tmp_path))
    for _ in range(2):
        clean = silver.silver_municipality(spark, sf0001, lake)
        attained = gold.gold_goal_attainment(spark, sf0001, lake=lake)
    one = duck(sf0001).execute
    assert clean.count() == one("SELECT count(*) FROM municipio").fetchone()[0]
    assert attained.count() == one("SELECT count(*) FROM meta_alfabetizacao_municipio").fetchone()[0]
    found = {(r["job"], r["finding"]): r["value"] for r in read_table(spark, lake.findings).collect()}
    rows, codes = one("SELECT count(*), count(DISTINCT id_municipio) FROM diretorio_municipio").fetchone()
    assert found == {
        ("silver_municipality", "directory_rows"): rows, ("silver_municipality", "directory_codes"): codes,
        ("silver_municipality", "rows_without_state"): clean.where("sigla_uf IS NULL").count(),
        ("silver_municipality", "surplus_keys"): 0,
        ("gold_goal_attainment", "unmapped_labels"): one(
            "SELECT count(*) FROM meta_alfabetizacao_municipio WHERE coalesce(rede, '') NOT IN ('Municipal', 'Pública')"
        ).fetchone()[0],
    }


def test_lookup_profile_counts_the_joined_rows(spark):
    # Made-up codes: one twice in the directory, one unknown, one null on both sides, one without a state.
    fact = spark.createDataFrame([(1, "a"), (1, "a"), (2, "twice"), (3, "none"), (4, None), (5, "empty")], "k int, id_municipio string")
    directory = spark.createDataFrame(
        [("a", "SP"), ("twice", "RJ"), ("twice", None), (None, "AC"), ("empty", None), ("unused", "MG")], "id_municipio string, sigla_uf string"
    )
    joined = silver.add_state(fact, directory)
    found = silver.state_lookup_profile(fact, directory, ["k"])
    assert found == {
        "rows": joined.count(), "surplus_keys": joined.count() - joined.select("k").distinct().count(),
        "rows_without_state": joined.where("sigla_uf IS NULL").count(), "directory_rows": 6, "directory_codes": 4,
    }
    assert silver.state_lookup_profile(fact.where("k > 9"), directory, ["k"])["rows"] == 0


def test_a_goal_year_without_its_column_stops_before_any_write(spark, sf0001, tmp_path):
    goals = spark.read.parquet(f"{sf0001}/meta_alfabetizacao_municipio.parquet").withColumn("ano", F.lit(2031).cast("long"))
    lake = Lake.under(str(tmp_path))
    with pytest.raises(gold.PeriodColumnError, match="2031"):
        gold.inspect_goals(goals, lake)
    assert read_table(spark, lake.findings).count() == 1 and current(spark, lake.analytic(gold.ATTAINMENT)) is None


def test_goal_tables_after_a_failing_one_are_not_written(spark, sf0001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name, _ in silver.GOAL_TABLES}
    tables["meta_alfabetizacao_uf"] = tables["meta_alfabetizacao_uf"].union(tables["meta_alfabetizacao_uf"].limit(3))
    lake = Lake.under(str(tmp_path))
    with pytest.raises(silver.DuplicateKeyError) as refused:
        silver.promote_goals(tables, lake)
    assert refused.value.surplus == 3
    assert [current(spark, lake.clean(name)) is not None for name, _ in silver.GOAL_TABLES] == [True, False, False]
    assert read_table(spark, lake.findings).count() == 3
