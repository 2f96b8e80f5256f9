"""The whole lake in one run: every table's outcome, and failures that stop only their dependents."""

from __future__ import annotations

from litlake.plans import medallion
from litlake.sources.lake import Lake
from tests.conftest import duck


def test_end_to_end_outcomes(spark, sf0001, tmp_path):
    outcome = {t: (s, n) for t, s, n in medallion.medallion_end_to_end(spark, sf0001, Lake.under(str(tmp_path))).collect()}
    con = duck(sf0001)

    def rows(table: str) -> int:
        return con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]

    assert outcome["bronze/avaliacao_alfabetizacao/municipio"] == ("written", rows("municipio"))
    assert outcome["bronze/diretorios/municipio"] == ("written", rows("diretorio_municipio"))
    assert outcome["bronze/alunos"] == ("written", rows("alunos_eventos"))
    assert outcome["silver/uf"] == ("written", rows("uf"))
    for goal in ("meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio"):
        assert outcome[f"silver/{goal}"] == ("written", rows(goal))
    # The student log carries re-sent events, so the clean student job refuses it;
    # the analytic tables do not read students and are still written.
    assert outcome["silver/alunos"] == ("failed", None)
    assert outcome["gold/meta_resultado"][0] == "written"
    assert outcome["gold/indicador_municipio"][0] == "written"
    assert outcome["gold/evolucao_uf"][0] == "written"
    assert len(outcome) == 7 + 1 + 6 + 3
    view = spark.table("meta_resultado")
    assert view.where("ano = 2024").count() > 0 and dict(view.dtypes)["ano"] == "bigint"


def test_failed_input_skips_dependents(spark, sf0001, tmp_path):
    # A made-up source folder whose municipal results are missing.
    source = tmp_path / "src"
    source.mkdir()
    for name in ("dicionario", "uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf",
                 "meta_alfabetizacao_municipio", "diretorio_municipio", "alunos_eventos"):
        (source / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    outcome = {t: s for t, s, _ in medallion.medallion_end_to_end(spark, str(source), Lake.under(str(tmp_path / "lake"))).collect()}
    assert outcome["bronze/avaliacao_alfabetizacao/municipio"] == "failed"
    # Sources after the failed one are not copied.
    assert outcome["bronze/diretorios/municipio"] == "failed"
    assert outcome["silver/municipio"] == "skipped"
    assert outcome["gold/meta_resultado"] == "skipped"
    assert outcome["gold/evolucao_uf"] == "skipped"
    assert outcome["silver/uf"] == "written"


def test_a_refresh_keeps_the_tables_of_failing_jobs(spark, sf0001, tmp_path):
    lake = Lake.under(str(tmp_path / "lake"))
    first = medallion.refresh_lake(spark, sf0001, lake).collect()
    assert {r["status"] for r in first} == {"replaced"} and {r["rows_before"] for r in first} == {None}
    # A made-up delivery in which one municipal result comes twice.
    source = tmp_path / "src"
    source.mkdir()
    for name in ("dicionario", "uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "diretorio_municipio"):
        (source / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    results = spark.read.parquet(f"{sf0001}/municipio.parquet")
    results.union(results.limit(1)).write.parquet(str(source / "municipio.parquet"))
    second = {(r["layer"], r["table_name"]): r for r in medallion.refresh_lake(spark, str(source), lake).collect()}
    kept = {place for place, r in second.items() if r["status"] == "kept"}
    assert kept == {("silver", "municipio"), ("gold", "meta_resultado"), ("gold", "indicador_municipio"), ("gold", "evolucao_uf")}
    assert all(second[place]["rows"] == second[place]["rows_before"] for place in kept)
    assert second["bronze", "municipio"]["rows"] == second["bronze", "municipio"]["rows_before"] + 1
