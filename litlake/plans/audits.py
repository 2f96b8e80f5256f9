"""One report on everything that the clean-layer and attainment jobs find in their data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from litlake.operators.quality import DuplicateKeyError, PeriodColumnError
from litlake.plans.gold import gold_goal_attainment
from litlake.plans.silver import silver_goals, silver_municipality, silver_state, silver_students
from litlake.sources.lake import Lake
from litlake.sources.tables import read_table

_LOG = logging.getLogger(__name__)

JOBS = (silver_state, silver_goals, silver_municipality, silver_students, gold_goal_attainment)


def lake_audit_report(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Run the jobs and return the lake's findings table: one row per job, table and finding.

    A job that its data fail has stored its findings before, so the report covers it too.
    """
    lake = lake or Lake.fresh(spark, "lake-audit")
    for job in JOBS:
        try:
            job(spark, source_dir, lake=lake)
        except (DuplicateKeyError, PeriodColumnError) as refused:
            _LOG.warning("%s wrote no table: %s", job.__name__, refused)
    return read_table(spark, lake.findings)


# Reference SQL (DuckDB dialect).
_STATE = "LEFT JOIN diretorio_municipio d ON t.id_municipio IS NOT DISTINCT FROM d.id_municipio"
_EVENTS = """(SELECT json_extract_string(data, '$.id_aluno') AS id_aluno, TRY_CAST(json_extract(data, '$.ano') AS BIGINT) AS ano,
              json_extract_string(data, '$.id_municipio') AS id_municipio FROM alunos_eventos)"""


def _surplus_sql(job: str, table: str, keys: str, rows: str) -> str:
    return f"""SELECT '{job}' AS job, '{table}' AS table_name, 'surplus_keys' AS finding,
       coalesce(sum(n - 1), 0)::BIGINT AS value FROM (SELECT count(*) AS n FROM {rows} GROUP BY {keys})"""


LAKE_AUDIT_SQL = "\nUNION ALL\n".join([
    _surplus_sql("silver_state", "uf", "ano, sigla_uf, rede", "uf"),
    _surplus_sql("silver_goals", "meta_alfabetizacao_brasil", "ano, rede", "meta_alfabetizacao_brasil"),
    _surplus_sql("silver_goals", "meta_alfabetizacao_uf", "ano, sigla_uf, rede", "meta_alfabetizacao_uf"),
    _surplus_sql("silver_goals", "meta_alfabetizacao_municipio", "ano, id_municipio, rede", "meta_alfabetizacao_municipio"),
    _surplus_sql("silver_municipality", "municipio", "t.ano, t.id_municipio, t.rede", f"municipio t {_STATE}"),
    _surplus_sql("silver_students", "alunos_eventos", "t.id_aluno, t.ano", f"{_EVENTS} t {_STATE}"),
    f"SELECT 'silver_municipality', 'municipio', 'rows_without_state', count(*)::BIGINT FROM municipio t {_STATE} WHERE d.sigla_uf IS NULL",
    f"SELECT 'silver_students', 'alunos_eventos', 'rows_without_state', count(*)::BIGINT FROM {_EVENTS} t {_STATE} WHERE d.sigla_uf IS NULL",
    "SELECT 'silver_municipality', 'diretorio_municipio', 'directory_rows', count(*)::BIGINT FROM diretorio_municipio",
    "SELECT 'silver_municipality', 'diretorio_municipio', 'directory_codes', count(DISTINCT id_municipio)::BIGINT FROM diretorio_municipio",
    """SELECT 'gold_goal_attainment', 'meta_alfabetizacao_municipio', 'unmapped_labels', count(*)::BIGINT
       FROM meta_alfabetizacao_municipio WHERE coalesce(rede, '') NOT IN ('Municipal', 'Pública')""",
])
