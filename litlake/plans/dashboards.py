"""Tables that dashboards read as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.operators.joins import enrich_unique
from litlake.plans.domain import Sources
from litlake.plans.students import literacy_rate, student_partials
from litlake.sources.lake import Lake
from litlake.sources.tables import read_table, replace_table

LITERACY_SUMMARY = "resumo_alfabetizacao"
PLACE = ["nome_regiao", "sigla_uf", "id_municipio"]
LEVELS = ("country", "region", "state", "municipality")
ALL_NETWORKS = "all"


def literacy_summary(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Student counts and weighted literacy rate per level of place, year and network.

    Students are first summed up per municipality. Grouping sets then add up these few
    rows for every level, and tell a place without a name from a subtotal.
    """
    towns = enrich_unique(student_partials(students, ["id_municipio", "ano", "rede"]), directory, "id_municipio", ["nome_regiao", "sigla_uf"])
    columns = [*PLACE, "ano", "rede"]
    sets = [[*PLACE[:depth], "ano", *network] for depth in range(len(LEVELS)) for network in ([], ["rede"])]
    depth = len(PLACE) - sum((F.grouping(c) for c in PLACE), F.lit(0))
    summed = towns.groupingSets([[F.col(c) for c in group] for group in sets], *[F.col(c) for c in columns]).agg(
        F.element_at(F.array(*[F.lit(level) for level in LEVELS]), (depth + 1).cast("int")).alias("level"),
        F.grouping("rede").alias("all_networks"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("students", "assessed", "literate")],
        *[F.sum(c).alias(c) for c in ("w_assessed", "w_literate")],
    )
    network = F.when(F.col("all_networks") == 1, ALL_NETWORKS).otherwise(F.col("rede")).alias("rede")
    return summed.select("level", *PLACE, "ano", network, "students", "assessed", "literate", literacy_rate().alias("rate"))


def dashboard_literacy_summary(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the summary for the country, each region, state and municipality, partitioned by year."""
    src, lake = Sources(spark, source_dir), lake or Lake.fresh(spark, "dashboard")
    replace_table(literacy_summary(src.alunos, src.diretorio_municipio), lake.analytic(LITERACY_SUMMARY), partition_by="ano")
    return read_table(spark, lake.analytic(LITERACY_SUMMARY))


# Reference SQL (DuckDB dialect): one query per level and kind of network.
def _level_sql(depth: int, network: str) -> str:
    place = ", ".join(c if i < depth else f"NULL AS {c}" for i, c in enumerate(PLACE))
    keys = ", ".join([*PLACE[:depth], "ano", *(["rede"] if network == "rede" else [])])
    return f"""SELECT '{LEVELS[depth]}' AS level, {place}, ano, {network} AS rede, count(*)::BIGINT AS students, count(x)::BIGINT AS assessed,
       count(*) FILTER (WHERE x >= 743)::BIGINT AS literate,
       CASE WHEN sum(w) FILTER (WHERE x IS NOT NULL) <> 0
            THEN 100.0 * coalesce(sum(w) FILTER (WHERE x >= 743), 0) / sum(w) FILTER (WHERE x IS NOT NULL) END AS rate
FROM s GROUP BY {keys}"""


LITERACY_SUMMARY_SQL = """
WITH s AS (
    SELECT d.nome_regiao, d.sigla_uf, a.id_municipio, a.ano, a.rede, a.peso_aluno AS w,
           CASE WHEN isnan(a.proficiencia) THEN NULL ELSE a.proficiencia END AS x
    FROM alunos a LEFT JOIN diretorio_municipio d USING (id_municipio)
)
""" + "\nUNION ALL\n".join(_level_sql(depth, network) for depth in range(len(LEVELS)) for network in ("rede", f"'{ALL_NETWORKS}'"))
