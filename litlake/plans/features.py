"""The table from which models of municipal literacy learn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.operators.joins import enrich_unique
from litlake.plans.domain import Sources
from litlake.plans.gold import GOAL_ATTAINMENT_SQL, STATE_TREND_SQL, gold_goal_attainment, state_trend
from litlake.plans.profiling import with_coordinates
from litlake.sources.lake import Lake
from litlake.sources.tables import read_table, replace_table

FEATURES = "atributos_municipio"
TERRITORY = ["nome_regiao", "capital", "lon", "lat"]


def municipal_features(attained: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per municipality and year: indicator, its past and next value, state mean and territory."""
    by_year = Window.partitionBy("id_municipio").orderBy("ano")
    beside = lambda years: F.first("indicador").over(by_year.rangeBetween(years, years))
    towns = attained.groupBy("id_municipio", "ano").agg(F.avg("indicador_alfabetizacao").alias("indicador"), F.max("sigla_uf").alias("sigla_uf"))
    towns = towns.select("id_municipio", "ano", "indicador", beside(-1).alias("previous"), beside(1).alias("target"), "sigla_uf")
    towns = towns.join(state_trend(attained).withColumnRenamed("indicador_alfabetizacao", "state_mean"), ["sigla_uf", "ano"], "left")
    placed = with_coordinates(directory).withColumn("capital", F.col("capital_uf") == 1)
    return enrich_unique(towns, placed, "id_municipio", TERRITORY).select(
        "id_municipio", "ano", "indicador", "previous", "target", "sigla_uf", "state_mean", *TERRITORY
    )


def model_feature_table(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the feature table from the attainment table of the same lake."""
    lake = lake or Lake.fresh(spark, "features")
    attained = gold_goal_attainment(spark, source_dir, lake)
    replace_table(municipal_features(attained, Sources(spark, source_dir).diretorio_municipio), lake.analytic(FEATURES))
    return read_table(spark, lake.analytic(FEATURES))


# Reference SQL (DuckDB dialect).
_POINT = "TRY_CAST(regexp_extract(d.centroide, '^POINT *\\((-?[0-9]+(?:\\.[0-9]+)?) +(-?[0-9]+(?:\\.[0-9]+)?)\\)$', {}) AS DOUBLE)"
FEATURES_SQL = f"""
WITH t AS (
    SELECT id_municipio, ano, avg(indicador_alfabetizacao) AS indicador, max(sigla_uf) AS sigla_uf FROM ({GOAL_ATTAINMENT_SQL}) a GROUP BY ALL
)
SELECT t.id_municipio, t.ano, t.indicador, p.indicador AS previous, n.indicador AS target, t.sigla_uf, s.indicador_alfabetizacao AS state_mean,
       d.nome_regiao, d.capital_uf = 1 AS capital, {_POINT.format(1)} AS lon, {_POINT.format(2)} AS lat
FROM t LEFT JOIN t p ON p.id_municipio = t.id_municipio AND p.ano = t.ano - 1
LEFT JOIN t n ON n.id_municipio = t.id_municipio AND n.ano = t.ano + 1
LEFT JOIN ({STATE_TREND_SQL}) s ON s.sigla_uf = t.sigla_uf AND s.ano = t.ano
LEFT JOIN diretorio_municipio d ON d.id_municipio = t.id_municipio
"""
