"""How well simple forecasts would have predicted past municipal literacy rates.

Each year is forecast from earlier years only. The errors are the bar that a trained
model has to clear before it is worth running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.functions.columns import nan_to_null
from litlake.operators.joins import enrich_unique
from litlake.plans.domain import PUBLIC_NETWORK_MUNICIPAL, Sources


def with_earlier_rates(rates: DataFrame) -> DataFrame:
    """Add what is known before each year: the rates one and two years back, and the line through all earlier ones.

    Every column is null where there are too few earlier years. One shuffle by
    municipality serves all of them.
    """
    by_year = Window.partitionBy("id_municipio").orderBy("ano")
    back = lambda years: F.max("rate").over(by_year.rangeBetween(-years, -years))
    earlier = by_year.rangeBetween(Window.unboundedPreceding, -1)
    slope, start = (f(F.col("rate"), F.col("ano")).over(earlier) for f in (F.regr_slope, F.regr_intercept))
    return rates.withColumns({"last": back(1), "before_last": back(2), "line": start + slope * F.col("ano")})


def forecast_errors(rates: DataFrame) -> DataFrame:
    """Errors of three forecasts per year, for (id_municipio, sigla_uf, ano, rate) rows with one rate a year.

    A municipality counts in a year if it has rates in that year and the two before.
    """
    known = with_earlier_rates(rates)
    # A state's change up to a year is used to forecast the next one. All its
    # municipalities count here, also those without a rate in the year forecast.
    changes = known.where("last IS NOT NULL").groupBy(
        F.col("sigla_uf").alias("state"), (F.col("ano") + 1).alias("next_year")
    ).agg(F.avg(F.col("rate") - F.col("last")).alias("change"))
    same = F.col("sigla_uf").eqNullSafe(F.col("state")) & (F.col("ano") == F.col("next_year"))
    tried = known.where("last IS NOT NULL AND before_last IS NOT NULL").join(changes, same, "left")
    methods = {"last_value": F.col("last"), "straight_line": F.col("line"), "state_change": F.col("last") + F.col("change")}
    errors = F.array(*[F.struct(F.lit(name).alias("method"), (value - F.col("rate")).alias("error")) for name, value in methods.items()])
    return tried.select("ano", F.inline(errors)).groupBy("ano", "method").agg(
        F.count("*").cast("bigint").alias("municipalities"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_absolute_error"),
    )


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the simple forecasts of public-network rates, per year and method."""
    src = Sources(spark, source_dir)
    rate = nan_to_null(F.col("taxa_alfabetizacao")).alias("rate")
    rates = src.municipio.where(F.col("rede") == PUBLIC_NETWORK_MUNICIPAL).select("id_municipio", "ano", rate)
    return forecast_errors(enrich_unique(rates.where("rate IS NOT NULL"), src.diretorio_municipio, "id_municipio", ["sigla_uf"]))


# Reference SQL (DuckDB dialect).
BACKTEST_SQL = f"""
WITH r AS (
    SELECT m.id_municipio, m.ano, m.taxa_alfabetizacao AS rate, d.sigla_uf
    FROM municipio m LEFT JOIN diretorio_municipio d USING (id_municipio)
    WHERE m.rede = '{PUBLIC_NETWORK_MUNICIPAL}' AND m.taxa_alfabetizacao IS NOT NULL AND NOT isnan(m.taxa_alfabetizacao)
), changes AS (
    SELECT b.sigla_uf, b.ano + 1 AS ano, avg(b.rate - a.rate) AS change
    FROM r a JOIN r b ON a.id_municipio = b.id_municipio AND a.ano = b.ano - 1 GROUP BY ALL
), tried AS (
    SELECT r.ano, r.rate, p.rate AS last, p.rate + c.change AS by_state,
           (SELECT regr_intercept(e.rate, e.ano) + regr_slope(e.rate, e.ano) * r.ano FROM r e
            WHERE e.id_municipio = r.id_municipio AND e.ano < r.ano) AS line
    FROM r JOIN r p ON p.id_municipio = r.id_municipio AND p.ano = r.ano - 1
    JOIN r q ON q.id_municipio = r.id_municipio AND q.ano = r.ano - 2
    JOIN changes c ON c.sigla_uf IS NOT DISTINCT FROM r.sigla_uf AND c.ano = r.ano
), errors AS (
    SELECT ano, 'last_value' AS method, last - rate AS error FROM tried
    UNION ALL SELECT ano, 'straight_line', line - rate FROM tried
    UNION ALL SELECT ano, 'state_change', by_state - rate FROM tried
)
SELECT ano, method, count(*)::BIGINT AS municipalities, avg(error) AS mean_error, avg(abs(error)) AS mean_absolute_error
FROM errors GROUP BY ano, method
"""
