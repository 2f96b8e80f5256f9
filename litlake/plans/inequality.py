"""How student results spread over a state: variance shares, and the sampling error of rates.

Both work on sums that merge from school to municipality to state. So a municipality
or state with a third of the students costs one row per task and school, and no
task holds all of its students.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import nan_to_null
from litlake.operators.joins import enrich_unique
from litlake.plans.domain import LITERACY_CUTOFF, Sources

STATE_YEAR = ["sigla_uf", "ano"]
# Shares below this are rounding errors.
LEAST_SHARE = 1e-9


def _school_sums(students: DataFrame, directory: DataFrame, by: list[str], *sums: Column) -> DataFrame:
    """Sums over the scored students of each school and municipality, with the state; those without one are left out."""
    scored = students.withColumn("score", nan_to_null("proficiencia")).where("score IS NOT NULL")
    schools = scored.groupBy("id_municipio", "id_escola", "ano", *by).agg(*sums)
    return enrich_unique(schools, directory, "id_municipio", ["sigla_uf"]).where(F.col("sigla_uf").isNotNull())


def variance_shares(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Weighted variance of the scores of each state and year, and its parts between and within places.

    Equal scores of a school are summed first. Scores are then taken as distances from the state's mean,
    so the sums of squares stay exact where all scores lie far from zero.
    """
    weight = F.sum("peso_aluno").alias("weight")
    scores = _school_sums(students, directory, ["score"], F.count("*").alias("students"), weight)
    means = scores.groupBy(*STATE_YEAR).agg(F.try_divide(F.sum(F.col("weight") * F.col("score")), F.sum("weight")).alias("mean"))
    away = F.col("score") - F.col("mean")
    schools = scores.join(means, STATE_YEAR).groupBy(*STATE_YEAR, "id_municipio", "id_escola").agg(
        F.sum("students").alias("students"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * away).alias("sum"),
        F.sum(F.col("weight") * away * away).alias("squares"), F.min("score").alias("least"), F.max("score").alias("most"),
    )
    # What the squares would add up to if every score equalled the mean of its place.
    at_mean = F.coalesce(F.try_divide(F.pow("sum", F.lit(2)), F.col("weight")), F.lit(0.0))
    merged = [F.sum(c).alias(c) for c in ("students", "weight", "squares")] + [F.min("least").alias("least"), F.max("most").alias("most")]
    towns = schools.groupBy(*STATE_YEAR, "id_municipio").agg(*merged, F.sum(at_mean).alias("schools"), F.sum("sum").alias("sum"))
    states = towns.groupBy(*STATE_YEAR).agg(*merged, F.sum("schools").alias("schools"), F.sum(at_mean).alias("towns"), F.sum("sum").alias("sum"))
    total = F.col("squares") - at_mean
    varied = F.col("most") > F.col("least")
    share = lambda part: F.when(varied, F.when(part / total < LEAST_SHARE, 0.0).otherwise(part / total))
    return states.select(
        *STATE_YEAR, "students", F.when(varied, total / F.col("weight")).otherwise(0.0).alias("variance"),
        share(F.col("towns") - at_mean).alias("between_municipalities"),
        share(F.col("schools") - F.col("towns")).alias("between_schools"),
        share(F.col("squares") - F.col("schools")).alias("within_schools"),
    )


def proficiency_variance_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's inequality in proficiency, split into parts between municipalities, between schools and within them."""
    src = Sources(spark, source_dir)
    return variance_shares(src.alunos, src.diretorio_municipio)


def rate_sampling_error(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Literacy rate of each state and year with its standard error, schools being the sampled units, and the yearly change."""
    literate = F.when(F.col("score") >= LITERACY_CUTOFF, F.col("peso_aluno")).otherwise(0.0)
    sums = [
        F.sum("peso_aluno").alias("weight"), F.sum(100.0 * literate).alias("points"),
        F.count("*").alias("students"), F.count_if(F.col("score") >= LITERACY_CUTOFF).alias("literate"),
    ]
    per_town = _school_sums(students, directory, [], *sums)
    merged = [F.sum(c).alias(c) for c in ("weight", "points", "students", "literate")]
    schools = per_town.groupBy(*STATE_YEAR, "id_escola").agg(*merged)
    states = schools.groupBy(*STATE_YEAR).agg(*merged, F.count("id_escola").alias("schools"))
    states = states.select(
        *STATE_YEAR, "schools", F.col("weight").alias("total"), F.try_divide("points", "weight").alias("rate"),
        ((F.col("literate") == 0) | (F.col("literate") == F.col("students"))).alias("all_equal"),
    )
    deviation = (F.col("points") - F.col("rate") * F.col("weight")) / F.col("total")
    squares = schools.join(states, STATE_YEAR).groupBy(*STATE_YEAR, "schools", "rate", "all_equal").agg(F.sum(deviation * deviation).alias("squares"))
    error = F.when(F.col("schools") > 1, F.when(F.col("all_equal"), 0.0).otherwise(
        F.sqrt(F.col("schools") / (F.col("schools") - 1) * F.col("squares"))
    ))
    rated = squares.withColumn("standard_error", error)
    year_before = Window.partitionBy("sigla_uf").orderBy("ano").rangeBetween(-1, -1)
    earlier = lambda c: F.first(c).over(year_before)
    return rated.select(
        *STATE_YEAR, "schools", "rate", "standard_error", (F.col("rate") - earlier("rate")).alias("change"),
        F.sqrt(F.pow("standard_error", F.lit(2)) + F.pow(earlier("standard_error"), F.lit(2))).alias("change_error"),
    )


def state_rate_sampling_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's student-based literacy rate and yearly change, with their sampling errors."""
    src = Sources(spark, source_dir)
    return rate_sampling_error(src.alunos, src.diretorio_municipio)


# Reference SQL (DuckDB dialect): direct, student by student.
_SCORED = """s AS (
    SELECT d.sigla_uf, a.ano, a.id_municipio, a.id_escola, a.proficiencia AS x, a.peso_aluno AS w
    FROM alunos a JOIN diretorio_municipio d USING (id_municipio)
    WHERE a.proficiencia IS NOT NULL AND NOT isnan(a.proficiencia) AND d.sigla_uf IS NOT NULL
)"""

VARIANCE_SHARES_SQL = f"""
WITH {_SCORED}, m AS (
    SELECT *, sum(w * x) OVER st / sum(w) OVER st AS m_state, sum(w * x) OVER tn / sum(w) OVER tn AS m_town,
           sum(w * x) OVER sc / sum(w) OVER sc AS m_school
    FROM s WINDOW st AS (PARTITION BY sigla_uf, ano), tn AS (PARTITION BY sigla_uf, ano, id_municipio),
                  sc AS (PARTITION BY sigla_uf, ano, id_municipio, id_escola)
), v AS (
    SELECT sigla_uf, ano, count(*)::BIGINT AS students, min(x) < max(x) AS varied, sum(w * (x - m_state) ** 2) / sum(w) AS variance,
           sum(w * (m_town - m_state) ** 2) / sum(w) AS a, sum(w * (m_school - m_town) ** 2) / sum(w) AS b, sum(w * (x - m_school) ** 2) / sum(w) AS c
    FROM m GROUP BY sigla_uf, ano
)
SELECT sigla_uf, ano, students, CASE WHEN varied THEN variance ELSE 0 END AS variance,
       CASE WHEN varied THEN CASE WHEN a / variance < 1e-9 THEN 0 ELSE a / variance END END AS between_municipalities,
       CASE WHEN varied THEN CASE WHEN b / variance < 1e-9 THEN 0 ELSE b / variance END END AS between_schools,
       CASE WHEN varied THEN CASE WHEN c / variance < 1e-9 THEN 0 ELSE c / variance END END AS within_schools
FROM v
"""

SAMPLING_ERROR_SQL = f"""
WITH {_SCORED}, y AS (
    SELECT *, CASE WHEN x >= 743 THEN 100.0::DOUBLE ELSE 0 END AS y FROM s
), r AS (
    SELECT sigla_uf, ano, sum(w) AS total, sum(w * y) / sum(w) AS rate, min(y) = max(y) AS equal, count(DISTINCT id_escola)::BIGINT AS schools
    FROM y GROUP BY sigla_uf, ano
), d AS (
    SELECT sigla_uf, ano, id_escola, sum(w * (y - rate) / total) AS deviation FROM y JOIN r USING (sigla_uf, ano) GROUP BY ALL
), e AS (
    SELECT sigla_uf, ano, schools, rate, CASE WHEN schools = 1 THEN NULL WHEN equal THEN 0
           ELSE sqrt(schools / (schools - 1) * sum(deviation ** 2)) END AS standard_error
    FROM d JOIN r USING (sigla_uf, ano) GROUP BY sigla_uf, ano, schools, rate, equal
)
SELECT e.*, e.rate - p.rate AS change, sqrt(e.standard_error ** 2 + p.standard_error ** 2) AS change_error
FROM e LEFT JOIN e p ON p.sigla_uf = e.sigla_uf AND p.ano = e.ano - 1
"""
