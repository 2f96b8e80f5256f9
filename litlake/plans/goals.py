"""How goals and results move together: national attainment, pace to 2030 and revised goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import nan_to_null
from litlake.operators.transforms import mask_when_null, meets_threshold, period_columns, pick_period_column
from litlake.plans.domain import FIRST_GOAL_YEAR, GOAL_PREFIX, PUBLIC_STUDENT_NETWORKS, Sources
from litlake.plans.students import literacy_rate, merge_partials, student_partials

# Networks of student rows that each label of the national goals covers.
STUDENT_NETWORKS = {"Pública": PUBLIC_STUDENT_NETWORKS, "Municipal": ("3",), "Estadual": ("2",)}
LAST_GOAL_YEAR = 2030
DECIMALS = 6


def national_goal_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country's student-based literacy rate beside the national goal, per year and network label.

    Students are summed up by year and network first, so the goals meet a few rows.
    """
    src = Sources(spark, source_dir)
    goals = src.meta_alfabetizacao_brasil
    goal = pick_period_column(goals, "ano", GOAL_PREFIX, FIRST_GOAL_YEAR).alias("meta_do_ano")
    covered = F.create_map(*[F.lit(x) for label, codes in STUDENT_NETWORKS.items() for x in (label, ",".join(codes))])
    rows = goals.select("ano", "rede", goal, F.explode_outer(F.split(F.try_element_at(covered, "rede"), ",")).alias("code"))
    students = student_partials(src.alunos, ["ano", "rede"]).withColumnsRenamed({"rede": "code"})
    summed = merge_partials(rows.join(students, ["ano", "code"], "left"), ["ano", "rede", "meta_do_ano"])
    rated = summed.select("ano", "rede", F.coalesce("assessed", F.lit(0)).cast("bigint").alias("assessed"), literacy_rate().alias("rate"), "meta_do_ano")
    met = mask_when_null(meets_threshold(F.col("rate"), F.col("meta_do_ano")), F.col("meta_do_ano"))
    return rated.select("*", (F.col("rate") - F.col("meta_do_ano")).alias("gap"), met.alias("bateu_meta"))


def pace_to_2030_goal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly gain that each municipality and network needs to reach its 2030 goal, and the gain made so far."""
    goals = Sources(spark, source_dir).meta_alfabetizacao_municipio
    rows = goals.select(
        "id_municipio", "rede", "ano", nan_to_null("taxa_alfabetizacao").alias("rate"), nan_to_null(f"{GOAL_PREFIX}{LAST_GOAL_YEAR}").alias("goal"),
    ).where(F.col("rate").isNotNull() & (F.col("ano") < LAST_GOAL_YEAR))
    year = F.struct("ano", "rate", "goal")
    ends = rows.groupBy("id_municipio", "rede").agg(F.min_by(year, "ano").alias("first"), F.max_by(year, "ano").alias("last"))
    ends = ends.select("id_municipio", "rede", "last.*", F.col("first.ano").alias("first_year"), F.col("first.rate").alias("first_rate"))
    needed = F.round((F.col("goal") - F.col("rate")) / (LAST_GOAL_YEAR - F.col("ano")), DECIMALS)
    achieved = F.round(F.try_divide(F.col("rate") - F.col("first_rate"), F.col("ano") - F.col("first_year")), DECIMALS)
    paced = ends.select("id_municipio", "rede", "ano", "rate", "goal", needed.alias("needed"), achieved.alias("achieved"))
    return paced.withColumn("on_track", F.when(F.col("needed") <= 0, True).otherwise(F.col("achieved") >= F.col("needed")))


def goal_revision_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each yearly revision of a municipality's goals, with the change of its rate before and after."""
    goals = Sources(spark, source_dir).meta_alfabetizacao_municipio
    columns = [nan_to_null(F.col(name).cast("double")) for name in period_columns(goals, GOAL_PREFIX).values()]
    facts = F.struct(F.array(*columns).alias("goals"), nan_to_null("taxa_alfabetizacao").alias("rate"))
    trajectory = Window.partitionBy("id_municipio", "rede").orderBy("ano")
    beside = lambda years: F.first("now").over(trajectory.rangeBetween(years, years))
    rows = goals.select("id_municipio", "rede", "ano", facts.alias("now"))
    rows = rows.select("*", beside(-1).alias("before"), beside(1).alias("after")).where(F.col("before").isNotNull())
    revised = F.filter(F.zip_with("now.goals", "before.goals", lambda new, old: new - old), lambda change: change.isNotNull())
    total = F.aggregate(revised, F.lit(0.0), lambda added, change: added + change)
    return rows.select(
        "id_municipio", "rede", "ano", F.round(F.try_divide(total, F.size(revised)), DECIMALS).alias("revision"),
        (F.col("now.rate") - F.col("before.rate")).alias("change_before"), (F.col("after.rate") - F.col("now.rate")).alias("change_after"),
    )


# Reference SQL (DuckDB dialect).
_GOAL_OF_YEAR = "CASE ano " + " ".join(f"WHEN {y} THEN meta_alfabetizacao_{y}" for y in range(FIRST_GOAL_YEAR, LAST_GOAL_YEAR + 1)) + " END"

NATIONAL_ATTAINMENT_SQL = f"""
WITH g AS (SELECT ano, rede, {_GOAL_OF_YEAR} AS goal FROM meta_alfabetizacao_brasil), s AS (
    SELECT ano, rede, peso_aluno AS w, CASE WHEN isnan(proficiencia) THEN NULL ELSE proficiencia END AS x FROM alunos
), r AS (
    SELECT g.ano, g.rede, g.goal, count(s.x)::BIGINT AS assessed,
           100.0 * coalesce(sum(w) FILTER (WHERE x >= 743), 0) / nullif(sum(w) FILTER (WHERE x IS NOT NULL), 0) AS rate
    FROM g LEFT JOIN s ON g.ano = s.ano AND (g.rede = 'Pública' AND s.rede IN ('1', '2', '3') OR g.rede = 'Municipal' AND s.rede = '3'
                                             OR g.rede = 'Estadual' AND s.rede = '2')
    GROUP BY ALL
)
SELECT ano, rede, assessed, rate, goal AS meta_do_ano, rate - goal AS gap,
       CASE WHEN goal IS NOT NULL THEN coalesce(rate >= goal, FALSE) END AS bateu_meta
FROM r
"""

PACE_SQL = """
WITH g AS (
    SELECT id_municipio, rede, ano, taxa_alfabetizacao AS rate, meta_alfabetizacao_2030 AS goal,
           row_number() OVER (PARTITION BY id_municipio, rede ORDER BY ano DESC) AS newest,
           first(ano) OVER (PARTITION BY id_municipio, rede ORDER BY ano) AS y0,
           first(taxa_alfabetizacao) OVER (PARTITION BY id_municipio, rede ORDER BY ano) AS r0
    FROM meta_alfabetizacao_municipio WHERE taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND ano < 2030
), p AS (
    SELECT *, round((CASE WHEN isnan(goal) THEN NULL ELSE goal END - rate) / (2030 - ano), 6) AS needed,
           CASE WHEN ano > y0 THEN round((rate - r0) / (ano - y0), 6) END AS achieved
    FROM g WHERE newest = 1
)
SELECT id_municipio, rede, ano, rate, goal, needed, achieved,
       CASE WHEN needed <= 0 THEN TRUE WHEN needed IS NOT NULL THEN achieved >= needed END AS on_track
FROM p
"""

_YEARS = range(FIRST_GOAL_YEAR, LAST_GOAL_YEAR + 1)
GOAL_REVISION_SQL = f"""
SELECT n.id_municipio, n.rede, n.ano,
       round(list_avg([x FOR x IN [{", ".join(f"n.meta_alfabetizacao_{y} - b.meta_alfabetizacao_{y}" for y in _YEARS)}] IF x IS NOT NULL]), 6) AS revision,
       n.taxa_alfabetizacao - b.taxa_alfabetizacao AS change_before, a.taxa_alfabetizacao - n.taxa_alfabetizacao AS change_after
FROM meta_alfabetizacao_municipio n
JOIN meta_alfabetizacao_municipio b ON b.id_municipio = n.id_municipio AND b.rede IS NOT DISTINCT FROM n.rede AND b.ano = n.ano - 1
LEFT JOIN meta_alfabetizacao_municipio a ON a.id_municipio = n.id_municipio AND a.rede IS NOT DISTINCT FROM n.rede AND a.ano = n.ano + 1
"""
