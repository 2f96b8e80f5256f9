"""Analyses of goal attainment and of the published municipal and state indicators.

All of them start from the attainment rows (one per municipal goal row, see
:func:`litlake.plans.gold.attainment_rows`) or from the state trend derived
from them, and are plain aggregations, joins and windows that Spark plans with
partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import count_where, safe_share
from litlake.plans.gold import GOAL_ATTAINMENT_SQL, STATE_TREND_SQL, source_attainment_rows, state_trend

# Slope and fitted value of the state trend are reported for this year.
TREND_FIT_YEAR = 2025
# Years compared by the attainment transition analysis.
TRANSITION_YEARS = (2024, 2025)
# Rows kept per state and year in the shortfall listing.
SHORTFALL_TOP = 10


def attainment_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Goal rows, met, missed and unknown (no goal) per group, with the share met."""
    met = count_where(F.col("bateu_meta"))
    missed = count_where(~F.col("bateu_meta"))
    out = rows.groupBy(*by).agg(
        F.count("*").cast("bigint").alias("goal_rows"),
        met.alias("met"),
        missed.alias("missed"),
        count_where(F.col("bateu_meta").isNull()).alias("unknown"),
    )
    return out.withColumn("met_share", safe_share(F.col("met"), F.col("met") + F.col("missed")))


def attainment_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Met, missed and no-goal rows per state and year (null state kept as a group)."""
    return attainment_counts(source_attainment_rows(spark, source_dir), ["sigla_uf", "ano"])


def attainment_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Met, missed and no-goal rows per year across the country."""
    return attainment_counts(source_attainment_rows(spark, source_dir), ["ano"])


def goal_gaps(rows: DataFrame) -> DataFrame:
    """Rate minus the year's goal, in points, for rows having both."""
    return rows.where(F.col("indicador_alfabetizacao").isNotNull() & F.col("meta_do_ano").isNotNull()).select(
        "id_municipio", "sigla_uf", "ano",
        (F.col("indicador_alfabetizacao") - F.col("meta_do_ano")).alias("gap"),
    )


def goal_gap_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return goal_gaps(source_attainment_rows(spark, source_dir))


def year_over_year(trend: DataFrame, key: str, value: str) -> DataFrame:
    """Each row with the same key's value of the previous year and the change.

    A self-join on (key, year - 1) rather than an offset window, so a missing
    year gives null instead of a change against an older year.
    """
    prev = trend.select(
        F.col(key).alias("__k"), (F.col("ano") + 1).alias("__next"), F.col(value).alias("previous")
    )
    joined = trend.join(prev, (trend[key] == prev["__k"]) & (trend["ano"] == prev["__next"]), "left")
    return joined.select(
        trend[key], trend["ano"], trend[value], "previous", (trend[value] - F.col("previous")).alias("change")
    )


def state_trend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's year-over-year change of its mean municipal indicator."""
    return year_over_year(state_trend(source_attainment_rows(spark, source_dir)), "sigla_uf", "indicador_alfabetizacao")


def linear_trend(df: DataFrame, key: str, x: str, y: str, at: int) -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` per key and the fitted value at ``at``.

    Built from mergeable moments (count, means, population covariance and
    variance), so it is a single partial-then-final aggregation. Both are null
    with fewer than two points.
    """
    pts = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    fit = pts.groupBy(key).agg(
        F.count("*").cast("bigint").alias("n_years"),
        F.covar_pop(F.col(x).cast("double"), F.col(y)).alias("__cov"),
        F.var_pop(F.col(x).cast("double")).alias("__var"),
        F.avg(F.col(x).cast("double")).alias("__mx"),
        F.avg(F.col(y)).alias("__my"),
    )
    slope = F.when((F.col("n_years") >= 2) & (F.col("__var") > 0), F.col("__cov") / F.col("__var"))
    return fit.select(
        key, "n_years", slope.alias("slope"),
        (F.col("__my") + slope * (F.lit(float(at)) - F.col("__mx"))).alias(f"fitted_{at}"),
    )


def state_trend_slope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's straight-line trend of its mean municipal indicator."""
    trend = state_trend(source_attainment_rows(spark, source_dir))
    return linear_trend(trend, "sigla_uf", "ano", "indicador_alfabetizacao", TREND_FIT_YEAR)


def never_met(rows: DataFrame) -> DataFrame:
    """Municipalities whose known outcomes are all misses, with their worst gap."""
    known = rows.where(F.col("bateu_meta").isNotNull())
    per = known.groupBy("id_municipio").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("ano").cast("bigint").alias("years"),
        F.min(F.col("indicador_alfabetizacao") - F.col("meta_do_ano")).alias("worst_gap"),
        F.bool_or("bateu_meta").alias("__any_met"),
    )
    return per.where(~F.col("__any_met")).select("id_municipio", "rows", "years", "worst_gap")


def never_met_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return never_met(source_attainment_rows(spark, source_dir))


def attainment_changes(rows: DataFrame, first: int, second: int) -> DataFrame:
    """Goal met in ``first`` and in ``second`` per municipality, and the direction of change.

    (municipality, year) pairs with more than one row are ambiguous and left out.
    """
    single = (
        rows.where(F.col("ano").isin(first, second))
        .groupBy("id_municipio", "ano")
        .agg(F.count("*").alias("__n"), F.first("bateu_meta").alias("bateu_meta"))
        .where((F.col("__n") == 1) & F.col("bateu_meta").isNotNull())
    )
    a, b = f"met_{first}", f"met_{second}"
    wide = single.groupBy("id_municipio").agg(
        F.max(F.when(F.col("ano") == first, F.col("bateu_meta"))).alias(a),
        F.max(F.when(F.col("ano") == second, F.col("bateu_meta"))).alias(b),
    ).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    change = F.when(~F.col(a) & F.col(b), "improved").when(F.col(a) & ~F.col(b), "slipped").otherwise("same")
    return wide.select("id_municipio", a, b, change.alias("change"))


def attainment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return attainment_changes(source_attainment_rows(spark, source_dir), *TRANSITION_YEARS)


def top_shortfalls(rows: DataFrame, top: int) -> DataFrame:
    """Per state and year, the ``top`` goal rows furthest below their goal.

    ``row_number() <= top`` is planned as a group limit on both sides of the
    shuffle, so each task forwards at most ``top`` rows per group.
    """
    below = rows.where(
        F.col("sigla_uf").isNotNull() & F.col("indicador_alfabetizacao").isNotNull()
        & F.col("meta_do_ano").isNotNull() & (F.col("indicador_alfabetizacao") < F.col("meta_do_ano"))
    ).select("sigla_uf", "ano", "id_municipio", (F.col("meta_do_ano") - F.col("indicador_alfabetizacao")).alias("shortfall"))
    order = Window.partitionBy("sigla_uf", "ano").orderBy(F.col("shortfall").desc(), F.col("id_municipio").asc())
    ranked = below.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("sigla_uf", "ano", F.col("rank").cast("int"), "id_municipio", "shortfall")


def top_shortfall_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_shortfalls(source_attainment_rows(spark, source_dir), SHORTFALL_TOP)


def competition_rank(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Every row with its rank (1 + rows of its group with a strictly higher value) and group size.

    Rows are first reduced to (group, value) counts, which partial aggregation
    shrinks before the shuffle; ranks are computed over those distinct values
    and joined back, so no task has to sort a whole group of rows, however
    large a state grows.
    """
    counts = df.groupBy(*group, value).agg(F.count("*").alias("__c"))
    higher = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    ranks = counts.select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group)],
        F.col(value).alias("__v"),
        (F.coalesce(F.sum("__c").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("__c").over(whole).cast("bigint").alias("group_size"),
    )
    cond = F.lit(True)
    for i, g in enumerate(group):
        cond = cond & (df[g] == ranks[f"__g{i}"])
    cond = cond & (df[value] == ranks["__v"])
    return df.join(ranks, cond, "inner").select(*[df[c] for c in df.columns], "rank", "group_size")


def municipal_rank_within_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each published municipal indicator within its state and year."""
    rows = source_attainment_rows(spark, source_dir).where(
        F.col("sigla_uf").isNotNull() & F.col("indicador_alfabetizacao").isNotNull()
    ).select("id_municipio", "sigla_uf", "ano", "indicador_alfabetizacao")
    return competition_rank(rows, ["sigla_uf", "ano"], "indicador_alfabetizacao")


def spread(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of ``value`` per group."""
    v = F.col(value)
    return df.groupBy(*group).agg(
        F.count(v).cast("bigint").alias("n"),
        F.min(v).alias("lowest"),
        F.max(v).alias("highest"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    )


def state_inequality_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = source_attainment_rows(spark, source_dir).where(F.col("sigla_uf").isNotNull())
    return spread(rows, ["sigla_uf", "ano"], "indicador_alfabetizacao")


# Reference SQL (DuckDB dialect), built on the attainment and state trend SQL.
_ROWS = f"({GOAL_ATTAINMENT_SQL})"
_TREND = f"({STATE_TREND_SQL})"
_COUNTS = """count(*)::BIGINT AS goal_rows,
       count(*) FILTER (WHERE bateu_meta)::BIGINT AS met,
       count(*) FILTER (WHERE NOT bateu_meta)::BIGINT AS missed,
       count(*) FILTER (WHERE bateu_meta IS NULL)::BIGINT AS unknown,
       CASE WHEN count(*) FILTER (WHERE bateu_meta IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE bateu_meta))::DOUBLE / count(*) FILTER (WHERE bateu_meta IS NOT NULL) END AS met_share"""

ATTAINMENT_BY_STATE_YEAR_SQL = f"SELECT sigla_uf, ano, {_COUNTS} FROM {_ROWS} r GROUP BY sigla_uf, ano"
ATTAINMENT_BY_YEAR_SQL = f"SELECT ano, {_COUNTS} FROM {_ROWS} r GROUP BY ano"

GOAL_GAP_SQL = f"""
SELECT id_municipio, sigla_uf, ano, indicador_alfabetizacao - meta_do_ano AS gap
FROM {_ROWS} r WHERE indicador_alfabetizacao IS NOT NULL AND meta_do_ano IS NOT NULL
"""

STATE_TREND_CHANGE_SQL = f"""
WITH t AS {_TREND}
SELECT t.sigla_uf, t.ano, t.indicador_alfabetizacao, p.indicador_alfabetizacao AS previous,
       t.indicador_alfabetizacao - p.indicador_alfabetizacao AS change
FROM t LEFT JOIN t p ON p.sigla_uf = t.sigla_uf AND p.ano = t.ano - 1
"""

STATE_TREND_SLOPE_SQL = f"""
SELECT sigla_uf, count(*)::BIGINT AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_slope(indicador_alfabetizacao, ano) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(indicador_alfabetizacao, ano)
                                    + regr_slope(indicador_alfabetizacao, ano) * 2025 END AS fitted_2025
FROM {_TREND} t WHERE indicador_alfabetizacao IS NOT NULL
GROUP BY sigla_uf
"""

NEVER_MET_SQL = f"""
SELECT id_municipio, count(*)::BIGINT AS rows, count(DISTINCT ano)::BIGINT AS years,
       min(indicador_alfabetizacao - meta_do_ano) AS worst_gap
FROM {_ROWS} r WHERE bateu_meta IS NOT NULL
GROUP BY id_municipio HAVING NOT bool_or(bateu_meta)
"""

TRANSITIONS_SQL = f"""
WITH single AS (
    SELECT id_municipio, ano, any_value(bateu_meta) AS met
    FROM {_ROWS} r WHERE ano IN (2024, 2025)
    GROUP BY id_municipio, ano HAVING count(*) = 1
), wide AS (
    SELECT id_municipio,
           max(met) FILTER (WHERE ano = 2024) AS met_2024,
           max(met) FILTER (WHERE ano = 2025) AS met_2025
    FROM single WHERE met IS NOT NULL GROUP BY id_municipio
)
SELECT id_municipio, met_2024, met_2025,
       CASE WHEN NOT met_2024 AND met_2025 THEN 'improved'
            WHEN met_2024 AND NOT met_2025 THEN 'slipped' ELSE 'same' END AS change
FROM wide WHERE met_2024 IS NOT NULL AND met_2025 IS NOT NULL
"""

TOP_SHORTFALL_SQL = f"""
SELECT sigla_uf, ano, rank::INTEGER AS rank, id_municipio, shortfall FROM (
    SELECT sigla_uf, ano, id_municipio, meta_do_ano - indicador_alfabetizacao AS shortfall,
           row_number() OVER (PARTITION BY sigla_uf, ano
                              ORDER BY meta_do_ano - indicador_alfabetizacao DESC, id_municipio) AS rank
    FROM {_ROWS} r
    WHERE sigla_uf IS NOT NULL AND indicador_alfabetizacao IS NOT NULL AND meta_do_ano IS NOT NULL
      AND indicador_alfabetizacao < meta_do_ano
) WHERE rank <= 10
"""

MUNICIPAL_RANK_SQL = f"""
SELECT id_municipio, sigla_uf, ano, indicador_alfabetizacao,
       (rank() OVER (PARTITION BY sigla_uf, ano ORDER BY indicador_alfabetizacao DESC))::INTEGER AS rank,
       (count(*) OVER (PARTITION BY sigla_uf, ano))::BIGINT AS group_size
FROM {_ROWS} r WHERE sigla_uf IS NOT NULL AND indicador_alfabetizacao IS NOT NULL
"""

INEQUALITY_SPREAD_SQL = f"""
SELECT sigla_uf, ano, count(indicador_alfabetizacao)::BIGINT AS n, min(indicador_alfabetizacao) AS lowest,
       max(indicador_alfabetizacao) AS highest, avg(indicador_alfabetizacao) AS mean,
       stddev_samp(indicador_alfabetizacao) AS stddev
FROM {_ROWS} r WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf, ano
"""
