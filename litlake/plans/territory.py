"""Territorial analyses: states, regions, capitals, networks and directory coverage.

Large fact tables are reduced to counts per municipality code before they
meet the directory, so the join moves one row per code instead of one per
student or result, and a hot municipality costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import count_where, nan_to_null, safe_share
from litlake.operators.joins import enrich_lookup, scoped_dictionary
from litlake.operators.transforms import mask_when_null, meets_threshold, period_columns, pick_period_column
from litlake.plans.domain import FIRST_GOAL_YEAR, GOAL_PREFIX, PUBLIC_NETWORK_MUNICIPAL, Sources
from litlake.plans.gold import (
    GOAL_ATTAINMENT_SQL,
    STATE_TREND_SQL,
    network_code,
    source_attainment_rows,
    state_trend,
)
from litlake.plans.silver import add_state

LEVELS = range(1, 9)
# Result networks shown side by side: state, municipal and the whole public network.
PIVOT_NETWORKS = ("2", "3", "6")


class InconsistentMappingError(ValueError):
    """A value that must determine another one maps to several."""


def _fail_if(cond: F.Column, message: str) -> F.Column:
    return F.when(cond, F.raise_error(F.lit(message)))


def capital_flags(directory: DataFrame) -> DataFrame:
    """One row per directory code: whether any of its rows marks a state capital."""
    return directory.groupBy("id_municipio").agg((F.max("capital_uf") == 1).alias("is_capital"))


def capital_vs_interior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean indicator of state capitals against the other municipalities, per state and year."""
    src = Sources(spark, source_dir)
    rows = source_attainment_rows(spark, source_dir).where(F.col("sigla_uf").isNotNull())
    flagged = enrich_lookup(rows, capital_flags(src.diretorio_municipio), ["id_municipio"], ["is_capital"])
    ind = F.col("indicador_alfabetizacao")
    cap = F.coalesce(F.col("is_capital"), F.lit(False))
    return flagged.groupBy("sigla_uf", "ano").agg(
        F.count(F.when(cap, ind)).cast("bigint").alias("capital_rows"),
        F.avg(F.when(cap, ind)).alias("capital_mean"),
        F.count(F.when(~cap, ind)).cast("bigint").alias("interior_rows"),
        F.avg(F.when(~cap, ind)).alias("interior_mean"),
    )


def state_regions(directory: DataFrame) -> DataFrame:
    """One row per state with its region; a state listed under two regions fails the job."""
    per = directory.where(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf").agg(
        F.min("nome_regiao").alias("nome_regiao"), F.count_distinct("nome_regiao").alias("__n")
    )
    check = _fail_if(F.col("__n") > 1, "a state is listed under more than one region")
    return per.select("sigla_uf", F.coalesce(check.cast("string"), F.col("nome_regiao")).alias("nome_regiao"))


def region_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean municipal indicator per macro-region."""
    src = Sources(spark, source_dir)
    rows = source_attainment_rows(spark, source_dir).where(F.col("sigla_uf").isNotNull())
    with_region = enrich_lookup(rows, state_regions(src.diretorio_municipio), ["sigla_uf"], ["nome_regiao"])
    ind = F.col("indicador_alfabetizacao")
    return with_region.groupBy("nome_regiao", "ano").agg(
        F.count(ind).cast("bigint").alias("rows"), F.avg(ind).alias("indicador_alfabetizacao")
    )


def state_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of states by mean municipal indicator within each year."""
    trend = state_trend(source_attainment_rows(spark, source_dir)).where(
        F.col("indicador_alfabetizacao").isNotNull()
    )
    by_year = Window.partitionBy("ano")
    ranked = trend.select(
        "ano", "sigla_uf", "indicador_alfabetizacao",
        F.dense_rank().over(by_year.orderBy(F.col("indicador_alfabetizacao").desc())).cast("int").alias("rank"),
        F.count("*").over(by_year).cast("bigint").alias("states"),
    )
    return ranked


def network_rate_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """State, municipal and public-network rates of each municipality side by side per year.

    One grouped pass; a network code repeated for one (year, municipality)
    fails the query while it runs.
    """
    results = Sources(spark, source_dir).municipio
    aggs, cols, repeated = [], [], F.lit(False)
    for code in PIVOT_NETWORKS:
        is_code = F.col("rede") == code
        aggs += [
            F.max(F.when(is_code, nan_to_null(F.col("taxa_alfabetizacao")))).alias(f"__r{code}"),
            count_where(is_code).alias(f"__n{code}"),
        ]
        repeated = repeated | (F.col(f"__n{code}") > 1)
        cols.append(F.col(f"__r{code}").alias(f"rate_{code}"))
    # As a filter, the check acts whichever columns are read.
    error = F.raise_error("a network code repeats for one municipality and year").cast("boolean")
    rows = results.groupBy("ano", "id_municipio").agg(*aggs).where(F.when(repeated, error).otherwise(True))
    return rows.select("ano", "id_municipio", *cols)


def level_share_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean share of pupils at each proficiency level per state and year, public network."""
    src = Sources(spark, source_dir)
    levels = [f"proporcao_aluno_nivel_{i}" for i in LEVELS]
    public = src.municipio.where(F.col("rede") == PUBLIC_NETWORK_MUNICIPAL).select("id_municipio", "ano", *levels)
    rows = add_state(public, src.diretorio_municipio).where(F.col("sigla_uf").isNotNull())
    return rows.groupBy("sigla_uf", "ano").agg(
        F.count("*").cast("bigint").alias("municipalities"),
        *[F.avg(nan_to_null(F.col(c))).alias(f"nivel_{i}") for i, c in zip(LEVELS, levels)],
    )


def goal_trajectory(goals: DataFrame) -> DataFrame:
    """One row per goal row and goal column found in the schema, nulls kept."""
    pairs = [
        F.struct(F.lit(year).cast("bigint").alias("goal_year"), nan_to_null(F.col(name).cast("double")).alias("goal"))
        for year, name in period_columns(goals, GOAL_PREFIX).items()
    ]
    if not pairs:
        return goals.select("id_municipio", "ano", "rede", F.lit(None).cast("bigint").alias("goal_year"),
                            F.lit(None).cast("double").alias("goal")).limit(0)
    return goals.select("id_municipio", "ano", "rede", F.inline(F.array(*pairs)))


def goal_trajectory_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return goal_trajectory(Sources(spark, source_dir).meta_alfabetizacao_municipio)


def label_codes(dictionary: DataFrame, table: str, column: str) -> DataFrame:
    """(label, code) pairs of a table-scoped dictionary; a label with two codes fails the query."""
    pairs = scoped_dictionary(dictionary, table, column).where(F.col("label").isNotNull())
    per = pairs.groupBy("label").agg(F.min("code").alias("code"), F.count("*").alias("__n"))
    guard = _fail_if(F.col("__n") > 1, f"a {table}.{column} label has more than one code")
    return per.select("label", F.coalesce(guard.cast("string"), F.col("code")).alias("code"))


def state_goal_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state goal row against the published state rate of its decoded network."""
    src = Sources(spark, source_dir)
    goals = src.meta_alfabetizacao_uf
    codes = label_codes(src.dicionario, "uf", "rede").withColumnsRenamed({"label": "rede", "code": "rede_code"})
    coded = enrich_lookup(
        goals.select("sigla_uf", "ano", "rede",
                     pick_period_column(goals, "ano", GOAL_PREFIX, FIRST_GOAL_YEAR).alias("meta_do_ano")),
        codes, ["rede"], ["rede_code"], null_safe=False,
    )
    rates = src.uf.select("ano", "sigla_uf", F.col("rede").alias("rede_code"),
                          nan_to_null(F.col("taxa_alfabetizacao")).alias("rate"))
    joined = enrich_lookup(coded, rates, ["ano", "sigla_uf", "rede_code"], ["rate"])
    met = mask_when_null(meets_threshold(F.col("rate"), F.col("meta_do_ano")), F.col("meta_do_ano"))
    return joined.select("sigla_uf", "ano", "rede", "rede_code", "rate", "meta_do_ano", met.alias("bateu_meta"))


def with_match_flag(left: DataFrame, right: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``left`` with a boolean ``flag``: whether ``right`` has a row with equal keys (nulls equal).

    The right side is reduced to its distinct keys first, so the lookup never
    multiplies rows.
    """
    marks = right.select(*keys).distinct().withColumn(flag, F.lit(True))
    out = enrich_lookup(left, marks, keys, [flag])
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _coded_goals(goals: DataFrame) -> DataFrame:
    return goals.select("id_municipio", "ano", network_code(goals).alias("rede_code"))


def goals_without_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal rows per year that find no municipal result row, and those with an unmapped label."""
    src = Sources(spark, source_dir)
    goals = _coded_goals(src.meta_alfabetizacao_municipio)
    results = src.municipio.select("id_municipio", "ano", F.col("rede").alias("rede_code"))
    flagged = with_match_flag(goals, results, ["id_municipio", "ano", "rede_code"], "__matched")
    return flagged.groupBy("ano").agg(
        F.count("*").cast("bigint").alias("goal_rows"),
        count_where(~F.col("__matched")).alias("unmatched"),
        count_where(F.col("rede_code").isNull()).alias("unmapped"),
    )


def results_without_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results per year and network that no municipal goal row refers to."""
    src = Sources(spark, source_dir)
    goals = _coded_goals(src.meta_alfabetizacao_municipio).withColumnRenamed("rede_code", "rede")
    results = src.municipio.select("id_municipio", "ano", "rede")
    flagged = with_match_flag(results, goals, ["id_municipio", "ano", "rede"], "__covered")
    return flagged.groupBy("ano", "rede").agg(
        F.count("*").cast("bigint").alias("results"),
        count_where(~F.col("__covered")).alias("without_goal"),
    )


def unmatched_by_year(fact: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows and rows without a state per year after the directory lookup.

    The facts are first counted per (code, year); the lookup then multiplies
    each count by the code's directory rows, exactly as a row-level left join.
    """
    counts = fact.groupBy("id_municipio", "ano").agg(F.count("*").alias("__n"))
    joined = enrich_lookup(counts, directory, ["id_municipio"], ["sigla_uf"])
    return joined.groupBy("ano").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("sigla_uf").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("unmatched"),
    )


def unmatched_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and year, rows that find no state in the directory and their share."""
    src = Sources(spark, source_dir)
    directory = src.diretorio_municipio
    parts = [
        unmatched_by_year(src.table(name), directory).select(F.lit(name).alias("source"), "*")
        for name in ("municipio", "alunos")
    ]
    out = parts[0].unionByName(parts[1])
    return out.withColumn("share", safe_share(F.col("unmatched"), F.col("rows")))


def unmatched_id_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes used by results, goals or students with no state in the directory, and their use counts."""
    src = Sources(spark, source_dir)
    uses = None
    names = {"municipio": "rows_results", "meta_alfabetizacao_municipio": "rows_goals", "alunos": "rows_students"}
    for table, col in names.items():
        per = src.table(table).groupBy("id_municipio").agg(F.count("*").alias("__n"))
        cols = [F.when(F.lit(c == col), F.col("__n")).otherwise(F.lit(0)).cast("bigint").alias(c) for c in names.values()]
        part = per.select("id_municipio", *cols)
        uses = part if uses is None else uses.unionByName(part)
    used = uses.where(F.col("id_municipio").isNotNull()).groupBy("id_municipio").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in names.values()]
    )
    known = src.diretorio_municipio.groupBy("id_municipio").agg(
        F.lit(True).alias("in_directory"), F.bool_or(F.col("sigla_uf").isNotNull()).alias("__has_state")
    )
    joined = enrich_lookup(used, known, ["id_municipio"], ["in_directory", "__has_state"], null_safe=False)
    return joined.where(~F.coalesce(F.col("__has_state"), F.lit(False))).select(
        "id_municipio", F.coalesce(F.col("in_directory"), F.lit(False)).alias("in_directory"), *names.values()
    )


# Reference SQL (DuckDB dialect).
_ROWS = f"({GOAL_ATTAINMENT_SQL})"

CAPITAL_VS_INTERIOR_SQL = f"""
WITH caps AS (SELECT id_municipio, max(capital_uf) = 1 AS cap FROM diretorio_municipio GROUP BY id_municipio),
r AS (SELECT a.*, coalesce(c.cap, false) AS cap FROM {_ROWS} a
      LEFT JOIN caps c ON a.id_municipio IS NOT DISTINCT FROM c.id_municipio WHERE a.sigla_uf IS NOT NULL)
SELECT sigla_uf, ano,
       count(indicador_alfabetizacao) FILTER (WHERE cap)::BIGINT AS capital_rows,
       avg(indicador_alfabetizacao) FILTER (WHERE cap) AS capital_mean,
       count(indicador_alfabetizacao) FILTER (WHERE NOT cap)::BIGINT AS interior_rows,
       avg(indicador_alfabetizacao) FILTER (WHERE NOT cap) AS interior_mean
FROM r GROUP BY sigla_uf, ano
"""

REGION_TREND_SQL = f"""
WITH reg AS (SELECT DISTINCT sigla_uf, nome_regiao FROM diretorio_municipio WHERE sigla_uf IS NOT NULL)
SELECT reg.nome_regiao, a.ano, count(a.indicador_alfabetizacao)::BIGINT AS rows,
       avg(a.indicador_alfabetizacao) AS indicador_alfabetizacao
FROM {_ROWS} a LEFT JOIN reg ON a.sigla_uf = reg.sigla_uf
WHERE a.sigla_uf IS NOT NULL GROUP BY reg.nome_regiao, a.ano
"""

STATE_RANK_SQL = f"""
SELECT ano, sigla_uf, indicador_alfabetizacao,
       (dense_rank() OVER (PARTITION BY ano ORDER BY indicador_alfabetizacao DESC))::INTEGER AS rank,
       (count(*) OVER (PARTITION BY ano))::BIGINT AS states
FROM ({STATE_TREND_SQL}) t WHERE indicador_alfabetizacao IS NOT NULL
"""

NETWORK_PIVOT_SQL = """
SELECT ano, id_municipio,
       max(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) FILTER (WHERE rede = '2') AS rate_2,
       max(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) FILTER (WHERE rede = '3') AS rate_3,
       max(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) FILTER (WHERE rede = '6') AS rate_6
FROM municipio GROUP BY ano, id_municipio
"""

LEVEL_SHARE_SQL = """
SELECT d.sigla_uf, m.ano, count(*)::BIGINT AS municipalities,
       avg(m.proporcao_aluno_nivel_1) AS nivel_1, avg(m.proporcao_aluno_nivel_2) AS nivel_2,
       avg(m.proporcao_aluno_nivel_3) AS nivel_3, avg(m.proporcao_aluno_nivel_4) AS nivel_4,
       avg(m.proporcao_aluno_nivel_5) AS nivel_5, avg(m.proporcao_aluno_nivel_6) AS nivel_6,
       avg(m.proporcao_aluno_nivel_7) AS nivel_7, avg(m.proporcao_aluno_nivel_8) AS nivel_8
FROM municipio m LEFT JOIN diretorio_municipio d ON m.id_municipio IS NOT DISTINCT FROM d.id_municipio
WHERE m.rede = '6' AND d.sigla_uf IS NOT NULL
GROUP BY d.sigla_uf, m.ano
"""

GOAL_TRAJECTORY_SQL = """
SELECT id_municipio, ano, rede, goal_year, goal FROM (
    SELECT id_municipio, ano, rede, 2024::BIGINT AS goal_year, meta_alfabetizacao_2024 AS goal FROM meta_alfabetizacao_municipio
    UNION ALL SELECT id_municipio, ano, rede, 2025, meta_alfabetizacao_2025 FROM meta_alfabetizacao_municipio
    UNION ALL SELECT id_municipio, ano, rede, 2026, meta_alfabetizacao_2026 FROM meta_alfabetizacao_municipio
    UNION ALL SELECT id_municipio, ano, rede, 2027, meta_alfabetizacao_2027 FROM meta_alfabetizacao_municipio
    UNION ALL SELECT id_municipio, ano, rede, 2028, meta_alfabetizacao_2028 FROM meta_alfabetizacao_municipio
    UNION ALL SELECT id_municipio, ano, rede, 2029, meta_alfabetizacao_2029 FROM meta_alfabetizacao_municipio
    UNION ALL SELECT id_municipio, ano, rede, 2030, meta_alfabetizacao_2030 FROM meta_alfabetizacao_municipio
)
"""

STATE_GOAL_ATTAINMENT_SQL = """
WITH codes AS (
    SELECT DISTINCT valor AS label, chave AS code FROM dicionario
    WHERE id_tabela = 'uf' AND nome_coluna = 'rede' AND valor IS NOT NULL
), g AS (
    SELECT m.sigla_uf, m.ano, m.rede, c.code AS rede_code,
           CASE m.ano WHEN 2024 THEN meta_alfabetizacao_2024 WHEN 2025 THEN meta_alfabetizacao_2025
                      WHEN 2026 THEN meta_alfabetizacao_2026 WHEN 2027 THEN meta_alfabetizacao_2027
                      WHEN 2028 THEN meta_alfabetizacao_2028 WHEN 2029 THEN meta_alfabetizacao_2029
                      WHEN 2030 THEN meta_alfabetizacao_2030 END AS meta_do_ano
    FROM meta_alfabetizacao_uf m LEFT JOIN codes c ON m.rede = c.label
)
SELECT g.sigla_uf, g.ano, g.rede, g.rede_code, u.taxa_alfabetizacao AS rate, g.meta_do_ano,
       CASE WHEN g.meta_do_ano IS NULL THEN NULL
            WHEN u.taxa_alfabetizacao >= g.meta_do_ano THEN TRUE ELSE FALSE END AS bateu_meta
FROM g LEFT JOIN uf u
  ON u.ano IS NOT DISTINCT FROM g.ano AND u.sigla_uf IS NOT DISTINCT FROM g.sigla_uf
 AND u.rede IS NOT DISTINCT FROM g.rede_code
"""

_CODED_GOALS = """SELECT id_municipio, ano,
       CASE WHEN rede = 'Municipal' THEN '3' WHEN rede = 'Pública' THEN '6' END AS code
FROM meta_alfabetizacao_municipio"""

GOALS_WITHOUT_RESULTS_SQL = f"""
WITH g AS ({_CODED_GOALS}), r AS (SELECT DISTINCT id_municipio, ano, rede FROM municipio)
SELECT g.ano, count(*)::BIGINT AS goal_rows,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM r WHERE r.id_municipio IS NOT DISTINCT FROM g.id_municipio
             AND r.ano IS NOT DISTINCT FROM g.ano AND r.rede IS NOT DISTINCT FROM g.code))::BIGINT AS unmatched,
       count(*) FILTER (WHERE g.code IS NULL)::BIGINT AS unmapped
FROM g GROUP BY g.ano
"""

RESULTS_WITHOUT_GOALS_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM ({_CODED_GOALS}))
SELECT m.ano, m.rede, count(*)::BIGINT AS results,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM g WHERE g.id_municipio IS NOT DISTINCT FROM m.id_municipio
             AND g.ano IS NOT DISTINCT FROM m.ano AND g.code IS NOT DISTINCT FROM m.rede))::BIGINT AS without_goal
FROM municipio m GROUP BY m.ano, m.rede
"""

UNMATCHED_RATE_SQL = """
WITH j AS (
    SELECT 'municipio' AS source, f.ano, d.sigla_uf FROM municipio f
    LEFT JOIN diretorio_municipio d ON f.id_municipio IS NOT DISTINCT FROM d.id_municipio
    UNION ALL
    SELECT 'alunos', f.ano, d.sigla_uf FROM alunos f
    LEFT JOIN diretorio_municipio d ON f.id_municipio IS NOT DISTINCT FROM d.id_municipio
)
SELECT source, ano, count(*)::BIGINT AS rows, count(*) FILTER (WHERE sigla_uf IS NULL)::BIGINT AS unmatched,
       (count(*) FILTER (WHERE sigla_uf IS NULL))::DOUBLE / count(*) AS share
FROM j GROUP BY source, ano
"""

UNMATCHED_ID_SQL = """
WITH used AS (
    SELECT id_municipio, count(*) AS r, 0 AS g, 0 AS s FROM municipio GROUP BY id_municipio
    UNION ALL SELECT id_municipio, 0, count(*), 0 FROM meta_alfabetizacao_municipio GROUP BY id_municipio
    UNION ALL SELECT id_municipio, 0, 0, count(*) FROM alunos GROUP BY id_municipio
), per AS (
    SELECT id_municipio, sum(r)::BIGINT AS rows_results, sum(g)::BIGINT AS rows_goals, sum(s)::BIGINT AS rows_students
    FROM used WHERE id_municipio IS NOT NULL GROUP BY id_municipio
), dir AS (
    SELECT id_municipio, bool_or(sigla_uf IS NOT NULL) AS has_state FROM diretorio_municipio GROUP BY id_municipio
)
SELECT per.id_municipio, dir.id_municipio IS NOT NULL AS in_directory, rows_results, rows_goals, rows_students
FROM per LEFT JOIN dir ON per.id_municipio = dir.id_municipio
WHERE NOT coalesce(dir.has_state, false)
"""
