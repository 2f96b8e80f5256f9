"""Analytic-layer jobs: goal attainment, municipal indicator and state trend.

All three tables come from one set of joined rows: each municipal goal row,
its network label recoded to a code, looked up in the clean municipal results
for its state. The attainment table is written first; the indicator and the
trend are derived from the stored attainment table, which cuts the lineage
and avoids recomputing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.columns import nan_to_null
from litlake.operators.joins import enrich_lookup
from litlake.operators.quality import PeriodColumnError, period_column_status
from litlake.operators.transforms import (
    mask_when_null,
    meets_threshold,
    period_columns,
    pick_period_column,
    recode_category,
)
from litlake.plans.domain import (
    FIRST_GOAL_YEAR,
    GOAL_PREFIX,
    MUNICIPAL_KEY,
    NETWORK_LABEL_TO_CODE,
    Sources,
)
from litlake.plans.silver import add_state, promote_municipality, refuse_surplus, state_lookup_profile
from litlake.sources.lake import Lake, store_findings
from litlake.sources.tables import read_table, replace_partition, replace_table

ATTAINMENT = "meta_resultado"
INDICATOR = "indicador_municipio"
STATE_TREND = "evolucao_uf"


def network_code(goals: DataFrame) -> F.Column:
    return recode_category(F.col("rede"), NETWORK_LABEL_TO_CODE)


def attainment_rows(goals: DataFrame, clean_results: DataFrame) -> DataFrame:
    """One row per goal row: municipality, state, year, rate, the year's goal, goal met.

    The state comes from the clean result with the same municipality, year and
    recoded network (nulls match nulls); the rate is the goal row's own. The
    goal is the row's ``meta_alfabetizacao_<ano>`` from 2024 on. ``bateu_meta``
    is null without a goal and false when the rate is missing. NaN is null.
    """
    coded = goals.select(
        "id_municipio", "ano", network_code(goals).alias("__network"),
        nan_to_null(F.col("taxa_alfabetizacao")).alias("indicador_alfabetizacao"),
        pick_period_column(goals, "ano", GOAL_PREFIX, FIRST_GOAL_YEAR).alias("meta_do_ano"),
    )
    states = clean_results.select("id_municipio", "ano", F.col("rede").alias("__network"), "sigla_uf")
    joined = enrich_lookup(coded, states, ["id_municipio", "ano", "__network"], ["sigla_uf"])
    met = mask_when_null(meets_threshold(F.col("indicador_alfabetizacao"), F.col("meta_do_ano")), F.col("meta_do_ano"))
    return joined.select(
        "id_municipio", "sigla_uf", F.col("ano").cast("bigint"), "indicador_alfabetizacao", "meta_do_ano",
        met.alias("bateu_meta"),
    )


def municipal_indicator(rows: DataFrame) -> DataFrame:
    """The attainment rows reduced to municipality, state, year and rate."""
    return rows.select("id_municipio", "sigla_uf", "ano", "indicador_alfabetizacao")


def state_trend(rows: DataFrame) -> DataFrame:
    """Unweighted mean rate per (state, year), leaving out null states and years.

    Null rates are skipped; a group whose rates are all null keeps a null mean.
    Partial aggregation runs before the shuffle, so a large state costs one
    row per task.
    """
    return (
        rows.where(F.col("sigla_uf").isNotNull() & F.col("ano").isNotNull())
        .groupBy("sigla_uf", "ano")
        .agg(F.avg(nan_to_null(F.col("indicador_alfabetizacao"))).alias("indicador_alfabetizacao"))
    )


def goal_status(goals: DataFrame) -> tuple[int, list[str]]:
    """Goal rows whose network label maps to no code, and the years that are null or have no goal column.

    One pass finds both, from the rows per year and kind of label.
    """
    labelled = goals.select("ano", network_code(goals).isNull().alias("unmapped"))
    years = list(period_columns(goals, GOAL_PREFIX))
    rows = period_column_status(labelled, "ano", years, FIRST_GOAL_YEAR, by=["unmapped"]).collect()
    bad = {f"{row['ano']} ({row['status']})" for row in rows if row["status"] in ("no_goal_column", "null_year")}
    return sum(row["rows"] for row in rows if row["unmapped"]), sorted(bad)


def refuse_years(bad: list[str]) -> None:
    if bad:
        raise PeriodColumnError("years without a goal column: " + ", ".join(bad))


def inspect_goals(goals: DataFrame, lake: Lake) -> None:
    """Report unmapped labels in the lake, then fail before any write when a goal year has no goal column."""
    unmapped, bad_years = goal_status(goals)
    findings = {("meta_alfabetizacao_municipio", "unmapped_labels"): unmapped}
    store_findings(goals.sparkSession, lake, "gold_goal_attainment", findings)
    refuse_years(bad_years)


def publish_attainment(goals: DataFrame, clean_results: DataFrame, lake: Lake, *, year: int | None = None) -> None:
    """Write the attainment table of inspected goals.

    With ``year`` only that year's goal rows are recomputed and only its
    partition is replaced.
    """
    rows = attainment_rows(goals, clean_results)
    if year is None:
        replace_table(rows, lake.analytic(ATTAINMENT), partition_by="ano")
    else:
        replace_partition(rows, lake.analytic(ATTAINMENT), "ano", year)


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """An analytic table; a filter on ``ano`` reads only those years' files."""
    return read_table(spark, lake.analytic(name))


def publish_derived(spark: SparkSession, lake: Lake) -> None:
    """Write the indicator and the state trend from the stored attainment table."""
    stored = read_gold(spark, lake, ATTAINMENT)
    replace_table(municipal_indicator(stored), lake.analytic(INDICATOR), partition_by="ano")
    replace_table(state_trend(stored), lake.analytic(STATE_TREND), partition_by="ano")


def source_attainment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of the attainment table for analyses that do not publish it.

    They pass the same checks: a goal year without its goal column or a result
    that the directory doubles stops the analysis.
    """
    src = Sources(spark, source_dir)
    goals, municipio, directory = src.meta_alfabetizacao_municipio, src.municipio, src.diretorio_municipio
    refuse_years(goal_status(goals)[1])
    refuse_surplus("municipio", MUNICIPAL_KEY, state_lookup_profile(municipio, directory, MUNICIPAL_KEY)["surplus_keys"])
    return attainment_rows(goals, add_state(municipio, directory))


def _inputs(spark: SparkSession, source_dir: str, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """The inspected goal rows, and the clean municipal results as stored in the lake."""
    src = Sources(spark, source_dir)
    inspect_goals(src.meta_alfabetizacao_municipio, lake)
    promote_municipality(src.municipio, src.diretorio_municipio, lake)
    return src.meta_alfabetizacao_municipio, read_table(spark, lake.clean("municipio"))


def gold_goal_attainment(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the year-partitioned goal-attainment table and read it back."""
    lake = lake or Lake.fresh(spark, "gold-attainment")
    publish_attainment(*_inputs(spark, source_dir, lake), lake)
    return read_gold(spark, lake, ATTAINMENT)


def _gold_derived(spark: SparkSession, source_dir: str, lake: Lake, name: str, derive) -> DataFrame:
    rows = attainment_rows(*_inputs(spark, source_dir, lake))
    replace_table(derive(rows), lake.analytic(name), partition_by="ano")
    return read_gold(spark, lake, name)


def gold_municipal_indicator(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the year-partitioned municipal indicator table and read it back."""
    return _gold_derived(spark, source_dir, lake or Lake.fresh(spark, "gold-indicator"), INDICATOR, municipal_indicator)


def gold_state_trend(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the year-partitioned state trend table and read it back."""
    return _gold_derived(spark, source_dir, lake or Lake.fresh(spark, "gold-trend"), STATE_TREND, state_trend)


def gold_year_slice(spark: SparkSession, source_dir: str, year: int = 2024, lake: Lake | None = None) -> DataFrame:
    """SQL over the published attainment table for one year; only that partition is scanned."""
    gold_goal_attainment(spark, source_dir, lake or Lake.fresh(spark, "gold-slice")).createOrReplaceTempView(ATTAINMENT)
    return spark.sql(f"SELECT * FROM {ATTAINMENT} WHERE ano = {int(year)}")


def gold_rebuild_year(spark: SparkSession, source_dir: str, year: int = 2025, lake: Lake | None = None) -> DataFrame:
    """Full build, then recompute one year and replace only its partition."""
    lake = lake or Lake.fresh(spark, "gold-rebuild")
    goals, clean = _inputs(spark, source_dir, lake)
    publish_attainment(goals, clean, lake)
    publish_attainment(goals, clean, lake, year=year)
    return read_gold(spark, lake, ATTAINMENT)


# Reference SQL (DuckDB dialect) for the analytic tables, over the source tables
# registered as views under their own names. Goal columns cover 2024-2030.
GOAL_ATTAINMENT_SQL = """
WITH clean AS (
    SELECT m.id_municipio, m.ano, m.rede, d.sigla_uf
    FROM municipio m
    LEFT JOIN diretorio_municipio d ON m.id_municipio IS NOT DISTINCT FROM d.id_municipio
), goals AS (
    SELECT g.id_municipio, g.ano,
           CASE WHEN g.rede = 'Municipal' THEN '3' WHEN g.rede = 'Pública' THEN '6' END AS code,
           CASE WHEN isnan(g.taxa_alfabetizacao) THEN NULL ELSE g.taxa_alfabetizacao END AS rate,
           CASE g.ano
               WHEN 2024 THEN g.meta_alfabetizacao_2024 WHEN 2025 THEN g.meta_alfabetizacao_2025
               WHEN 2026 THEN g.meta_alfabetizacao_2026 WHEN 2027 THEN g.meta_alfabetizacao_2027
               WHEN 2028 THEN g.meta_alfabetizacao_2028 WHEN 2029 THEN g.meta_alfabetizacao_2029
               WHEN 2030 THEN g.meta_alfabetizacao_2030 END AS raw_goal
    FROM meta_alfabetizacao_municipio g
), picked AS (
    SELECT *, CASE WHEN isnan(raw_goal) THEN NULL ELSE raw_goal END AS goal FROM goals
)
SELECT p.id_municipio, c.sigla_uf, p.ano, p.rate AS indicador_alfabetizacao, p.goal AS meta_do_ano,
       CASE WHEN p.goal IS NULL THEN NULL WHEN p.rate >= p.goal THEN TRUE ELSE FALSE END AS bateu_meta
FROM picked p
LEFT JOIN clean c
  ON p.id_municipio IS NOT DISTINCT FROM c.id_municipio
 AND p.ano IS NOT DISTINCT FROM c.ano
 AND p.code IS NOT DISTINCT FROM c.rede
"""

MUNICIPAL_INDICATOR_SQL = f"""
SELECT id_municipio, sigla_uf, ano, indicador_alfabetizacao FROM ({GOAL_ATTAINMENT_SQL}) a
"""

STATE_TREND_SQL = f"""
SELECT sigla_uf, ano, avg(indicador_alfabetizacao) AS indicador_alfabetizacao
FROM ({GOAL_ATTAINMENT_SQL}) a
WHERE sigla_uf IS NOT NULL AND ano IS NOT NULL
GROUP BY sigla_uf, ano
"""

YEAR_SLICE_SQL = f"SELECT * FROM ({GOAL_ATTAINMENT_SQL}) a WHERE ano = 2024"
