"""Pre-publication checks and label listings for the goal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.operators.quality import period_column_status
from litlake.operators.transforms import period_columns
from litlake.plans.domain import FIRST_GOAL_YEAR, GOAL_PREFIX, Sources
from litlake.plans.gold import network_code


def goal_year_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per goal year and whether the year has its goal column."""
    goals = Sources(spark, source_dir).meta_alfabetizacao_municipio
    return period_column_status(goals, "ano", list(period_columns(goals, GOAL_PREFIX)), FIRST_GOAL_YEAR)


def unmapped_label_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal-table network labels that map to no code, with their row counts."""
    goals = Sources(spark, source_dir).meta_alfabetizacao_municipio
    return (
        goals.where(network_code(goals).isNull())
        .groupBy("rede")
        .agg(F.count("*").cast("bigint").alias("rows"))
    )


# Reference SQL (DuckDB dialect); goal columns cover 2024-2030.
GOAL_YEAR_CHECK_SQL = """
SELECT ano, count(*)::BIGINT AS rows,
       CASE WHEN ano IS NULL THEN 'null_year'
            WHEN ano < 2024 THEN 'before_goals'
            WHEN ano BETWEEN 2024 AND 2030 THEN 'ok'
            ELSE 'no_goal_column' END AS status
FROM meta_alfabetizacao_municipio
GROUP BY ano
"""

UNMAPPED_LABEL_SQL = """
SELECT rede, count(*)::BIGINT AS rows
FROM meta_alfabetizacao_municipio
WHERE rede IS NULL OR rede NOT IN ('Municipal', 'Pública')
GROUP BY rede
"""
