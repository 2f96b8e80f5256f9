"""Clean-layer jobs: validate composite keys and add each row's state.

Each job checks its keys before it writes. A repeated key raises
:class:`~litlake.operators.quality.DuplicateKeyError`, and the previous clean table
stays in place. What a job finds in its data goes to the lake's findings table
first, so it can be read whether or not the job then fails. A job reads each input
twice: once for the findings and once to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.columns import count_where
from litlake.operators.joins import enrich_lookup
from litlake.operators.quality import DuplicateKeyError, key_profile
from litlake.plans.bronze import stream_students_to_bronze
from litlake.plans.domain import (
    GOAL_TABLES,
    MUNICIPAL_KEY,
    STATE_KEY,
    STUDENT_KEY,
    Sources,
)
from litlake.sources.lake import Lake, store_findings
from litlake.sources.tables import read_table, replace_table

DIRECTORY = "diretorio_municipio"


def add_state(fact: DataFrame, directory: DataFrame) -> DataFrame:
    """Every fact row with ``sigla_uf`` of each directory row sharing its id_municipio.

    Unmatched rows keep a null state; a repeated directory code multiplies its
    rows (the key check catches that when the code is used).
    """
    return enrich_lookup(fact, directory, ["id_municipio"], ["sigla_uf"])


def directory_profile(directory: DataFrame) -> DataFrame:
    """Rows, distinct codes, repeated codes and rows without a state of the bridge."""
    per_code = directory.groupBy("id_municipio").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("sigla_uf").isNull(), 1).otherwise(0)).alias("nulls")
    )
    return per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("id_municipio").cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_state_rows"),
    )


def state_lookup_profile(fact: DataFrame, directory: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """What ``add_state(fact, directory)`` will give, found without running that join.

    Returns ``rows``, ``surplus_keys`` (rows beyond the first of each key) and
    ``rows_without_state`` of the joined rows, and ``directory_rows`` and
    ``directory_codes``. One pass over the key columns counts both distinct keys and
    rows per municipality. Only the latter, one row each, meet the directory.
    """
    narrow = fact.select(*dict.fromkeys([*keys, "id_municipio"]), F.col("id_municipio").alias("__town"))
    grouped = narrow.groupingSets([[F.col(k) for k in keys], [F.col("__town")]], *[F.col(k) for k in keys], F.col("__town"))
    counted = grouped.agg(F.count("*").alias("n"), F.grouping("__town").alias("__is_key"))
    sides = counted.groupBy("__is_key", "__town").agg(F.sum("n").alias("n"), F.count("*").alias("groups"))
    codes = directory.groupBy(F.col("id_municipio").alias("__code")).agg(
        F.count("*").alias("d"), count_where(F.col("sigla_uf").isNull()).alias("stateless")
    )
    towns = sides.where("__is_key = 0").join(codes, F.col("__town").eqNullSafe(F.col("__code")), "full")
    joined_rows = F.col("n") * F.coalesce("d", F.lit(1))
    without_state = F.col("n") * F.coalesce("stateless", F.lit(1))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    found = towns.select(
        joined_rows.alias("rows"), without_state.alias("rows_without_state"), F.lit(0).alias("keys"),
        F.col("d").alias("directory_rows"), F.col("__code").isNotNull().cast("int").alias("directory_codes"),
    ).unionByName(sides.where("__is_key = 1").select(F.col("groups").alias("keys")), allowMissingColumns=True)
    row = found.agg(*[total(F.col(c)).alias(c) for c in found.columns]).first().asDict()
    return {"surplus_keys": row["rows"] - row.pop("keys"), **row}


def refuse_surplus(name: str, keys: Sequence[str], surplus: int) -> None:
    if surplus > 0:
        raise DuplicateKeyError(name, keys, surplus)


def promote_state(uf: DataFrame, lake: Lake) -> int:
    profile = key_profile(uf, STATE_KEY).first()
    store_findings(uf.sparkSession, lake, "silver_state", {("uf", "surplus_keys"): profile["surplus"]})
    refuse_surplus("uf", STATE_KEY, profile["surplus"])
    replace_table(uf, lake.clean("uf"))
    return int(profile["rows"])


def promote_goals(tables: dict[str, DataFrame], lake: Lake) -> list[tuple[str, int]]:
    """Promote each goal table on its own key, in order; stop at the first failure.

    All keys are counted before the first write, so the findings cover the tables
    after a failing one.
    """
    profiles = {name: key_profile(tables[name], keys).first() for name, keys in GOAL_TABLES}
    spark = next(iter(tables.values())).sparkSession
    store_findings(spark, lake, "silver_goals", {(name, "surplus_keys"): p["surplus"] for name, p in profiles.items()})
    written = []
    for name, keys in GOAL_TABLES:
        refuse_surplus(name, keys, profiles[name]["surplus"])
        replace_table(tables[name], lake.clean(name))
        written.append((name, int(profiles[name]["rows"])))
    return written


def promote_municipality(municipio: DataFrame, directory: DataFrame, lake: Lake) -> dict[str, int]:
    """Add the state to municipal results, report on the lookup, check the key, write."""
    joined = add_state(municipio, directory)
    found = state_lookup_profile(municipio, directory, MUNICIPAL_KEY)
    findings = {(DIRECTORY, name): found[name] for name in ("directory_rows", "directory_codes")}
    findings |= {("municipio", name): found[name] for name in ("rows_without_state", "surplus_keys")}
    store_findings(municipio.sparkSession, lake, "silver_municipality", findings)
    refuse_surplus("municipio", MUNICIPAL_KEY, found["surplus_keys"])
    replace_table(joined, lake.clean("municipio"))
    return found


def promote_students(students: DataFrame, directory: DataFrame, lake: Lake) -> dict[str, int]:
    """Add the state to landed students, report on the lookup, check the key, write."""
    found = state_lookup_profile(students, directory, STUDENT_KEY)
    findings = {("alunos_eventos", name): found[name] for name in ("rows_without_state", "surplus_keys")}
    store_findings(students.sparkSession, lake, "silver_students", findings)
    refuse_surplus("alunos", STUDENT_KEY, found["surplus_keys"])
    replace_table(add_state(students, directory), lake.clean("alunos"))
    return found


def silver_state(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean state results: ``uf`` unchanged, only if (ano, sigla_uf, rede) never repeats."""
    lake = lake or Lake.fresh(spark, "silver-state")
    promote_state(Sources(spark, source_dir).uf, lake)
    return read_table(spark, lake.clean("uf"))


def silver_goals(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean goal tables, each on its own key; one row per table written."""
    src = Sources(spark, source_dir)
    lake = lake or Lake.fresh(spark, "silver-goals")
    written = promote_goals({name: src.table(name) for name, _ in GOAL_TABLES}, lake)
    return spark.createDataFrame(written, "table_name string, rows bigint")


def silver_municipality(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean municipal results with their state; fails on a repeated key after the join."""
    src = Sources(spark, source_dir)
    lake = lake or Lake.fresh(spark, "silver-municipality")
    promote_municipality(src.municipio, src.diretorio_municipio, lake)
    return read_table(spark, lake.clean("municipio"))


def silver_students(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean students with their state, landed from the student stream.

    Redelivered or re-published events repeat (id_aluno, ano), so on such a
    log the job stops with DuplicateKeyError and writes nothing.
    """
    lake = lake or Lake.fresh(spark, "silver-students")
    raw = stream_students_to_bronze(spark, source_dir, lake)
    promote_students(raw, Sources(spark, source_dir).diretorio_municipio, lake)
    return read_table(spark, lake.clean("alunos"))


# Reference SQL (DuckDB dialect) for the clean tables that pass their key check.
CLEAN_STATE_SQL = "SELECT * FROM uf"

CLEAN_GOALS_SQL = """
SELECT 'meta_alfabetizacao_brasil' AS table_name, count(*)::BIGINT AS rows FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_uf', count(*)::BIGINT FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_municipio', count(*)::BIGINT FROM meta_alfabetizacao_municipio
"""

CLEAN_MUNICIPALITY_SQL = """
SELECT m.*, d.sigla_uf
FROM municipio m
LEFT JOIN diretorio_municipio d ON m.id_municipio IS NOT DISTINCT FROM d.id_municipio
"""
