"""Approximate summaries and samples of student microdata, per state and year.

No job gathers a group's rows in one place: distinct counts use HyperLogLog
sketches per municipality, merged per state, and percentiles work on per-score
counts, so a state holding a third of all students costs a few rows per task
rather than a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import nan_to_null
from litlake.plans.domain import Sources
from litlake.plans.silver import add_state

QUANTILES = (0.10, 0.50, 0.90)
# A distinct-count sketch has 2**SKETCH_BITS cells.
SKETCH_BITS = 14
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20_240_101


def proficiency_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile of proficiency per state and year.

    Scores are first folded into (municipality, year, score) counts, and only
    those look up their state, so a group costs one row per distinct score
    (scores have a fixed resolution), never one row per student. A running count over each
    group's distinct scores then gives, for every score v, the number of
    students at or below v, and each percentile is the score whose count is
    closest to q * n (the smallest such score on a tie). Repeated scores are
    handled exactly, which a rank-based sketch cannot promise.
    """
    group = ["sigla_uf", "ano"]
    src = Sources(spark, source_dir)
    per_town = (
        src.alunos.select("id_municipio", "ano", nan_to_null(F.col("proficiencia")).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("id_municipio", "ano", "p")
        .agg(F.count("*").alias("c"))
    )
    with_state = add_state(per_town, src.diretorio_municipio).where(F.col("sigla_uf").isNotNull())
    per_score = with_state.groupBy(*group, "p").agg(F.sum("c").alias("c"))
    running = Window.partitionBy(*group).orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cumulative = per_score.select(
        *group, "p", F.sum("c").over(running).alias("at_or_below"), F.sum("c").over(whole).alias("n")
    )
    picks = [
        F.min(F.struct(F.abs(F.col("at_or_below") - F.col("n") * F.lit(q)).alias("d"), F.col("p").alias("v")))
        .getField("v")
        .alias(f"p{int(round(q * 100))}")
        for q in QUANTILES
    ]
    return cumulative.groupBy(*group).agg(F.max("n").cast("bigint").alias("n"), *picks)


def distinct_students_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and estimated distinct students per state and year (HyperLogLog, standard error below 1%).

    Each municipality and year has one sketch; the sketches of a state are merged.
    """
    src = Sources(spark, source_dir)
    per_town = src.alunos.groupBy("id_municipio", "ano").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("id_aluno", F.lit(SKETCH_BITS)).alias("sketch")
    )
    with_state = add_state(per_town, src.diretorio_municipio).where(F.col("sigla_uf").isNotNull())
    return with_state.groupBy("sigla_uf", "ano").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_students"),
    )


def uniform_draw(seed: int, columns: list[str]) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the row's values.

    Unlike ``DataFrame.sample`` it does not depend on how rows are split into
    partitions, so the same seed draws the same rows on any cluster.
    """
    bits = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns]).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, so every stratum keeps about that share."""
    return df.where(uniform_draw(seed, df.columns) < F.lit(fraction))


def stratified_student_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of students with their state, within every state and year."""
    src = Sources(spark, source_dir)
    # Exact repeated directory rows would otherwise repeat a student.
    lookup = src.diretorio_municipio.select("id_municipio", "sigla_uf").distinct()
    return add_state(stratified_sample(src.alunos, SAMPLE_FRACTION, SAMPLE_SEED), lookup)
