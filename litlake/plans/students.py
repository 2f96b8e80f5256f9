"""Analyses of student microdata: participation, proficiency and literacy rates.

Student rows are the largest input and one municipality may hold a large
share of them. Every state-level analysis therefore first reduces students to
mergeable partial sums per (municipality code, year[, extra keys]) — counts,
sums of scores and of weights — and only then looks up the state. The lookup
multiplies each partial row by the code's directory rows, which gives exactly
the sums of a row-level left join while moving one row per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import count_where, nan_to_null, safe_share
from litlake.operators.joins import decode_dictionary
from litlake.plans.domain import (
    LITERACY_CUTOFF,
    PUBLIC_NETWORK_MUNICIPAL,
    PUBLIC_NETWORK_STATE,
    PUBLIC_STUDENT_NETWORKS,
    Sources,
)
from litlake.plans.silver import add_state

# Municipalities listed by the heavy-municipality report.
HEAVY_TOP = 20

_PARTIALS = ("students", "assessed", "literate", "sum_prof", "w_assessed", "w_literate", "w_prof")


def _prof() -> Column:
    return nan_to_null(F.col("proficiencia"))


def student_partials(students: DataFrame, by: list[str]) -> DataFrame:
    """Mergeable partial measures of students per group.

    students, assessed (score present), literate (score at or above the
    cut-off), the score sum, and weight sums of assessed and literate rows and
    of weight × score; rows with a null weight add to the counts only.
    """
    prof, w = _prof(), nan_to_null(F.col("peso_aluno"))
    assessed = prof.isNotNull()
    literate = prof >= F.lit(LITERACY_CUTOFF)
    return students.groupBy(*by).agg(
        F.count("*").alias("students"),
        count_where(assessed).alias("assessed"),
        count_where(literate).alias("literate"),
        F.sum(prof).alias("sum_prof"),
        F.sum(F.when(assessed, w)).alias("w_assessed"),
        F.sum(F.when(literate, w)).alias("w_literate"),
        F.sum(w * prof).alias("w_prof"),
    )


def merge_partials(partials: DataFrame, by: list[str], *more: Column) -> DataFrame:
    """Sum partial measures up to coarser groups, with any ``more`` aggregates over the partial rows."""
    return partials.groupBy(*by).agg(
        *[(F.sum(c).cast("bigint") if c in ("students", "assessed", "literate") else F.sum(c)).alias(c) for c in _PARTIALS],
        *more,
    )


def literacy_rate() -> Column:
    """100 × weight of literate students / weight of assessed students; null without assessed weight."""
    return F.when(F.col("w_assessed") != 0, F.lit(100.0) * F.coalesce(F.col("w_literate"), F.lit(0.0)) / F.col("w_assessed"))


def partials_by_state(students: DataFrame, directory: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Partial measures per (state, year, extra keys); students without a state are left out."""
    keys = ["ano", *(extra or [])]
    per_code = student_partials(students, ["id_municipio", *keys])
    with_state = add_state(per_code, directory).where(F.col("sigla_uf").isNotNull())
    return merge_partials(with_state, ["sigla_uf", *keys])


def proficiency_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students, assessed students, and plain and weighted mean score per state and year."""
    src = Sources(spark, source_dir)
    m = partials_by_state(src.alunos, src.diretorio_municipio)
    return m.select(
        "sigla_uf", "ano", "students", "assessed",
        F.when(F.col("assessed") > 0, F.col("sum_prof") / F.col("assessed")).alias("mean"),
        F.when(F.col("assessed") > 0, safe_share(F.col("w_prof"), F.col("w_assessed"))).alias("weighted_mean"),
    )


def municipal_student_rates(students: DataFrame, *more: str) -> DataFrame:
    """Counts and weighted literacy rate per municipality and year; ``more`` columns depend on the municipality."""
    m = student_partials(students, ["id_municipio", "ano", *more])
    return m.select("id_municipio", "ano", *more, F.col("students").cast("bigint"), F.col("assessed").cast("bigint"),
                    F.col("literate").cast("bigint"), literacy_rate().alias("rate"))


def student_literacy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted literacy rate per municipality and year derived from student scores."""
    return municipal_student_rates(Sources(spark, source_dir).alunos)


def public_students(students: DataFrame) -> DataFrame:
    return students.where(F.col("rede").isin(*PUBLIC_STUDENT_NETWORKS))


def published_vs_student_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published public-network municipal rates against rates derived from public-school students."""
    src = Sources(spark, source_dir)
    derived = municipal_student_rates(public_students(src.alunos)).select(
        "id_municipio", "ano", F.col("rate").alias("student_rate")
    )
    published = src.municipio.where(F.col("rede") == PUBLIC_NETWORK_MUNICIPAL).select(
        "id_municipio", "ano", nan_to_null(F.col("taxa_alfabetizacao")).alias("published_rate")
    )
    both = published.join(derived, ["id_municipio", "ano"], "inner")
    return both.select("id_municipio", "ano", "published_rate", "student_rate",
                       (F.col("published_rate") - F.col("student_rate")).alias("difference"))


def participation_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled, present, booklet filled and scored students per municipality and year."""
    students = Sources(spark, source_dir).alunos
    present = F.col("presenca") == "1"
    out = students.groupBy("id_municipio", "ano").agg(
        F.count("*").cast("bigint").alias("students"),
        count_where(present).alias("present"),
        count_where(present & (F.col("preenchimento_caderno") == "1")).alias("filled"),
        count_where(_prof().isNotNull()).alias("assessed"),
    )
    return out.withColumn("participation", safe_share(F.col("present"), F.col("students")))


def school_literacy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted literacy rate per school and year, with the municipality codes its rows use."""
    # One partial row per municipality of a school, so counting rows counts municipalities.
    per_town = student_partials(Sources(spark, source_dir).alunos, ["id_escola", "ano", "id_municipio"])
    m = merge_partials(per_town, ["id_escola", "ano"], F.count("id_municipio").alias("municipalities"))
    return m.select("id_escola", "ano", "assessed", "literate", literacy_rate().alias("rate"), "municipalities")


def students_assessed_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students with a row in the previous year, with their change in score.

    One window per student looks exactly one year back, so the rows are
    shuffled once, by the student code, which is evenly spread. A student with
    two rows in one year fails the query while it runs.
    """
    by_year = Window.partitionBy("id_aluno").orderBy("ano")
    year_before, same_year = by_year.rangeBetween(-1, -1), by_year.rangeBetween(0, 0)
    rows = (
        Sources(spark, source_dir).alunos.where(F.col("id_aluno").isNotNull() & F.col("ano").isNotNull())
        .select("id_aluno", "ano", "id_municipio", _prof().alias("proficiencia"))
        .withColumns({
            "copies": F.count("*").over(same_year),
            "before": F.first(F.struct("proficiencia", "id_municipio")).over(year_before),
        })
    )
    repeated = F.when(F.col("copies") > 1, F.raise_error(F.lit("a student appears twice in one year")).cast("boolean"))
    return rows.where(F.coalesce(repeated, F.col("before").isNotNull())).select(
        "id_aluno", "ano", F.col("before.proficiencia").alias("previous"), "proficiencia",
        (F.col("proficiencia") - F.col("before.proficiencia")).alias("change"),
        (F.col("id_municipio") == F.col("before.id_municipio")).alias("same_municipality"),
    )


def heavy_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The municipalities with the most student rows and their share of all students.

    The total is a scalar subquery; the ordered limit keeps only the top rows
    per task before the final merge.
    """
    students = Sources(spark, source_dir).alunos
    total = students.select(F.count("*")).scalar()
    per = students.groupBy("id_municipio").agg(F.count("*").cast("bigint").alias("students"))
    top = per.orderBy(F.col("students").desc(), F.col("id_municipio").asc()).limit(HEAVY_TOP)
    order = Window.orderBy(F.col("students").desc(), F.col("id_municipio").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "id_municipio", "students",
        (F.col("students") / total).alias("share"),
    )


def students_by_network_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students per state, year and school network decoded with the student-scoped dictionary."""
    src = Sources(spark, source_dir)
    assessed = _prof().isNotNull()
    per_code = src.alunos.groupBy("id_municipio", "ano", "rede").agg(
        F.count("*").alias("students"), count_where(assessed).alias("assessed")
    )
    with_state = add_state(per_code, src.diretorio_municipio)
    decoded = decode_dictionary(with_state, src.dicionario, "alunos", "rede", "rede", "rede_label")
    return decoded.groupBy("sigla_uf", "ano", "rede_label").agg(
        F.sum("students").cast("bigint").alias("students"), F.sum("assessed").cast("bigint").alias("assessed")
    )


def state_rate_from_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """State literacy rate derived from public-school students against the published state rate."""
    src = Sources(spark, source_dir)
    m = partials_by_state(public_students(src.alunos), src.diretorio_municipio)
    derived = m.select("sigla_uf", "ano", F.col("assessed").cast("bigint"), literacy_rate().alias("student_rate"))
    published = src.uf.where(F.col("rede") == PUBLIC_NETWORK_STATE).select(
        "sigla_uf", "ano", nan_to_null(F.col("taxa_alfabetizacao")).alias("published_rate")
    )
    out = derived.join(published, ["sigla_uf", "ano"], "left")
    return out.select("sigla_uf", "ano", "assessed", "student_rate", "published_rate",
                      (F.col("published_rate") - F.col("student_rate")).alias("difference"))


def literacy_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted share of assessed students below and at or above the cut-off, per state and year."""
    src = Sources(spark, source_dir)
    prof = _prof()
    band = F.when(prof < F.lit(LITERACY_CUTOFF), "below").otherwise("literate")
    scored = src.alunos.where(prof.isNotNull()).withColumn("band", band)
    per_code = scored.groupBy("id_municipio", "ano", "band").agg(
        F.count("*").alias("students"), F.sum(nan_to_null(F.col("peso_aluno"))).alias("weight")
    )
    with_state = add_state(per_code, src.diretorio_municipio).where(F.col("sigla_uf").isNotNull())
    per = with_state.groupBy("sigla_uf", "ano", "band").agg(
        F.sum("students").cast("bigint").alias("students"), F.sum("weight").alias("weight")
    )
    group_total = F.sum("weight").over(Window.partitionBy("sigla_uf", "ano"))
    return per.withColumn("weight_share", safe_share(F.col("weight"), group_total))


# Reference SQL (DuckDB dialect); the literacy cut-off is 743 points.
_WITH_STATE = """(SELECT a.*, d.sigla_uf FROM alunos a
    LEFT JOIN diretorio_municipio d ON a.id_municipio IS NOT DISTINCT FROM d.id_municipio)"""

PROFICIENCY_BY_STATE_SQL = f"""
SELECT sigla_uf, ano, count(*)::BIGINT AS students, count(proficiencia)::BIGINT AS assessed,
       avg(proficiencia) AS mean,
       sum(peso_aluno * proficiencia) / sum(peso_aluno) FILTER (WHERE proficiencia IS NOT NULL) AS weighted_mean
FROM {_WITH_STATE} s WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf, ano
"""

_RATE = """100.0 * coalesce(sum(peso_aluno) FILTER (WHERE proficiencia >= 743), 0)
           / nullif(sum(peso_aluno) FILTER (WHERE proficiencia IS NOT NULL), 0)"""

STUDENT_RATE_SQL = f"""
SELECT id_municipio, ano, count(*)::BIGINT AS students, count(proficiencia)::BIGINT AS assessed,
       count(*) FILTER (WHERE proficiencia >= 743)::BIGINT AS literate, {_RATE} AS rate
FROM alunos GROUP BY id_municipio, ano
"""

PUBLISHED_VS_STUDENT_SQL = f"""
WITH s AS (SELECT id_municipio, ano, {_RATE} AS student_rate FROM alunos
           WHERE rede IN ('1', '2', '3') GROUP BY id_municipio, ano)
SELECT m.id_municipio, m.ano, m.taxa_alfabetizacao AS published_rate, s.student_rate,
       m.taxa_alfabetizacao - s.student_rate AS difference
FROM municipio m JOIN s ON m.id_municipio = s.id_municipio AND m.ano = s.ano
WHERE m.rede = '6'
"""

PARTICIPATION_SQL = """
SELECT id_municipio, ano, count(*)::BIGINT AS students,
       count(*) FILTER (WHERE presenca = '1')::BIGINT AS present,
       count(*) FILTER (WHERE presenca = '1' AND preenchimento_caderno = '1')::BIGINT AS filled,
       count(proficiencia)::BIGINT AS assessed,
       (count(*) FILTER (WHERE presenca = '1'))::DOUBLE / count(*) AS participation
FROM alunos GROUP BY id_municipio, ano
"""

SCHOOL_RATE_SQL = f"""
SELECT id_escola, ano, count(proficiencia)::BIGINT AS assessed,
       count(*) FILTER (WHERE proficiencia >= 743)::BIGINT AS literate, {_RATE} AS rate,
       count(DISTINCT id_municipio)::BIGINT AS municipalities
FROM alunos GROUP BY id_escola, ano
"""

ASSESSED_TWICE_SQL = """
SELECT c.id_aluno, c.ano, p.proficiencia AS previous, c.proficiencia, c.proficiencia - p.proficiencia AS change,
       c.id_municipio = p.id_municipio AS same_municipality
FROM alunos c JOIN alunos p ON c.id_aluno = p.id_aluno AND c.ano = p.ano + 1
"""

HEAVY_MUNICIPALITIES_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, id_municipio))::INTEGER AS rank, id_municipio, n AS students,
       n::DOUBLE / (SELECT count(*) FROM alunos) AS share
FROM (SELECT id_municipio, count(*)::BIGINT AS n FROM alunos GROUP BY id_municipio)
ORDER BY n DESC, id_municipio LIMIT 20
"""

STUDENTS_BY_NETWORK_SQL = f"""
WITH dic AS (SELECT DISTINCT chave, valor FROM dicionario WHERE id_tabela = 'alunos' AND nome_coluna = 'rede')
SELECT s.sigla_uf, s.ano, dic.valor AS rede_label, count(*)::BIGINT AS students,
       count(s.proficiencia)::BIGINT AS assessed
FROM {_WITH_STATE} s LEFT JOIN dic ON s.rede = dic.chave
GROUP BY s.sigla_uf, s.ano, dic.valor
"""

STATE_RATE_FROM_STUDENTS_SQL = f"""
WITH s AS (SELECT sigla_uf, ano, count(proficiencia)::BIGINT AS assessed, {_RATE} AS student_rate
           FROM {_WITH_STATE} x WHERE rede IN ('1', '2', '3') AND sigla_uf IS NOT NULL GROUP BY sigla_uf, ano)
SELECT s.sigla_uf, s.ano, s.assessed, s.student_rate, u.taxa_alfabetizacao AS published_rate,
       u.taxa_alfabetizacao - s.student_rate AS difference
FROM s LEFT JOIN uf u ON u.sigla_uf = s.sigla_uf AND u.ano = s.ano AND u.rede = '5'
"""

LITERACY_BAND_SQL = f"""
WITH b AS (
    SELECT sigla_uf, ano, CASE WHEN proficiencia < 743 THEN 'below' ELSE 'literate' END AS band,
           count(*)::BIGINT AS students, sum(peso_aluno) AS weight
    FROM {_WITH_STATE} s WHERE proficiencia IS NOT NULL AND sigla_uf IS NOT NULL
    GROUP BY sigla_uf, ano, band
)
SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY sigla_uf, ano), 0) AS weight_share FROM b
"""
