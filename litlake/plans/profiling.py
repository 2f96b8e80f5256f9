"""Source profiling and data-quality reports: keys, shapes, nulls, schemas, codes, directory.

Each report is one aggregation per table, unioned into a single result, so a
report costs one scan of each table it covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.columns import count_where, is_missing
from litlake.operators.joins import decode_dictionary
from litlake.operators.quality import key_profile, null_profile, table_shape
from litlake.plans.domain import MUNICIPAL_KEY, NATIONAL_GOAL_KEY, STATE_KEY, STUDENT_KEY, Sources
from litlake.plans.territory import with_match_flag
from litlake.sources.catalog import read_source
from litlake.streaming.events import STUDENT_PAYLOAD_SCHEMA, decode_payloads

# Tables covered by the shape and null profiles, in report order.
PROFILED_TABLES = (
    "dicionario", "uf", "municipio", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio", "diretorio_municipio", "alunos", "alunos_eventos",
)

# Composite key of each table, as checked before the clean layer.
TABLE_KEYS = (
    ("uf", STATE_KEY),
    ("municipio", MUNICIPAL_KEY),
    ("meta_alfabetizacao_brasil", NATIONAL_GOAL_KEY),
    ("meta_alfabetizacao_uf", STATE_KEY),
    ("meta_alfabetizacao_municipio", MUNICIPAL_KEY),
    ("alunos", STUDENT_KEY),
    ("diretorio_municipio", ("id_municipio",)),
    ("alunos_eventos", STUDENT_KEY),
)

# Columns and types the jobs require of each source.
_GOALS = ("meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio")
REQUIRED_COLUMNS = (
    *[(t, "ano", "bigint") for t in ("uf", "municipio", *_GOALS, "alunos")],
    *[(t, "rede", "string") for t in ("uf", "municipio", *_GOALS)],
    *[(t, "sigla_uf", "string") for t in ("uf", "meta_alfabetizacao_uf", "diretorio_municipio")],
    *[(t, "id_municipio", "string") for t in ("municipio", "meta_alfabetizacao_municipio", "diretorio_municipio", "alunos")],
    ("meta_alfabetizacao_municipio", "taxa_alfabetizacao", "double"),
    ("alunos", "id_aluno", "string"),
    ("alunos", "proficiencia", "double"),
)

# (table, column) pairs whose codes should all be labelled by the dictionary.
CODED_COLUMNS = (
    ("uf", "rede"), ("municipio", "rede"), ("alunos", "rede"),
    ("alunos", "presenca"), ("alunos", "preenchimento_caderno"),
)

# A centroid is POINT(<longitude> <latitude>) with decimal numbers.
POINT_PATTERN = r"^POINT *\((-?[0-9]+(?:\.[0-9]+)?) +(-?[0-9]+(?:\.[0-9]+)?)\)\z"

# Level shares are not collected in this year.
NO_LEVEL_SHARES_YEAR = 2023


def _keyed_table(src: Sources, name: str) -> DataFrame:
    if name == "alunos_eventos":
        return decode_payloads(src.alunos_eventos)
    return src.table(name)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct keys, surplus rows and repeated keys of every keyed source."""
    src = Sources(spark, source_dir)
    parts = [
        key_profile(_keyed_table(src, name), keys).select(F.lit(name).alias("table_name"), "*")
        for name, keys in TABLE_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (id_aluno, ano) carried by more than one student event, with copies and distinct payloads.

    One grouped pass over the decoded log; map-side partial aggregation keeps a
    hot key to one row per task before the shuffle.
    """
    decoded = decode_payloads(Sources(spark, source_dir).alunos_eventos)
    row = F.struct(*[F.col(f"`{c}`") for c in decoded.columns])
    return (
        decoded.groupBy(*STUDENT_KEY)
        .agg(F.count("*").cast("bigint").alias("copies"), F.count_distinct(row).cast("bigint").alias("distinct_payloads"))
        .where(F.col("copies") > 1)
    )


def bridge_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct codes, repeated codes and rows without a state of the municipal directory."""
    directory = Sources(spark, source_dir).diretorio_municipio
    per_code = directory.groupBy("id_municipio").agg(
        F.count("*").alias("n"), count_where(F.col("sigla_uf").isNull()).alias("nulls")
    )
    return per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("id_municipio").cast("bigint").alias("distinct_ids"),
        count_where(F.col("id_municipio").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_state_rows"),
    )


def bridge_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory codes listed more than once, and whether any fact table uses them."""
    src = Sources(spark, source_dir)
    directory = src.diretorio_municipio
    repeated = directory.where(F.col("id_municipio").isNotNull()).groupBy("id_municipio").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in directory.columns])).cast("bigint").alias("distinct_rows"),
    ).where(F.col("rows") > 1)
    used = None
    for name in ("municipio", "meta_alfabetizacao_municipio", "alunos"):
        codes = src.table(name).select("id_municipio").distinct()
        used = codes if used is None else used.unionByName(codes)
    return with_match_flag(repeated, used, ["id_municipio"], "used")


def _tables(src: Sources) -> dict[str, DataFrame]:
    return {name: src.table(name) for name in PROFILED_TABLES}


def table_shape_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column names of each source table."""
    return table_shape(spark, _tables(Sources(spark, source_dir)))


def null_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) of every column of every source table."""
    return null_profile(_tables(Sources(spark, source_dir)))


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each required (table, column) with its expected and actual type.

    Only the schemas are read (from the Parquet footers); no data is scanned.
    """
    src = Sources(spark, source_dir)
    schemas = {t: src.table(t).schema for t in {t for t, _, _ in REQUIRED_COLUMNS}}
    rows = []
    for table, column, expected in REQUIRED_COLUMNS:
        fields = {f.name: f.dataType.simpleString() for f in schemas[table].fields}
        actual = fields.get(column)
        rows.append((table, column, expected, actual, actual == expected))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string, ok boolean"
    )


def explain_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values split into those a rule explains and those it does not."""
    src = Sources(spark, source_dir)
    parts = []
    students = src.alunos
    absent = (F.col("presenca") == "0") | (F.col("preenchimento_caderno") == "0")
    missing = is_missing(students, "proficiencia")
    parts.append(students.agg(
        F.lit("alunos").alias("table_name"), F.lit("proficiencia").alias("column_name"),
        count_where(missing).alias("missing"), count_where(missing & absent).alias("explained"),
    ))
    for table in ("municipio", "uf"):
        df = src.table(table)
        levels = [c for c in df.columns if c.startswith("proporcao_aluno_nivel_")]
        no_shares = F.col("ano") == NO_LEVEL_SHARES_YEAR
        wide = df.agg(*[
            agg
            for i, c in enumerate(levels)
            for agg in (count_where(is_missing(df, c)).alias(f"m{i}"),
                        count_where(is_missing(df, c) & no_shares).alias(f"e{i}"))
        ])
        stack = ", ".join(f"'{c}', m{i}, e{i}" for i, c in enumerate(levels))
        parts.append(wide.selectExpr(
            f"'{table}' AS table_name", f"stack({len(levels)}, {stack}) AS (column_name, missing, explained)"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", F.col("missing").cast("bigint"), F.col("explained").cast("bigint"),
        (F.col("missing") - F.col("explained")).cast("bigint").alias("unexplained"),
    )


def decode_municipal_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results' network codes decoded with the dictionary scoped to that table and column."""
    src = Sources(spark, source_dir)
    results = src.municipio.select("ano", "id_municipio", "rede")
    return decode_dictionary(results, src.dicionario, "municipio", "rede", "rede", "rede_label")


def dictionary_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes used in coded columns, with their row counts and whether the dictionary labels them."""
    src = Sources(spark, source_dir)
    columns: dict[str, list[str]] = {}
    for table, column in CODED_COLUMNS:
        columns.setdefault(table, []).append(column)
    # Each table is read once: its coded columns are counted together, then told apart.
    parts = []
    for table, coded in columns.items():
        each = F.array(*[F.struct(F.lit(c).alias("nome_coluna"), F.col(c).alias("code")) for c in coded])
        counts = src.table(table).groupBy(*coded).agg(F.count("*").alias("n"))
        parts.append(counts.select(F.lit(table).alias("id_tabela"), F.inline(each), "n"))
    used = reduce(DataFrame.unionByName, parts).where(F.col("code").isNotNull())
    used = used.groupBy("id_tabela", "nome_coluna", "code").agg(F.sum("n").cast("bigint").alias("rows"))
    labelled = src.dicionario.where(F.col("valor").isNotNull()).select(
        "id_tabela", "nome_coluna", F.col("chave").alias("code")
    )
    return with_match_flag(used, labelled, ["id_tabela", "nome_coluna", "code"], "labelled")


def with_coordinates(directory: DataFrame) -> DataFrame:
    """Directory rows with lon and lat, parsed from the centroid text, and whether they are a valid point."""
    text = F.col("centroide")
    matches = text.rlike(POINT_PATTERN)
    part = lambda group: F.when(matches, F.regexp_extract(text, POINT_PATTERN, group).cast("double"))
    parsed = directory.withColumns({"lon": part(1), "lat": part(2)})
    valid = F.coalesce(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90), F.lit(False))
    return parsed.withColumn("valid", valid)


def directory_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longitude and latitude parsed from each directory row's centroid text, with a validity flag."""
    return with_coordinates(read_source(spark, source_dir, "diretorio_municipio")).select("id_municipio", "lon", "lat", "valid")


# Reference SQL (DuckDB dialect).
def _key_sql(table: str, keys: tuple[str, ...], source: str | None = None) -> str:
    cols = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus, count(*) FILTER (WHERE n > 1)::BIGINT AS keys_repeated
FROM (SELECT {cols}, count(*) AS n FROM {source or table} GROUP BY {cols})"""


_DECODED_EVENTS = """(SELECT json_extract_string(data, '$.id_aluno') AS id_aluno,
       TRY_CAST(json_extract(data, '$.ano') AS BIGINT) AS ano FROM alunos_eventos)"""

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _key_sql(t, k, _DECODED_EVENTS if t == "alunos_eventos" else None) for t, k in TABLE_KEYS
)

def _payload_field_sql(field) -> str:
    sql_type = {"bigint": "BIGINT", "double": "DOUBLE"}.get(field.dataType.simpleString())
    if sql_type is None:
        return f"json_extract_string(data, '$.{field.name}') AS {field.name}"
    return f"TRY_CAST(json_extract(data, '$.{field.name}') AS {sql_type}) AS {field.name}"


_DECODED_PAYLOADS = "(SELECT " + ", ".join(_payload_field_sql(f) for f in STUDENT_PAYLOAD_SCHEMA.fields) + " FROM alunos_eventos)"

DUPLICATE_KEY_LISTING_SQL = f"""
SELECT id_aluno, ano, count(*)::BIGINT AS copies, count(DISTINCT e)::BIGINT AS distinct_payloads
FROM {_DECODED_PAYLOADS} e
GROUP BY id_aluno, ano HAVING count(*) > 1
"""

BRIDGE_PROFILE_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT id_municipio)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM (SELECT id_municipio FROM diretorio_municipio WHERE id_municipio IS NOT NULL
                              GROUP BY id_municipio HAVING count(*) > 1))::BIGINT AS repeated_ids,
       count(*) FILTER (WHERE sigla_uf IS NULL)::BIGINT AS null_state_rows
FROM diretorio_municipio
"""

BRIDGE_DUPLICATE_IDS_SQL = """
WITH used AS (SELECT id_municipio FROM municipio UNION SELECT id_municipio FROM meta_alfabetizacao_municipio
              UNION SELECT id_municipio FROM alunos)
SELECT d.id_municipio, count(*)::BIGINT AS rows, count(DISTINCT d)::BIGINT AS distinct_rows,
       d.id_municipio IN (SELECT id_municipio FROM used WHERE id_municipio IS NOT NULL) AS used
FROM diretorio_municipio d WHERE d.id_municipio IS NOT NULL
GROUP BY d.id_municipio HAVING count(*) > 1
"""

EXPLAIN_NULLS_SQL = "\nUNION ALL\n".join(
    [
        """SELECT 'alunos' AS table_name, 'proficiencia' AS column_name,
       count(*) FILTER (WHERE proficiencia IS NULL OR isnan(proficiencia))::BIGINT AS missing,
       count(*) FILTER (WHERE (proficiencia IS NULL OR isnan(proficiencia))
                          AND (presenca = '0' OR preenchimento_caderno = '0'))::BIGINT AS explained,
       (count(*) FILTER (WHERE proficiencia IS NULL OR isnan(proficiencia))
        - count(*) FILTER (WHERE (proficiencia IS NULL OR isnan(proficiencia))
                             AND (presenca = '0' OR preenchimento_caderno = '0')))::BIGINT AS unexplained
FROM alunos"""
    ]
    + [
        f"""SELECT '{t}', 'proporcao_aluno_nivel_{i}',
       count(*) FILTER (WHERE proporcao_aluno_nivel_{i} IS NULL OR isnan(proporcao_aluno_nivel_{i}))::BIGINT,
       count(*) FILTER (WHERE (proporcao_aluno_nivel_{i} IS NULL OR isnan(proporcao_aluno_nivel_{i})) AND ano = 2023)::BIGINT,
       count(*) FILTER (WHERE (proporcao_aluno_nivel_{i} IS NULL OR isnan(proporcao_aluno_nivel_{i}))
                          AND ano IS DISTINCT FROM 2023)::BIGINT
FROM {t}"""
        for t in ("municipio", "uf")
        for i in range(1, 9)
    ]
)

DECODE_DICTIONARY_SQL = """
WITH dic AS (SELECT DISTINCT chave, valor FROM dicionario WHERE id_tabela = 'municipio' AND nome_coluna = 'rede')
SELECT m.ano, m.id_municipio, m.rede, dic.valor AS rede_label
FROM municipio m LEFT JOIN dic ON m.rede = dic.chave
"""

DICTIONARY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS id_tabela, '{c}' AS nome_coluna, u.code, u.rows,
       EXISTS (SELECT 1 FROM dicionario d WHERE d.id_tabela = '{t}' AND d.nome_coluna = '{c}'
               AND d.chave = u.code AND d.valor IS NOT NULL) AS labelled
FROM (SELECT {c} AS code, count(*)::BIGINT AS rows FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) u"""
    for t, c in CODED_COLUMNS
)

DIRECTORY_COORDINATES_SQL = """
WITH p AS (
    SELECT id_municipio,
           CASE WHEN regexp_full_match(centroide, 'POINT *\\((-?[0-9]+(\\.[0-9]+)?) +(-?[0-9]+(\\.[0-9]+)?)\\)')
                THEN CAST(regexp_extract(centroide, 'POINT *\\((-?[0-9.]+) +(-?[0-9.]+)\\)', 1) AS DOUBLE) END AS lon,
           CASE WHEN regexp_full_match(centroide, 'POINT *\\((-?[0-9]+(\\.[0-9]+)?) +(-?[0-9]+(\\.[0-9]+)?)\\)')
                THEN CAST(regexp_extract(centroide, 'POINT *\\((-?[0-9.]+) +(-?[0-9.]+)\\)', 2) AS DOUBLE) END AS lat
    FROM diretorio_municipio
)
SELECT id_municipio, lon, lat,
       coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS valid
FROM p
"""
