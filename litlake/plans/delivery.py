"""Deliveries into a lasting lake: students from the stream, and new versions of the municipal results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlake.operators.changes import table_changes
from litlake.plans.bronze import bronze_students_full_reload, raw_student_table, source_log_stream, student_landing
from litlake.plans.domain import MUNICIPAL_KEY, STUDENT_KEY, Sources
from litlake.plans.live import decoded_log, students_merge
from litlake.plans.silver import add_state, refuse_surplus, state_lookup_profile
from litlake.plans.students import municipal_student_rates
from litlake.sources.catalog import BATCH_SOURCES, STUDENT_DELIVERIES, STUDENT_EVENTS, source_path
from litlake.sources.lake import Lake, store_findings
from litlake.sources.tables import current, publish, read_commit, read_table, replace_table, stage
from litlake.streaming.events import STUDENT_PAYLOAD_SCHEMA, decode_payloads
from litlake.streaming.landing import Landing
from litlake.streaming.merging import replaced_rows

MUNICIPAL_LITERACY = "alfabetizacao_municipio"
MUNICIPAL_CHANGES = "municipio_mudancas"
DELIVERY_SCHEMA = "run string, read_records bigint, raw_rows bigint, clean_rows bigint, updated_rows bigint"


def promote_delivery(students: DataFrame, directory: DataFrame, lake: Lake) -> None:
    """Write the clean students and the municipal table, and show both at one moment.

    A repeated (id_aluno, ano) stops the job before it writes either. Should it stop
    later, readers still see the two earlier tables, never a new one beside an old one.
    """
    spark = students.sparkSession
    found = state_lookup_profile(students, directory, STUDENT_KEY)
    findings = {(STUDENT_DELIVERIES, name): found[name] for name in ("rows_without_state", "surplus_keys")}
    store_findings(spark, lake, "student_delivery", findings)
    refuse_surplus("alunos", STUDENT_KEY, found["surplus_keys"])
    clean_uri, municipal_uri = lake.clean("alunos"), lake.analytic(MUNICIPAL_LITERACY)
    clean = stage(add_state(students, directory), clean_uri)
    rates = municipal_student_rates(read_commit(spark, clean_uri, clean), "sigla_uf")
    publish(spark, {clean_uri: clean, municipal_uri: stage(rates, municipal_uri, partition_by="ano")})


def student_delivery_end_to_end(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land the delivered students, promote them, and return the published municipal table.

    Another run only lands what came since and replaces both tables.
    """
    lake = lake or Lake.fresh(spark, "student-delivery")
    landing = Landing(spark, raw_student_table(lake), source_path(source_dir, STUDENT_DELIVERIES), STUDENT_PAYLOAD_SCHEMA)
    landing.drain(decode_payloads(source_log_stream(spark, source_dir, STUDENT_DELIVERIES)))
    promote_delivery(read_table(spark, raw_student_table(lake)), Sources(spark, source_dir).diretorio_municipio, lake)
    return read_table(spark, lake.analytic(MUNICIPAL_LITERACY))


def replace_municipal_results(delivered: DataFrame, lake: Lake) -> DataFrame:
    """Replace the lake's raw municipal results by a new delivery, and return what that changed.

    The report is stored before the copy is replaced. A repeated key, in the copy or in the
    delivery, stops the job and leaves both as they were.
    """
    spark = delivered.sparkSession
    copy = lake.raw(next(s for s in BATCH_SOURCES if s.name == "municipio"))
    replace_table(table_changes(read_table(spark, copy), delivered, MUNICIPAL_KEY), lake.clean(MUNICIPAL_CHANGES))
    replace_table(delivered, copy)
    return read_table(spark, lake.clean(MUNICIPAL_CHANGES))


def _student_counts(spark: SparkSession, lake: Lake) -> tuple[int, int]:
    """The rows of the raw student table, as its landing counted them, and of the clean one."""
    raw = current(spark, raw_student_table(lake))
    return int(raw.notes["rows"]), read_table(spark, lake.clean("alunos")).count()


def deliver_students(spark: SparkSession, source_dir: str, directory: DataFrame, lake: Lake, run: str) -> DataFrame:
    """Take what the student log gained since the last run into the raw and the clean student table.

    Returns one row: the records read, the rows of both tables, and how many earlier clean
    rows a later arrival replaced. Each table keeps its own progress, so a run that stops
    between them is made good by the next one.
    """
    clean_uri = lake.clean("alunos")
    landing = student_landing(spark, source_dir, lake)
    landed_before, clean_before = int(landing.commit.notes["rows"]), current(spark, clean_uri)
    landing.drain(decode_payloads(source_log_stream(spark, source_dir)))
    merge = students_merge(spark, source_path(source_dir, STUDENT_EVENTS), directory, clean_uri)
    merge.drain(decoded_log(source_log_stream(spark, source_dir)))
    updated = replaced_rows(spark, clean_uri, clean_before, current(spark, clean_uri), STUDENT_KEY) if clean_before else 0
    read = int(landing.commit.notes["rows"]) - landed_before
    return spark.createDataFrame([(run, read, *_student_counts(spark, lake), updated)], DELIVERY_SCHEMA)


def reload_students(spark: SparkSession, source_dir: str, lake: Lake, run: str) -> DataFrame:
    """Replace the raw student table from the whole log so far, and leave the clean one alone.

    Returns the same row as ``deliver_students``, which goes on after the reloaded records.
    """
    bronze_students_full_reload(spark, source_dir, lake)
    raw, clean = _student_counts(spark, lake)
    return spark.createDataFrame([(run, raw, raw, clean, 0)], DELIVERY_SCHEMA)


# Reference SQL (DuckDB dialect).
STUDENT_DELIVERY_SQL = """
WITH students AS (
    SELECT json_extract_string(data, '$.id_municipio') AS id_municipio, TRY_CAST(json_extract(data, '$.ano') AS BIGINT) AS ano,
           TRY_CAST(json_extract(data, '$.proficiencia') AS DOUBLE) AS raw_score,
           TRY_CAST(json_extract(data, '$.peso_aluno') AS DOUBLE) AS weight
    FROM alunos_remessas
), scored AS (SELECT *, CASE WHEN isnan(raw_score) THEN NULL ELSE raw_score END AS score FROM students)
SELECT s.id_municipio, s.ano, d.sigla_uf, count(*)::BIGINT AS students, count(score)::BIGINT AS assessed,
       count(*) FILTER (WHERE score >= 743)::BIGINT AS literate,
       CASE WHEN sum(weight) FILTER (WHERE score IS NOT NULL) <> 0
            THEN 100.0 * coalesce(sum(weight) FILTER (WHERE score >= 743), 0) / sum(weight) FILTER (WHERE score IS NOT NULL) END AS rate
FROM scored s LEFT JOIN diretorio_municipio d ON s.id_municipio IS NOT DISTINCT FROM d.id_municipio
GROUP BY s.id_municipio, s.ano, d.sigla_uf
"""
