"""The clean student table from a log with repeated or malformed events, which are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from litlake.operators.joins import enrich_unique
from litlake.plans.domain import STUDENT_KEY, Sources
from litlake.plans.live import PAYLOAD_COLUMNS, arrival_order
from litlake.sources.catalog import STUDENT_EVENTS
from litlake.sources.lake import Lake, store_findings
from litlake.sources.tables import Commit, discard, publish, read_commit, read_table, stage
from litlake.streaming.events import STUDENT_PAYLOAD_SCHEMA

QUARANTINE = "alunos_quarentena"
QUARANTINE_COLUMNS = ("shard_id", "sequence_number", "arrival_ts", "reason", "id_aluno", "ano", "data")
CLEAN, MALFORMED, REPEATED = "clean", "malformed", "repeated"
_PARSE = {"allowNonNumericNumbers": "true"}
_INTEGER = "^-?[0-9]+$"


def _typed(value: Column, text: Column, kind: DataType) -> tuple[Column, Column]:
    """A payload value as ``kind``, and whether it is null, NaN or of that kind."""
    found = F.schema_of_variant(value)
    number = F.when(found.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))
    if isinstance(kind, StringType):
        typed = F.when(found == "STRING", F.try_variant_get(value, "$", "string"))
    elif isinstance(kind, LongType):
        typed = F.when(number.isNotNull() & text.rlike(_INTEGER), F.try_variant_get(value, "$", "bigint"))
    else:
        typed = F.when(F.abs(number) < float("inf"), number)
    return typed, value.isNull() | (found == "VOID") | F.coalesce(F.isnan(number), F.lit(False)) | typed.isNotNull()


def checked_payloads(log: DataFrame, schema: StructType = STUDENT_PAYLOAD_SCHEMA) -> DataFrame:
    """Every record with its payload columns and ``well_formed``.

    A payload is well formed if it is exactly one JSON object and each declared column holds
    a string, a whole number within 64 bits or a finite number, as declared, or null, NaN or
    nothing. The parser ignores what follows a value. So the text is read once
    inside an array and once inside an object: no stray text fits both.
    """
    listed = F.from_json(F.concat(F.lit("["), "data", F.lit("]")), "array<map<string,variant>>", _PARSE)
    framed = F.from_json(F.concat(F.lit('{"record":'), "data", F.lit("}")), "record map<string,string>", _PARSE)
    parsed = log.select("*", F.when(F.size(listed) == 1, F.get(listed, F.lit(0))).alias("__values"), framed["record"].alias("__texts"))
    fields, fits = {}, F.col("__values").isNotNull() & F.col("__texts").isNotNull()
    for field in schema.fields:
        value, text = (F.try_element_at(F.col(c), F.lit(field.name)) for c in ("__values", "__texts"))
        fields[field.name], fit = _typed(value, text, field.dataType)
        fits = fits & fit
    return parsed.select(*log.columns, *[c.alias(n) for n, c in fields.items()], F.coalesce(fits, F.lit(False)).alias("well_formed"))


def judge_events(log: DataFrame) -> DataFrame:
    """Every record with its payload columns and ``reason``: clean, malformed or repeated.

    Of the well-formed records of a student and year the earliest is clean; of identical copies, one.
    """
    rows = checked_payloads(log)
    # Malformed records have no key. Each is dealt by its own place in the log, not all to one task.
    own = F.when(~F.col("well_formed"), F.xxhash64("shard_id", "sequence_number"))
    keys = [F.when(F.col("well_formed"), F.col(k)) for k in STUDENT_KEY]
    rank = F.row_number().over(Window.partitionBy(*keys, own).orderBy(*arrival_order()))
    reason = F.when(~F.col("well_formed"), MALFORMED).when(rank > 1, REPEATED).otherwise(CLEAN)
    judged = rows.withColumn("reason", reason)
    known = {k: F.when(F.col("well_formed"), F.col(k)) for k in STUDENT_KEY}
    return judged.withColumns({**known, "data": F.when(F.col("reason") != CLEAN, F.col("data"))}).drop("well_formed", "partition_key")


def promote_sound_students(log: DataFrame, directory: DataFrame, lake: Lake) -> None:
    """Write the clean students with their state and the quarantine table, and show both at one moment.

    The log is judged once. A used municipality code that repeats in the directory fails the
    job, and both earlier tables stay.
    """
    spark = log.sparkSession
    clean_uri, aside_uri = lake.clean("alunos"), lake.clean(QUARANTINE)
    judged = stage(judge_events(log), aside_uri, partition_by="reason", rebalance=False)
    part = lambda columns, wanted: Commit(
        StructType([judged.schema[c] for c in columns]), tuple(f for f in judged.folders if f.endswith(f"={CLEAN}") == wanted)
    )
    students, aside = part(PAYLOAD_COLUMNS, True), part(QUARANTINE_COLUMNS, False)
    try:
        clean = stage(enrich_unique(read_commit(spark, aside_uri, students), directory, "id_municipio", ["sigla_uf"]), clean_uri)
    except Exception:
        for version in {f.split("/")[0] for f in judged.folders}:
            discard(spark, aside_uri, version)
        raise
    reasons = {r.reason: r["count"] for r in read_commit(spark, aside_uri, aside).groupBy("reason").count().collect()}
    findings = {(STUDENT_EVENTS, f"{reason}_events"): reasons.get(reason, 0) for reason in (MALFORMED, REPEATED)}
    findings[STUDENT_EVENTS, "rows_without_state"] = read_commit(spark, clean_uri, clean).where("sigla_uf IS NULL").count()
    store_findings(spark, lake, "silver_students_quarantine", findings)
    publish(spark, {clean_uri: clean, aside_uri: aside})
    for folder in students.folders:
        discard(spark, aside_uri, folder)


def silver_students_quarantine(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Promote the sound students of the event log; returns the records set aside."""
    lake = lake or Lake.fresh(spark, "silver-quarantine")
    src = Sources(spark, source_dir)
    promote_sound_students(src.alunos_eventos, src.diretorio_municipio, lake)
    return read_table(spark, lake.clean(QUARANTINE))


# Reference SQL (DuckDB dialect) for a log whose payloads are all well formed.
_SEQ = "ltrim(sequence_number, '0')"
QUARANTINE_SQL = f"""
SELECT shard_id, sequence_number, arrival_ts, 'repeated' AS reason, id_aluno, ano, data FROM (
    SELECT *, row_number() OVER (PARTITION BY id_aluno, ano ORDER BY arrival_ts, length({_SEQ}), {_SEQ}, shard_id) AS place
    FROM (SELECT *, json_extract_string(data, '$.id_aluno') AS id_aluno, json_extract(data, '$.ano')::BIGINT AS ano FROM alunos_eventos)
) WHERE place > 1
"""
