"""The whole lake as one application: raw copies, raw students, clean tables, analytic tables.

Jobs run in dependency order inside one Spark session. Each clean or analytic
job reads what the previous layer stored, so a rerun of one layer needs only
the layer below it. A failing job leaves the earlier versions of its tables in place and
skips the jobs that read them; jobs on other branches still run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from litlake.plans import gold
from litlake.plans.bronze import RAW_STUDENTS, raw_student_table, stream_students_to_bronze
from litlake.plans.domain import GOAL_TABLES
from litlake.plans.silver import promote_goals, promote_municipality, promote_state, promote_students
from litlake.sources.catalog import BATCH_SOURCES
from litlake.sources.lake import Lake, ingest_manifest
from litlake.sources.tables import commit_number, current, read_table

_LOG = logging.getLogger(__name__)

WRITTEN, FAILED, SKIPPED = "written", "failed", "skipped"
GOLD_TABLES = (gold.ATTAINMENT, gold.INDICATOR, gold.STATE_TREND)


class LakeRun:
    """One run of the jobs into a lake, with the outcome of every table in the order of the attempts."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.status: dict[str, str] = {}

    def attempt(self, outputs: Sequence[str], inputs: Sequence[str], job: Callable[[], object]) -> None:
        """Run ``job`` if this run wrote every input table. Of a failing job, the tables that it still wrote count."""
        if not all(self.status.get(table) == WRITTEN for table in inputs):
            self.status |= dict.fromkeys(outputs, SKIPPED)
            return
        before = {table: commit_number(self.spark, table) for table in outputs}
        try:
            job()
            self.status |= dict.fromkeys(outputs, WRITTEN)
        except Exception:
            _LOG.exception("no new version of all of %s", ", ".join(outputs))
            self.status |= {t: WRITTEN if commit_number(self.spark, t) > n else FAILED for t, n in before.items()}


def _run_batch_jobs(run: LakeRun, source_dir: str, lake: Lake) -> dict[str, str]:
    """Raw copies, clean and analytic tables; returns the place of each raw copy."""
    spark, raw = run.spark, {source.name: lake.raw(source) for source in BATCH_SOURCES}
    run.attempt(list(raw.values()), [], lambda: ingest_manifest(spark, source_dir, lake))

    read = lambda name: read_table(spark, raw[name])
    run.attempt([lake.clean("uf")], [raw["uf"]], lambda: promote_state(read("uf"), lake))
    goals = [name for name, _ in GOAL_TABLES]
    run.attempt([lake.clean(g) for g in goals], [raw[g] for g in goals], lambda: promote_goals({g: read(g) for g in goals}, lake))
    run.attempt(
        [lake.clean("municipio")], [raw["municipio"], raw["diretorio_municipio"]],
        lambda: promote_municipality(read("municipio"), read("diretorio_municipio"), lake),
    )

    inputs = [lake.clean("meta_alfabetizacao_municipio"), lake.clean("municipio")]
    attained, *derived = [lake.analytic(name) for name in GOLD_TABLES]

    def publish_attainment() -> None:
        goals, results = [read_table(spark, uri) for uri in inputs]
        gold.inspect_goals(goals, lake)
        gold.publish_attainment(goals, results, lake)

    run.attempt([attained], inputs, publish_attainment)
    run.attempt(derived, [attained], lambda: gold.publish_derived(spark, lake))
    # Written analytic tables become SQL views; a year filter reads only that year's folder.
    for name in GOLD_TABLES:
        if run.status[lake.analytic(name)] == WRITTEN:
            gold.read_gold(spark, lake, name).createOrReplaceTempView(name)
    return raw


def _run_student_jobs(run: LakeRun, source_dir: str, lake: Lake, directory: str) -> None:
    spark, landed = run.spark, raw_student_table(lake)
    run.attempt([landed], [], lambda: stream_students_to_bronze(spark, source_dir, lake))
    run.attempt(
        [lake.clean("alunos")], [landed, directory],
        lambda: promote_students(read_table(spark, landed), read_table(spark, directory), lake),
    )


def medallion_end_to_end(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Run the whole lake once and report each table's outcome and row count."""
    lake, run = lake or Lake.fresh(spark, "medallion"), LakeRun(spark)
    raw = _run_batch_jobs(run, source_dir, lake)
    _run_student_jobs(run, source_dir, lake, raw["diretorio_municipio"])
    names = {uri: f"bronze/{source.dataset}/{source.table}" for source in BATCH_SOURCES if (uri := raw[source.name])}
    names[raw_student_table(lake)] = f"bronze/{RAW_STUDENTS}"
    rows = []
    for uri, status in run.status.items():
        layer = "silver" if uri.startswith(f"{lake.silver}/") else "gold"
        count = read_table(spark, uri).count() if status == WRITTEN else None
        rows.append((names.get(uri) or f"{layer}/{uri.rsplit('/', 1)[1]}", status, count))
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint")


def refresh_lake(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Run the batch jobs again in a lasting lake, and report what became of each table.

    ``status`` is replaced if this run wrote the table, kept if an earlier one did, and
    missing without either. A kept table is unchanged.
    """
    places = {("bronze", source.name): lake.raw(source) for source in BATCH_SOURCES}
    places |= {("silver", name): lake.clean(name) for name in ("uf", "municipio", *[goal for goal, _ in GOAL_TABLES])}
    places |= {("gold", name): lake.analytic(name) for name in GOLD_TABLES}
    size = lambda uri: read_table(spark, uri).count() if current(spark, uri) else None
    before = {place: size(uri) for place, uri in places.items()}
    run = LakeRun(spark)
    _run_batch_jobs(run, source_dir, lake)
    rows = []
    for place, uri in places.items():
        now = size(uri)
        status = "replaced" if run.status.get(uri) == WRITTEN else "missing" if now is None else "kept"
        rows.append((*place, before[place], now, status))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows bigint, status string")
