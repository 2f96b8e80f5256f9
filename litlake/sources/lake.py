"""The three layers of a lake and where their tables lie.

Raw (bronze) holds unchanged copies, clean (silver) validated tables and
analytic (gold) year-partitioned tables for SQL users. All are versioned tables of
:mod:`litlake.sources.tables`: read them with ``read_table``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.session import fresh_workspace
from litlake.sources.catalog import BATCH_SOURCES, SourceTable, read_source
from litlake.sources.tables import current, publish, read_table, replace_table, stage, with_partitions


@dataclass(frozen=True)
class Lake:
    """Root URIs of the raw, clean and analytic layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake in the session's shared checkpoint folder."""
        return cls.under(fresh_workspace(spark, label))

    def raw(self, source: SourceTable) -> str:
        return f"{self.bronze}/{source.dataset}/{source.table}"

    def clean(self, name: str) -> str:
        return f"{self.silver}/{name}"

    def analytic(self, name: str) -> str:
        return f"{self.gold}/{name}"

    @property
    def findings(self) -> str:
        """What the jobs found in their data, one partition per job."""
        return f"{self.silver}/_findings"


def store_findings(spark: SparkSession, lake: Lake, job: str, findings: Mapping[tuple[str, str], int]) -> None:
    """Replace a job's rows in the lake's findings table; keys are (table, finding)."""
    # A few literals in one task: the report costs no more than a small file.
    rows = [
        F.struct(F.lit(job).alias("job"), F.lit(table).alias("table_name"), F.lit(finding).alias("finding"), F.lit(int(value)).cast("bigint").alias("value"))
        for (table, finding), value in findings.items()
    ]
    found = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    new = stage(found, lake.findings, partition_by="job", rebalance=False)
    publish(spark, {lake.findings: with_partitions(current(spark, lake.findings), new, {f"job={job}"})})


def ingest_snapshot(df: DataFrame, uri: str) -> int:
    """Copy a whole source table into the raw layer unchanged, replacing any earlier copy.

    Returns the number of rows landed, counted on the written copy.
    """
    replace_table(df, uri)
    return read_table(df.sparkSession, uri).count()


def ingest_manifest(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    sources: Sequence[SourceTable] = BATCH_SOURCES,
) -> list[tuple[str, int]]:
    """Ingest each listed source into ``bronze/<dataset>/<table>``, in order.

    A failing copy stops the loop; earlier copies stay written.
    """
    landed = []
    for src in sources:
        rows = ingest_snapshot(read_source(spark, source_dir, src.name), lake.raw(src))
        landed.append((src.name, rows))
    return landed
