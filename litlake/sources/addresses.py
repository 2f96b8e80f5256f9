"""Sources addressed by catalog name, or by format, options and path.

A catalog table is read by its name, whatever database or warehouse it lies in. Files need their
format and declared types, because text formats keep none. Each source has its own
place in the raw layer, so two tables of one short name stay apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.sources.lake import Lake
from litlake.sources.tables import read_table, replace_table


@dataclass(frozen=True)
class SourceAddress:
    """Where one source is and where its raw copy goes (``place``, below the raw layer)."""

    name: str
    place: str
    table: str | None = None
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # Column names and types, as in ``"ano bigint, rede string"``.
    schema: str | None = None

    def __post_init__(self) -> None:
        if (self.table is None) == (self.path is None):
            raise ValueError(f"{self.name}: give either a catalog table or a path")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.table is not None:
            return spark.table(self.table)
        reader = spark.read.format(self.format).options(**self.options)
        return (reader.schema(self.schema) if self.schema else reader).load(self.path)


def ingest_addressed(spark: SparkSession, sources: Sequence[SourceAddress], lake: Lake) -> dict[str, str]:
    """Copy each source whole into the raw layer; returns the place of each copy by source name."""
    places = [source.place for source in sources]
    if shared := {place for place in places if places.count(place) > 1}:
        raise ValueError(f"several sources would be copied to {sorted(shared)}")
    copies = {}
    for source in sources:
        copies[source.name] = f"{lake.bronze}/{source.place}"
        replace_table(source.read(spark), copies[source.name])
    return copies


def column_facts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per stored table and column: its type, the rows, and its non-null and distinct values."""
    rows = []
    for name, uri in tables.items():
        table = read_table(spark, uri)
        columns = [F.col(f"`{c}`") for c in table.columns]
        # One pass per table, and one short row from it.
        counts = table.agg(F.count(F.lit(1)), *[F.count(c) for c in columns], *[F.count_distinct(c) for c in columns]).first()
        for i, (column, kind) in enumerate(table.dtypes):
            rows.append((name, column, kind, counts[0], counts[1 + i], counts[1 + len(columns) + i]))
    return spark.createDataFrame(
        rows, "source string, column_name string, spark_type string, rows bigint, filled bigint, distinct_values bigint"
    )


def ingest_addressed_sources(spark: SparkSession, sources: Sequence[SourceAddress], lake: Lake | None = None) -> DataFrame:
    """Ingest addressed sources and describe the copies."""
    return column_facts(spark, ingest_addressed(spark, sources, lake or Lake.fresh(spark, "addressed-sources")))
