"""Where batch sources live and what their jobs require of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SourceTable:
    """A batch source: its short name, the dataset it belongs to, and its file name."""

    name: str
    dataset: str
    table: str


# The seven batch sources in ingestion order. Two of them are called
# "municipio" in their datasets (assessment results and the municipal
# directory), which is why raw copies are stored per dataset and table.
BATCH_SOURCES: tuple[SourceTable, ...] = (
    SourceTable("dicionario", "avaliacao_alfabetizacao", "dicionario"),
    SourceTable("uf", "avaliacao_alfabetizacao", "uf"),
    SourceTable("municipio", "avaliacao_alfabetizacao", "municipio"),
    SourceTable("meta_alfabetizacao_brasil", "avaliacao_alfabetizacao", "meta_alfabetizacao_brasil"),
    SourceTable("meta_alfabetizacao_uf", "avaliacao_alfabetizacao", "meta_alfabetizacao_uf"),
    SourceTable("meta_alfabetizacao_municipio", "avaliacao_alfabetizacao", "meta_alfabetizacao_municipio"),
    SourceTable("diretorio_municipio", "diretorios", "municipio"),
)

STUDENTS = "alunos"
STUDENT_EVENTS = "alunos_eventos"
STUDENT_DELIVERIES = "alunos_remessas"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(source_path(source_dir, name))
