"""Parquet tables in versions, made current by one small commit file.

A table is a folder. Each write puts its files in a new version folder there, and
nothing shows until a commit file names the folders that now make up the table. A job
that stops at any moment therefore leaves either the old table or the new one, and no
data file is ever moved, which an object store would have to copy. Files that
no commit names any more stay until the owner of the storage expires them.

Layout of a table partitioned by year::

    _commits/000000000002.json      the current commit
    _version=5f0c.../ano=2024/      one folder per partition
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

VERSION = "_version"
COMMITS = "_commits"
# The partition column of tables that a stream fills, one folder per micro-batch.
BATCH = "batch_id"


class MissingTableError(FileNotFoundError):
    """Nothing was ever committed at this place."""


@dataclass(frozen=True)
class Commit:
    """What makes up a table: its folders, and for a stream's table the last micro-batch that counts."""

    schema: StructType
    folders: tuple[str, ...]
    last_batch: int | None = None
    # Facts for the job that writes the table, such as the stream it comes from.
    notes: Mapping[str, str] = field(default_factory=dict)
    # A file without which this commit is void; tables committed together share it.
    together: str | None = None

    def to_json(self) -> str:
        return json.dumps({**self.__dict__, "schema": self.schema.jsonValue(), "notes": dict(self.notes)})

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        found = json.loads(text)
        return cls(**{**found, "schema": StructType.fromJson(found["schema"]), "folders": tuple(found["folders"])})


def new_version() -> str:
    # The letter keeps an all-digit name from being read as a number.
    return f"{VERSION}=v{uuid.uuid4().hex[:16]}"


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def child_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under ``uri``; empty when it does not exist."""
    fs, path = _fs_and_path(spark, uri)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def overwrite_small(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small file in place of any earlier one."""
    fs, target = _fs_and_path(spark, uri)
    out = fs.create(target, True)
    out.write(bytearray(text.encode()))
    out.close()


def write_small(spark: SparkSession, uri: str, text: str) -> None:
    """Write a new small file so that it appears whole or not at all."""
    fs, target = _fs_and_path(spark, uri)
    draft = f"{target.getParent()}/.{uuid.uuid4().hex}"
    overwrite_small(spark, draft, text)
    if not fs.rename(_fs_and_path(spark, draft)[1], target):
        raise OSError(f"could not write {uri}")


def _get(spark: SparkSession, uri: str) -> str:
    fs, path = _fs_and_path(spark, uri)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _commit_numbers(spark: SparkSession, uri: str) -> list[int]:
    names = child_names(spark, f"{uri}/{COMMITS}")
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and not name.startswith("."))


def _latest(spark: SparkSession, uri: str) -> tuple[int, Commit | None]:
    for number in reversed(_commit_numbers(spark, uri.rstrip("/"))):
        found = Commit.from_json(_get(spark, f"{uri.rstrip('/')}/{COMMITS}/{number:012d}.json"))
        if found.together is None:
            return number, found
        fs, shared = _fs_and_path(spark, found.together)
        if fs.exists(shared):
            return number, found
    return 0, None


def current(spark: SparkSession, uri: str) -> Commit | None:
    """The latest commit of the table at ``uri``, or None without any."""
    return _latest(spark, uri)[1]


def commit_number(spark: SparkSession, uri: str) -> int:
    """Grows with every change of the table; 0 without any."""
    return _latest(spark, uri)[0]


def publish(spark: SparkSession, commits: Mapping[str, Commit], *, after: Mapping[str, int] | None = None) -> dict[str, int]:
    """Make these commits current, by table. Several take effect at one moment or not at all.

    Returns the number of each commit. A writer that commits often passes them on as
    ``after``, which saves listing all earlier commits each time.
    """
    together, numbers = None, {}
    if len(commits) > 1:
        together = f"{next(iter(commits)).rstrip('/')}/{COMMITS}/{uuid.uuid4().hex}.together"
    for uri, commit in commits.items():
        root = uri.rstrip("/")
        last = after[uri] if after and uri in after else max(_commit_numbers(spark, root), default=0)
        numbers[uri] = last + 1
        write_small(spark, f"{root}/{COMMITS}/{last + 1:012d}.json", replace(commit, together=together).to_json())
    if together:
        write_small(spark, together, "")
    return numbers


def read_commit(spark: SparkSession, uri: str, commit: Commit) -> DataFrame:
    """The rows that a commit, current or not, makes up, in the column order in which they were written."""
    if not commit.folders:
        return spark.createDataFrame([], commit.schema)
    schema = StructType([*commit.schema.fields]).add(VERSION, StringType())
    if commit.last_batch is not None:
        schema = schema.add(BATCH, LongType())
    root = uri.rstrip("/")
    rows = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{folder}" for folder in commit.folders])
    if commit.last_batch is not None:
        rows = rows.where(F.col(BATCH) <= commit.last_batch)
    return rows.select(*[F.col(f"`{name}`") for name in commit.schema.fieldNames()])


def read_table(spark: SparkSession, uri: str) -> DataFrame:
    """The current table at ``uri``. Filters on its partition column read only those folders."""
    commit = current(spark, uri)
    if commit is None:
        raise MissingTableError(f"no table at {uri}")
    return read_commit(spark, uri, commit)


def discard(spark: SparkSession, uri: str, version: str) -> None:
    """Delete a version that this run wrote and did not commit."""
    fs, folder = _fs_and_path(spark, f"{uri.rstrip('/')}/{version}")
    if fs.exists(folder):
        fs.delete(folder, True)


def stage(df: DataFrame, uri: str, *, partition_by: str | None = None, rebalance: bool = True) -> Commit:
    """Write ``df`` as a new version of the table at ``uri``, to be published or discarded.

    The plan may read the table itself. A failing write leaves no files. Before a
    partitioned write, adaptive execution cuts each partition into chunks of the
    advisory size, so that it gets a few well-sized files and no task holds a large
    partition alone. A table of a few rows needs no ``rebalance``.
    """
    spark, root, version = df.sparkSession, uri.rstrip("/"), new_version()
    try:
        if partition_by is None:
            df.write.parquet(f"{root}/{version}")
            folders = [version]
        else:
            rows = df.hint("rebalance", partition_by) if rebalance else df
            rows.write.partitionBy(partition_by).parquet(f"{root}/{version}")
            folders = [f"{version}/{name}" for name in child_names(spark, f"{root}/{version}") if name.startswith(f"{partition_by}=")]
    except Exception:
        discard(spark, root, version)
        raise
    return Commit(df.schema, tuple(sorted(folders)))


def with_partitions(old: Commit | None, new: Commit, replaced: Collection[str]) -> Commit:
    """``old`` with the partition folders named in ``replaced``, such as ``ano=2025``, taken from ``new``.

    A replaced partition without new rows goes. All others keep their files.
    """
    kept = [f for f in (old.folders if old else ()) if f.split("/")[1] not in replaced]
    return replace(new, folders=tuple(sorted([*kept, *new.folders])))


def replace_table(df: DataFrame, uri: str, *, partition_by: str | None = None) -> None:
    """Replace the table at ``uri`` by ``df`` once it is written whole."""
    publish(df.sparkSession, {uri: stage(df, uri, partition_by=partition_by)})


def replace_partition(df: DataFrame, uri: str, partition_by: str, value) -> None:
    """Replace one partition of the table at ``uri`` by the rows of ``df`` with this value."""
    spark = df.sparkSession
    new = stage(df.where(F.col(partition_by) == value), uri, partition_by=partition_by)
    publish(spark, {uri: with_partitions(current(spark, uri), new, {f"{partition_by}={value}"})})
