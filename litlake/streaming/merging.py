"""Merging a stream into a table that holds the latest record of each key.

The table is cut into buckets by a hash of the key. A micro-batch rewrites only the
buckets that its keys fall into, and one commit then shows all of them, so the table
is right after every batch. Hashing spreads the keys evenly, however unevenly the
records spread over places or producers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from litlake.sources.tables import Commit, current, new_version, publish, read_commit, stage, with_partitions

BUCKET = "bucket"
ORDER = "merge_order"
# The micro-batch that a row came with; null in rows of tables that were merged before this was kept.
ARRIVED = "merge_batch"


class KeyedMerge:
    """The merge of one stream into the table at ``uri``.

    ``order`` ranks the records of a key, the greatest stays. ``prepare`` turns a batch of
    winning records into table rows, for example by a lookup; it must keep ``keys`` and
    may not drop rows. A run for the same ``source`` goes on where the last ended. For
    another, a new table is built and shown by ``finish``. ``buckets`` holds for a new
    table: choose so many that a bucket fits into a few tasks.
    """

    def __init__(
        self, spark: SparkSession, uri: str, source: str, keys: Sequence[str], order: Sequence[Column],
        columns: Sequence[str], *, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, buckets: int = 64,
    ):
        self.spark, self.uri, self.keys, self.order = spark, uri.rstrip("/"), list(keys), order
        self.columns, self.prepare = list(columns), prepare
        found = current(spark, self.uri)
        goes_on = found is not None and found.notes.get("merged from") == source
        self.hidden = found is not None and not goes_on
        self.commit: Commit | None = found if goes_on else None
        self.notes = dict(found.notes) if goes_on else {
            "merged from": source, "buckets": str(buckets), "checkpoint": new_version(), "batch": "-1",
        }

    def _latest(self, rows: DataFrame, *ranks: Column) -> DataFrame:
        """One row per key, that of the greatest order, then the greatest ``ranks``; ties are equal records."""
        others = [c for c in rows.columns if c not in self.keys]
        best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(ORDER, *ranks)).alias("best")
        return rows.groupBy(*self.keys).agg(best).select(*self.keys, *[F.col(f"best.`{c}`") for c in others])

    def _with_earlier(self, new: DataFrame) -> Commit:
        """The table with ``new`` rows merged into the buckets that they fall into."""
        new = new.persist()
        try:
            touched = {f"{BUCKET}={row[0]}" for row in new.select(BUCKET).distinct().collect()}
            old = [folder for folder in self.commit.folders if folder.split("/")[1] in touched]
            kept = read_commit(self.spark, self.uri, Commit(self.commit.schema, tuple(old)))
            # A record that came again does not replace its first copy.
            merged = self._latest(kept.unionByName(new, allowMissingColumns=True), -F.coalesce(ARRIVED, F.lit(0)))
            staged = stage(merged.select(new.columns), self.uri, partition_by=BUCKET)
        finally:
            new.unpersist()
        return with_partitions(self.commit, staged, touched)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= int(self.notes["batch"]):
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(int(self.notes["buckets"]))).alias(BUCKET)
        new = self._latest(batch.select(*self.columns, F.struct(*self.order).alias(ORDER)))
        new = self.prepare(new).select("*", bucket, F.lit(batch_id).cast("bigint").alias(ARRIVED))
        # The first records have nothing to meet, so they are written as they come.
        merged_commit = stage(new, self.uri, partition_by=BUCKET) if self.commit is None else self._with_earlier(new)
        self.notes["batch"] = str(batch_id)
        self.commit = Commit(merged_commit.schema, merged_commit.folders, notes=dict(self.notes))
        if not self.hidden:
            publish(self.spark, {self.uri: self.commit})

    def start(self, stream: DataFrame, *, trigger: dict | None = None) -> StreamingQuery:
        checkpoint = f"{self.uri}/{self.notes['checkpoint']}/_checkpoint"
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._merge)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def finish(self) -> None:
        """Show a table that takes the place of another one, or that no record reached."""
        if self.commit is None:
            schema = self.prepare(self.spark.createDataFrame([], self.empty)).schema
            self.commit = Commit(schema, (), notes=dict(self.notes))
            self.hidden = True
        if self.hidden:
            publish(self.spark, {self.uri: self.commit})
            self.hidden = False

    def drain(self, stream: DataFrame) -> None:
        """Merge every record available now."""
        self.empty = stream.select(*self.columns, F.struct(*self.order).alias(ORDER)).schema
        self.start(stream).awaitTermination()
        self.finish()


def replaced_rows(spark: SparkSession, uri: str, before: Commit, after: Commit, keys: Sequence[str]) -> int:
    """How many rows of the merged table ``before`` gave way to a greater record in ``after``.

    Only the buckets that were rewritten in between are read.
    """
    if before.folders == after.folders:
        return 0
    old, new = (
        read_commit(spark, uri, Commit(own.schema, tuple(f for f in own.folders if f not in other.folders)))
        for own, other in ((before, after), (after, before))
    )
    if before.notes.get("checkpoint") == after.notes["checkpoint"]:
        # The same merge went on: a row of the old table either stayed or was replaced.
        return old.count() - new.where(F.coalesce(ARRIVED, F.lit(0)) <= int(before.notes["batch"])).count()
    same = F.lit(True)
    for key in keys:
        same = same & old[key].eqNullSafe(new[key])
    return old.join(new, same & (old[BUCKET] == new[BUCKET]) & (old[ORDER] < new[ORDER]), "left_semi").count()


def drop_merge_columns(rows: DataFrame) -> DataFrame:
    """The merged table as its users know it."""
    return rows.drop(BUCKET, ORDER, ARRIVED)
