"""Stateful stream operators: running aggregates and one row per key.

Every operator writes micro-batch ``N`` into its own folder ``batch_id=N`` and
replaces that folder when the batch is replayed, so a restart on the same
checkpoint repeats no effect. Readers reassemble the table from the folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

BATCH_COL = "batch_id"


def _batch_folder(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def _start(stream: DataFrame, handler, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def numeric_text_order(text: Column) -> list[Column]:
    """Sort keys that order non-negative integer strings by their numeric value."""
    digits = F.regexp_replace(text, "^0+", "")
    return [F.length(digits), digits]


# --- running aggregates --------------------------------------------------------------------

def start_running_aggregate(
    aggregated: DataFrame, target: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a streaming aggregation's state in ``checkpoint``; store each batch's changed groups.

    Update mode emits only the groups a micro-batch touched, so each batch
    writes a few rows however many groups exist.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    return _start(aggregated, store, checkpoint, "update", trigger)


def read_running_aggregate(spark: SparkSession, target: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current value of every group: its row from the latest batch that changed it."""
    stored = spark.read.parquet(target)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COL)).alias("__v")
    return stored.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


# --- one row per key -------------------------------------------------------------------------

def _ranked_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], *, latest: bool) -> DataFrame:
    ordering = [F.col(o).desc() if latest else F.col(o).asc() for o in order]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ordering)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def _order_names(order: Sequence[Column]) -> list[str]:
    return [f"__o{i}" for i in range(len(order))]


def start_key_staging(
    decoded: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    staged: str,
    checkpoint: str,
    *,
    latest: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store each micro-batch's winning record per key: the least by ``order``, or the greatest if ``latest``.

    A batch neither reads nor rewrites what earlier ones stored, so its cost
    follows its own records. The ordering values are kept beside each row;
    ``read_winners`` compares the batches.
    """
    names = _order_names(order)

    def stage(batch: DataFrame, batch_id: int) -> None:
        with_order = batch.select("*", *[o.alias(n) for o, n in zip(order, names)])
        _ranked_first(with_order, keys, names, latest=latest).write.mode("overwrite").parquet(_batch_folder(staged, batch_id))

    return _start(decoded, stage, checkpoint, "append", trigger)


def read_winners(
    spark: SparkSession, staged: str, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str], *, latest: bool = False
) -> DataFrame:
    """One row per key over all batches, in whatever order the batches were read."""
    return _ranked_first(spark.read.parquet(staged), keys, _order_names(order), latest=latest).select(*columns)
