"""Mix sources to target weights with hash thresholds instead of a sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.llm.frames import column, free_name, stored
from litlake.sources.catalog import read_source

# Weights dealt to the sources in name order, over and over.
WEIGHTS = (1, 2, 3)
# A source gives each of its documents at most this often.
MAX_REPEATS = 3
# Each pass splits a hash range into 2**BUCKET_BITS buckets; four passes use all 64 bits.
BUCKET_BITS = 16


def word_count(text: Column) -> Column:
    """Words parted by white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among the sources by weight: (source, source_size, target).

    A target stops at ``max_repeats`` times the source's size, and what it
    leaves goes to the others by weight. So each target is the lesser of that
    limit and ``level * weight``, with one level for all: sources are taken in
    order of the level at which they reach their limit, and the level is the
    highest that the remaining sources can carry. One row per source goes
    through the windows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    deal = F.array(*[F.lit(float(w)) for w in weights])
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = total.withColumn("weight", F.get(deal, (F.row_number().over(by_name) - 1) % len(weights)))
    total = total.withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    total = total.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    total = total.withColumn("level", F.max(fits).over(everything))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return total.select("source", "source_size", target.alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents sum to its budget: (source, threshold).

    ``sizes`` has (source, h, size) with ``h`` an unsigned 64-bit hash in four
    16-bit digits ``d0`` to ``d3``. A histogram over the first digit finds the
    bucket in which the running total crosses the budget. Only that bucket is
    split again by the next digit, and so on. A larger budget gives a larger
    set that holds the smaller one.
    """
    found = budgets.select("source", F.col("budget").alias("left"), F.array().cast("array<int>").alias("prefix"))
    for level in range(64 // BUCKET_BITS):
        digits = [F.col(f"d{i}") for i in range(level)]
        edge = found.select(F.col("source").alias("s"), "left", "prefix")
        at_edge = F.col("source").eqNullSafe(F.col("s"))
        for i, digit in enumerate(digits):
            at_edge = at_edge & (digit == F.get("prefix", F.lit(i)))
        rows = sizes if level == 0 else sizes.join(edge.select("s", "prefix"), at_edge, "left_semi")
        histogram = rows.groupBy("source", F.col(f"d{level}").alias("digit")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("source").orderBy("digit")
        histogram = histogram.withColumn("until", F.sum("size").over(running))
        crossing = (
            histogram.join(edge, F.col("source").eqNullSafe(F.col("s")))
            .where(F.col("until") > F.col("left"))
            .groupBy("source")
            .agg(F.min_by(F.struct("digit", "size", "until", "left", "prefix"), "digit").alias("c"))
        )
        # A source whose documents all fit has no crossing: its threshold is open.
        found = crossing.select(
            "source",
            (F.col("c.left") - F.col("c.until") + F.col("c.size")).alias("left"),
            F.concat(F.col("c.prefix"), F.array(F.col("c.digit"))).alias("prefix"),
            F.col("c.size").alias("at_threshold"),
        )
        found = stored(found, "mix-threshold")
    return found


def mix_sources(
    docs: DataFrame,
    *,
    keep: tuple[str, ...] = ("doc_id",),
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document, one row per input row.

    Returns the ``keep`` columns, ``size`` (words), ``source_size``, ``target``,
    ``repeats`` and ``taken`` (``repeats * size``). A source first gives every
    document as many whole times as its target allows; the rest of the target
    goes to the documents with the lowest hashes of their id. The document on
    the threshold is taken if that comes nearer to the target. Rows with equal
    id and source share a hash, so they are taken alike; a null source is a
    source of its own; a null or blank text has size 0. Only (id, source, size)
    rows are shuffled, after partial sums per source and bucket, so one large
    source costs no more per task than many small ones.
    """
    h = F.xxhash64(F.lit("mix"), column("doc_id"), column("source"))
    digits = {f"d{i}": F.shiftrightunsigned(h, 48 - 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(4)}
    kept = {f"keep_{i}": column(c) for i, c in enumerate(keep)}
    sizes = docs.select(
        *[c.alias(n) for n, c in kept.items()], column("source").alias("source"),
        word_count(column("text")).alias("size"), *[c.alias(n) for n, c in digits.items()],
    )
    sizes = stored(sizes, "mix-sizes")
    targets = stored(source_targets(sizes, weights=weights, max_repeats=max_repeats), "mix-targets")
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    targets = targets.withColumn("whole", F.least(whole, F.lit(max_repeats)).cast("long"))
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    edges = hash_thresholds(sizes, budgets)
    edges = edges.select(
        F.col("source").alias("edge_source"), "prefix", (2 * F.col("left") >= F.col("at_threshold")).alias("take_edge")
    )
    plan = targets.join(edges, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "prefix", "take_edge"
    )
    own = F.array("d0", "d1", "d2", "d3")
    below = F.when(F.col("whole") >= max_repeats, F.lit(False)).otherwise(
        F.col("prefix").isNull() | (own < F.col("prefix")) | ((own == F.col("prefix")) & F.col("take_edge"))
    )
    repeats = F.col("whole") + below.cast("long")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
        "size", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).alias("taken"),
    )


def documents_in_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged."""
    mixed = mix_sources(docs, keep=("doc_id", "source"), **options)
    # Rows with equal id and source are taken equally often.
    often = mixed.groupBy("doc_id", "source").agg(F.max("repeats").cast("int").alias("repeats")).where("repeats > 0")
    names = [free_name(docs, n) for n in ("mix_id", "mix_source", "mix_repeats", "mix_copy")]
    often = often.toDF(*names[:3])
    same = column("doc_id").eqNullSafe(F.col(names[0])) & column("source").eqNullSafe(F.col(names[1]))
    copies = F.explode(F.sequence(F.lit(1), F.col(names[2]))).alias(names[3])
    return docs.join(often, same).select(*[column(c) for c in docs.columns], copies).drop(names[3])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix_sources(read_source(spark, source_dir, "documents"))
