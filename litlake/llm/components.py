"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) of every node of ``edges`` (columns ``a`` and ``b``, both bigint).

    In each round a node joins the node of lowest priority within two steps, and
    the edges between the joined nodes go on. Priorities are hashes drawn anew
    per round, so chains shrink by a constant factor and a star ends in one
    round, whatever its size. Edges and labels stay in tables, never on the driver.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        priority = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(rounds))).alias("p"), F.col(c).alias("id"))
        near = stored(both.groupBy("a").agg(F.least(F.min(priority("b")), F.first(priority("a"))).alias("near")), "near")
        beyond = both.join(near.select(F.col("a").alias("b"), F.col("near").alias("beyond")), "b")
        beyond = beyond.groupBy("a").agg(F.min("beyond").alias("beyond"))
        joined = near.join(beyond, "a").select("a", F.least("near", "beyond")["id"].alias("to"))
        joined = stored(joined, "joined")
        rounds.append(joined)
        edges = (
            edges.join(joined.select("a", F.col("to").alias("to_a")), "a")
            .join(joined.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b").distinct()
        )
        edges = stored(edges, "edges")
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    labels = rounds.pop().select(F.col("a").alias("id"), F.col("to").alias("root"))
    while rounds:
        earlier = rounds.pop()
        later = labels.select(F.col("id").alias("to"), F.col("root").alias("later"))
        labels = earlier.join(later, "to", "left").select(F.col("a").alias("id"), F.coalesce("later", "to").alias("root"))
    return stored(labels, "labels")
