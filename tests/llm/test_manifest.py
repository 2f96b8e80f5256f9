"""The Merkle manifest against trees built leaf by leaf. All documents are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from litlake.llm.manifest import leaf_digest, prove_documents


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def way_up(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    way = []
    for level in levels[:-1]:
        first = at - at % 3
        way.append((level[first:at], level[at + 1:first + 3]))
        at //= 3
    return way


def check(leaves, rows):
    """``rows`` are (doc_id, source, leaf, claimed) with unique ids."""
    found = {(r["doc_id"], r["source"]): r for r in prove_documents(leaves).collect()}
    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([row[2] for row in sources[s]]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    assert len(found) == len(rows)
    for number, source in enumerate(order):
        for place, (doc_id, _, leaf, claimed) in enumerate(sources[source]):
            way = way_up(trees[source], place) + way_up(top, number)
            for left, right in way:
                claimed = digest(*left, claimed, *right)
            proof = digest(*[d for left, right in way for d in left + right])
            want = (doc_id, source, leaf, trees[source][-1][0], top[-1][0], proof, claimed, claimed == top[-1][0])
            assert tuple(found[doc_id, source]) == want


SCHEMA = "doc_id long, source string, leaf string, claimed string, place string, word string"


def test_small_trees_with_nulls_and_far_ids(spark):
    ids = [None, 0, 1, 63, 64, 65, -1, -64, 2**62, -(2**63), 2**63 - 1, 10**9, 10**9 + 1]
    rows = [(i, s, digest(str(i), str(s)), digest(str(i), str(s if i != 64 else "changed"))) for s in ("b", None, "é", "") for i in ids]
    rows += [(5, "alone", digest("5"), digest("5"))]
    check(spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA), rows)


def test_a_source_of_many_arrays(spark):
    leaves = spark.range(0, 60_000, 3).select(
        F.col("id").alias("doc_id"), F.lit("large").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"),
    ).withColumn("claimed", F.when(F.col("doc_id") % 1000 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")))
    check(leaves, [tuple(row) for row in leaves.collect()])


def test_repeated_rows_share_a_leaf_and_other_versions_are_refused(spark):
    rows = [(1, "a", "11", "11"), (1, "a", "11", "11"), (2, "a", "33", "33"), (2, "a", "22", "22"), (3, "a", "44", "44")]
    leaves = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = sorted((r["doc_id"], r["leaf"], r["verified"], r["root"]) for r in prove_documents(leaves).collect())
    root = digest("11", "22", "44")
    assert found == [(1, "11", True, root), (1, "11", True, root), (2, "22", True, root), (2, "33", False, root), (3, "44", True, root)]
    assert prove_documents(leaves.where("doc_id > 9")).count() == 0


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(leaf_digest([F.col(c) for c in "abc"])).first()
    assert row[0] == digest("2:12", "-", "2:é")
