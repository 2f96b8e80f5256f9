"""A Merkle manifest: digests by which any document of a dataset can be checked alone.

Every document is a leaf. The leaves of a source, in the order of their ids, form
a tree of three-way nodes, and the roots of the sources form one more tree above
them. A document is checked with the digests beside its way to the root.

Leaves are never sorted. Bitmaps hold the ids of each source: a word for every 64
neighbouring ids of which one occurs, merged by bitwise or. A directory of their bit
counts tells how many ids come before a word, and so a few bits tell the place of any
leaf. Leaves then go into arrays by that place, and a task that holds an array
works out eight levels of the tree at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.llm.frames import column, stored

RUN = 3
# Levels that one task works out, and the leaves below such a subtree.
LEVELS = 8
SLOTS = RUN**LEVELS
# Bits of an id that lead from one level of the directory to the next: 6 to a word, then these.
DIRECTORY_BITS = (20, 20, 18)
# What a document's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it, or a dash for null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(field) for field in fields]), 256)


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be null; the columns of ``right`` that are not keys are added."""
    renamed = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    condition = [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"other_{k}" for k in keys])


def id_directory(leaves: DataFrame) -> DataFrame:
    """(source, word, bits, before, ids): the id bitmaps, with the ids before each word and those of the source.

    Ids are taken as unsigned after a shift, so that negative ones come first. A null id
    has a word of its own in front.
    """
    shifted = F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 AS int))")
    words = leaves.groupBy("source", F.shiftrightunsigned(shifted, 6).alias("word"))
    words = stored(words.agg(F.coalesce(F.bit_or(bit), F.lit(1).cast("long")).alias("bits"), F.count("*").alias("rows")), "id-words")
    levels = [words.select("source", F.col("word").alias("key"), F.bit_count("bits").cast("long").alias("ids"))]
    for bits in DIRECTORY_BITS:
        upper = levels[-1].groupBy("source", F.shiftrightunsigned("key", bits).alias("key")).agg(F.sum("ids").alias("ids"))
        levels.append(stored(upper, "id-directory"))
    # At the top a source has one node, and one more for a null id.
    before = levels.pop()
    totals = before.groupBy("source").agg(F.sum("ids").alias("total"))
    first = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("source", "key", F.coalesce(F.sum("ids").over(first), F.lit(0)).alias("before"))
    for bits, level in zip(reversed(DIRECTORY_BITS), reversed(levels)):
        level = level.withColumn("upper", F.shiftrightunsigned("key", bits))
        within = Window.partitionBy("source", "upper").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("within", F.coalesce(F.sum("ids").over(within), F.lit(0)))
        level = _same(level, before.withColumnRenamed("key", "upper"), ["source", "upper"])
        before = level.select("source", "key", (F.col("before") + F.col("within")).alias("before"))
    found = _same(words, before.withColumnRenamed("key", "word"), ["source", "word"])
    return stored(_same(found, totals.withColumnRenamed("total", "ids"), ["source"]), "id-ranks")


def leaf_places(leaves: DataFrame, directory: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of smaller ids in the source, and ``nodes``, that of all its ids."""
    shifted = F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))
    keyed = leaves.withColumn("word", F.shiftrightunsigned(shifted, 6))
    found = _same(keyed, directory.select("source", "word", "bits", "before", "ids"), ["source", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(coalesce(doc_id, 0) & 63 AS int)))")
    return found.withColumns({"place": F.col("before") + below, "nodes": F.col("ids")}).drop("word", "bits", "before", "ids")


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _subtree(digests: list[str], nodes: int) -> list[list[str]]:
    """All levels from ``digests`` up, eight at most; ``nodes`` is the size of the whole tree's lowest level here."""
    levels = [digests]
    while nodes > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash(*below[at:at + RUN]) for at in range(0, len(below), RUN)])
        nodes = -(-nodes // RUN)
    return levels


def _slots(table: pa.Table) -> list[str]:
    """The digests of an array by their slot; equal leaves share one."""
    by_slot = dict(zip(table.column("place").to_pylist(), table.column("digest").to_pylist()))
    return [by_slot[place] for place in range(min(by_slot), max(by_slot) + 1)]


def _array() -> Column:
    return F.floor(F.col("place") / SLOTS).cast("long").alias("array")


def _beside(levels: list[list[str]], slot: int) -> list[dict[str, str]]:
    """Per level, the digests left and right of the way up from ``slot``."""
    way = []
    for level in levels[:-1]:
        start = slot - slot % RUN
        way.append({"left": "".join(level[start:slot]), "right": "".join(level[slot + 1:start + RUN])})
        slot //= RUN
    return way


WAY = "array<struct<left:string,right:string>>"
WAY_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _reduced(table: pa.Table) -> pa.Table:
    """One array of nodes to the node above them."""
    top = _subtree(_slots(table), table.column("nodes")[0].as_py())[-1][0]
    first = table.slice(0, 1)
    return pa.table({"tree": first.column("tree"), "place": pa.array([first.column("place")[0].as_py() // SLOTS]), "digest": [top]})


def _with_ways(table: pa.Table, array: pa.Table) -> pa.Table:
    """The way to the root of every node of an array: first to its top, then the array's own."""
    levels, places = _subtree(_slots(table), table.column("nodes")[0].as_py()), table.column("place").to_pylist()
    least, above = min(places), array.column("way")[0].as_py() or []
    ways = [_beside(levels, place - least) + above for place in places]
    return pa.table({"tree": table.column("tree"), "place": table.column("place"), "way": pa.array(ways, WAY_TYPE)})


class _Trees:
    """Trees of three-way nodes over (tree, place, digest, nodes) rows, by eight levels at a time."""

    def __init__(self, nodes: DataFrame):
        self.floors = [nodes]
        self.key = nodes.schema["tree"].dataType.simpleString()
        most = nodes.agg(F.max("nodes")).first()[0] or 0
        while most > 1 or len(self.floors) == 1:
            lower = self.floors[-1]
            upper = lower.groupBy("tree", _array()).applyInArrow(_reduced, f"tree {self.key}, place long, digest string")
            sizes = lower.groupBy("tree").agg(F.ceil(F.max("nodes") / SLOTS).cast("long").alias("nodes"))
            self.floors.append(stored(_same(upper, sizes, ["tree"]), "tree-nodes"))
            most = -(-most // SLOTS)

    @property
    def roots(self) -> DataFrame:
        return self.floors[-1].select("tree", "digest")

    def ways_of_arrays(self, above: DataFrame) -> DataFrame:
        """(tree, place, way) of the node above each array of the lowest nodes.

        ``above`` has the way (tree, way) that goes on from each tree's root.
        """
        ways = _same(self.floors[-1].select("tree", "place"), above, ["tree"])
        for floor in reversed(self.floors[1:-1]):
            ways = self.grouped(floor, ways, _with_ways, f"tree {self.key}, place long, way {WAY}")
        return stored(ways, "tree-ways")

    @staticmethod
    def grouped(nodes: DataFrame, ways: DataFrame, work, schema: str) -> DataFrame:
        """Apply ``work`` to each array of ``nodes`` and the row of ``ways`` for the node above it."""
        return nodes.groupBy("tree", _array()).cogroup(ways.groupBy("tree", "place")).applyInArrow(work, schema)


def _proofs(table: pa.Table, array: pa.Table) -> pa.Table:
    """Proof and root, as worked out from the claimed digest, for each leaf of an array."""
    levels, places = _subtree(_slots(table), table.column("nodes")[0].as_py()), table.column("place").to_pylist()
    least, above = min(places), array.column("way")[0].as_py() or []
    proofs, folded = [], []
    for place, digest in zip(places, table.column("claimed").to_pylist()):
        way = _beside(levels, place - least) + above
        proofs.append(_hash(*[step[side] for step in way for side in ("left", "right")]))
        for step in way:
            digest = _hash(step["left"], digest, step["right"])
        folded.append(digest)
    subroot = pa.array(array.column("subroot").to_pylist() * len(places), pa.string())
    columns = [*[table.column(c) for c in ("doc_id", "tree", "digest")], subroot, pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
    return pa.table(columns, names=["doc_id", "source", "leaf", "subroot", "proof_sha256", "folded_root"])


def _source_places(subroots: DataFrame) -> DataFrame:
    """(tree, place, digest, nodes, source): the roots of the sources as the lowest nodes of one tree.

    They are sorted by ranges, and each range counts from where those before it end.
    """
    order = F.col("tree").asc_nulls_first()
    ranged = subroots.repartitionByRange(order).sortWithinPartitions(order).withColumn("at", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("part", F.shiftright("at", 33)), "source-order")
    parts = ranged.groupBy("part").agg(F.count("*").alias("own"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"), F.sum("own").over(Window.partitionBy()).alias("nodes"))
    place = F.col("before") + F.col("at") - F.shiftleft("part", 33)
    placed = ranged.join(parts, "part").select(F.lit(0).alias("tree"), place.alias("place"), "digest", "nodes", F.col("tree").alias("source"))
    return stored(placed, "source-places")


def prove_documents(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check a copy of every document against it.

    ``leaves`` has doc_id (an integer), source, leaf (the document's digest) and claimed (that of
    the copy). Returns doc_id, source, leaf, subroot (of the source), root,
    proof_sha256 (of the digests beside the way up), folded_root (the root that the copy
    leads to) and verified (it is the manifest's).

    Nulls come first, as id and as source. Equal rows share one leaf. If rows share source
    and doc_id but not their leaf, the manifest holds the least leaf; the others come with
    null proof and folded_root, and verified is false. An empty table gives no rows.
    """
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    leaves = stored(leaves.select(*[column(c).cast(t).alias(c) for c, t in (
        ("doc_id", id_type), ("source", "string"), ("leaf", "string"), ("claimed", "string"))]), "leaves")
    directory = id_directory(leaves)
    counted = directory.agg(F.sum("rows").alias("rows"), F.sum(F.bit_count("bits")).alias("ids")).first()
    others = None
    if counted["rows"] != counted["ids"]:
        held = leaves.groupBy("source", "doc_id").agg(F.min("leaf").alias("held"))
        versions = stored(_same(leaves, held, ["source", "doc_id"]), "versions")
        leaves, others = versions.where("leaf = held").drop("held"), versions.where("leaf <> held").drop("held")
    nodes = stored(leaf_places(leaves, directory).withColumnsRenamed({"source": "tree", "leaf": "digest"}), "leaf-places")

    documents = _Trees(nodes)
    subroots = documents.roots
    lowest = _source_places(subroots)
    sources = _Trees(lowest)
    top = sources.roots.first()
    root = F.lit(top["digest"] if top else None).cast("string")
    ways = sources.ways_of_arrays(sources.roots.select("tree", F.lit(None).cast(WAY).alias("way")))
    ways = sources.grouped(lowest.drop("source"), ways, _with_ways, f"tree int, place long, way {WAY}")
    ways = lowest.select("place", F.col("source").alias("source")).join(ways.drop("tree"), "place").select(F.col("source").alias("tree"), "way")

    ways = _same(documents.ways_of_arrays(ways), subroots.withColumnRenamed("digest", "subroot"), ["tree"])
    kind = f"doc_id {id_type}, source string, leaf string, subroot string, proof_sha256 string, folded_root string"
    proved = documents.grouped(nodes, ways, _proofs, kind)
    if others is not None:
        missing = [F.lit(None).cast("string").alias(c) for c in ("proof_sha256", "folded_root")]
        others = _same(others, subroots.toDF("source", "subroot"), ["source"])
        proved = proved.union(others.select("doc_id", "source", "leaf", "subroot", *missing))
    verified = F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    return proved.select("doc_id", "source", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", verified)
