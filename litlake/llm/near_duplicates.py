"""Group near-duplicate texts with MinHash signatures made by throwing darts.

Each distinct run of SHINGLE words in a text is an element. All weigh the same,
however often a text repeats them, because links compare plain sets. Over an
element's weight lies a region in which hashed darts arrive at random times, the
same ones in every text. A text keeps, per coordinate of its signature, the
earliest dart that falls below its weights. Two texts then agree in a coordinate
with a probability equal to the similarity of their sets. Texts that agree in a whole band of coordinates are candidates, and
an exact check decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.components import connected_components
from litlake.llm.frames import column, free_name, stored
from litlake.llm.text import LETTERS_DIGITS, TextSlice, mix, shingles, signed, split_words, text_slices
from litlake.sources.catalog import read_source

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the least similarity shares one of 20 bands of 5 with a probability of 99.96%.
BANDS = 20
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
# Counters that tell common shingles from rare ones, and shingles that are ordered at once.
COUNTERS = 1 << 20
ORDERED_AT_ONCE = 1 << 20
# Texts with a rare shingle in common that are all compared with each other.
MET_IN_FULL = 8
# Darts expected per text; with so many, most texts fill every coordinate at once.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)

_SLAB = np.uint64(0x94D049BB133111EB)
_THROW = np.uint64(0xBF58476D1CE4E5B9)


def distinct_shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text."""
    rows, hashes = shingles(split_words(part, LETTERS_DIGITS), SHINGLE)
    _, at = np.unique(mix(hashes + rows.astype(np.uint64) * _SLAB), return_index=True)
    return rows[at], hashes[at]


def dart_signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of ``texts`` texts, and which of them have any element."""
    signature = np.zeros((texts, COORDINATES), dtype=np.uint64)
    total = np.bincount(rows, weights, minlength=texts)
    filled = total > 0
    until = DARTS / np.maximum(total, 1e-9)
    waiting = filled.copy()
    # Regions of unit height: an element of weight 2.4 has three, the last one cut off.
    height = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(rows)), height)
    slab = np.arange(len(element)) - np.repeat(np.cumsum(height) - height, height)
    seeds = mix(hashes[element] + slab.astype(np.uint64) * _SLAB)
    row, room = rows[element], weights[element] - slab
    throws = np.arange(1024, dtype=np.uint64) * _THROW
    while waiting.any():
        active = np.flatnonzero(waiting[row])
        time = np.zeros(len(active))
        cells, times, darts, throw = [], [], [], 0
        while len(active):
            dart = mix(seeds[active] + throws[throw:throw + 1])
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            early = time <= until[row[active]]
            active, time, dart = active[early], time[early], dart[early]
            other = mix(dart ^ _THROW)
            below = (other >> np.uint64(32)).astype(np.float64) * 2.0**-32 < room[active]
            cells.append((row[active] * COORDINATES + (other & np.uint64(0xFFFFFFFF)).astype(np.int64) % COORDINATES)[below])
            times.append(time[below])
            darts.append(dart[below])
            throw += 1
            if throw == len(throws):
                throws = np.arange(2 * throw, dtype=np.uint64) * _THROW
        cell, dart = np.concatenate(cells), np.concatenate(darts) | np.uint64(1)
        # The earliest dart of a cell is written last and stays.
        order = np.argsort(-np.concatenate(times), kind="stable")
        signature.reshape(-1)[cell[order]] = dart[order]
        # A text with an empty coordinate waits for later darts.
        waiting &= (signature == 0).any(axis=1)
        until *= 2
    return signature, filled


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key, text) rows to (doc_id, key, bands); no bands for a text without words."""
    for batch in batches:
        for part in text_slices(batch.column(2)):
            rows, hashes = distinct_shingles(part)
            signature, filled = dart_signatures(rows, hashes, np.ones(len(rows)), part.rows)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (part.rows, 1))
            for i in range(BAND_ROWS):
                bands = mix(bands * _THROW + signature[:, i::BAND_ROWS])
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed(bands[filled].reshape(-1))))
            own = batch.slice(part.first_row, part.rows)
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), listed], names=["doc_id", "key", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) rows to (id, the set of shingle hashes)."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            rows, hashes = distinct_shingles(part)
            order = np.argsort(rows, kind="stable")
            short = (hashes[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            first = np.searchsorted(rows[order], np.arange(part.rows + 1))
            sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(short))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, part.rows), sets], names=["id", "grams"])


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text.cast("string"), F.lit(""))))


def _candidates(texts: DataFrame) -> DataFrame:
    """(a, b, bands): texts that share a band with b, one of the band's two centres.

    Each band draws its centres anew by hash. So texts of a large group meet up
    to 40 different members, and in a band of three texts or fewer all meet.
    """
    members = texts.select("id", F.explode("bands").alias("band"))
    draw = F.xxhash64("id", "band")
    centres = members.groupBy("band").agg(F.min_by("id", draw).alias("x"), F.max_by("id", draw).alias("y")).where("x <> y")
    met = members.join(centres, "band").select(F.col("id").alias("a"), F.explode(F.array("x", "y")).alias("b"))
    return met.where("a <> b").groupBy("a", "b").agg(F.count("*").alias("bands"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of shingles to (counter, texts) rows."""
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        total += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["counter", "texts"])


def _rarest(common, similarity: float):
    """(id, root, left_out, grams) rows to one row for each of a text's rarest shingles.

    If two sets are similar enough, the rarest shingle they share is so early in
    the order of either that the shingles after it can make up the common part.
    ``leads`` marks those early enough for the smaller set of a pair.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column(3).value_lengths().to_numpy())])
            row = 0
            while row < len(batch):
                last = max(int(np.searchsorted(ends, ends[row] + ORDERED_AT_ONCE, side="right")) - 1, row + 1)
                part = batch.slice(row, last - row)
                grams, sizes = part.column(3).flatten().to_numpy(), np.diff(ends[row:last + 1])
                text = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((grams, common.value[grams & (COUNTERS - 1)], text))
                place, size = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes[text]
                kept = np.flatnonzero(size - place >= similarity * size - 1e-6)
                text, place, size = pa.array(text[kept]), place[kept], size[kept]
                leads = size - place >= 2 * similarity / (1 + similarity) * size - 1e-6
                yield pa.record_batch(
                    [part.column(i).take(text) for i in range(3)] + [pa.array(x) for x in (grams[order[kept]], size, place, leads)],
                    names=["id", "root", "left_out", "gram", "size", "place", "leads"],
                )
                row = last

    return rarest


def _shared_rarest(texts: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of the texts that a band's centres left outside its main group.

    Every similar pair shares one of the rarest shingles of either text, so pairs that
    have not met share a row's ``gram`` here. ``texts`` counts the rows of a gram.
    """
    members = texts.join(roots, "id").select("id", "root", F.explode("bands").alias("band"))
    groups = members.groupBy("band", "root").agg(F.count("*").alias("texts"))
    bands = groups.groupBy("band").agg(
        F.max_by("root", F.struct("texts", "root")).alias("main"), F.sum("texts").alias("texts"), F.count("*").alias("groups")
    )
    # In a band of three texts or fewer, all have met.
    members = members.join(bands.where("groups > 1 and texts > 3").select("band", "main"), "band")
    members = members.groupBy("id", "root").agg(F.max(F.col("root") != F.col("main")).alias("left_out"))
    members = stored(members.join(sets, "id").select("id", "root", "left_out", "grams"), "open-texts")
    counts = members.select("grams").mapInArrow(_counted, "counter long, texts long").groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    common = np.zeros(COUNTERS, dtype=np.int64)
    common[counts.column("counter").to_numpy()] = counts.column("texts").to_numpy()
    kind = "id long, root long, left_out boolean, gram int, size long, place long, leads boolean"
    rarest = stored(members.mapInArrow(_rarest(texts.sparkSession.sparkContext.broadcast(common), similarity), kind), "rare-shingles")
    shared = rarest.groupBy("gram").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("texts"))
    return stored(rarest.join(shared.where("x <> y").select("gram", "texts"), "gram"), "shared-shingles")


def _may_link(similarity: float) -> Column:
    """Whether rows a and b of one shingle, the rarest that they share, leave enough for a link of two groups."""
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = rest >= similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    return (F.col("a.gram") == F.col("b.gram")) & (F.col("a.root") != F.col("b.root")) & (F.col("a.left_out") | F.col("b.left_out")) & enough


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))


def _later_candidates(rarest: DataFrame, similarity: float) -> DataFrame:
    """(a, b): the likeliest pairs of texts with a rare shingle in common.

    Where few texts have such a shingle, each meets all others. Where many do, each
    meets the shingle's two centres, from different groups: the texts of like size that
    have the fewest rarer shingles. A text that resembles any other one there
    mostly resembles these as much. So nearly all groups are joined by pairs that
    grow with the texts, and ``_last_candidates`` finds the rest.
    """
    may_link = _may_link(similarity)
    few = rarest.where(F.col("texts") <= MET_IN_FULL)
    in_full = few.where("leads").alias("a").join(few.alias("b"), may_link & (F.col("a.size") <= F.col("b.size")))

    # Sizes of a pair are in one class or in neighbouring ones; each text meets its own and the next one.
    size_class = F.floor(F.log("size") / -np.log(similarity)).alias("class")
    many = rarest.where(F.col("texts") > MET_IN_FULL).withColumn("class", size_class)
    least = F.min(F.struct("place", F.xxhash64("id", "gram").alias("draw"), "id", "root", "left_out", "size")).alias("centre")
    first = stored(many.groupBy("gram", "class").agg(least), "first-centres")
    own = many.join(first.select("gram", "class", F.col("centre.root").alias("taken")), ["gram", "class"]).where("root <> taken")
    centres = first.union(own.groupBy("gram", "class").agg(least)).select("gram", "class", "centre.*")
    meets = many.withColumn("class", F.explode(F.array("class", F.col("class") + 1)))
    with_centres = meets.alias("a").join(centres.alias("b"), may_link & (F.col("a.class") == F.col("b.class")))
    return _pairs(in_full).union(_pairs(with_centres)).distinct()


def _last_candidates(rarest: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """(a, b): all pairs of different groups that may still be linked by a shingle of many texts.

    ``roots`` are the groups joined so far. Only texts outside a shingle's largest
    group look for partners, so a large group costs no pairs within itself.
    """
    many = rarest.where(F.col("texts") > MET_IN_FULL).drop("root", "texts").join(roots, "id")
    groups = many.groupBy("gram", "root").agg(F.count("*").alias("texts"))
    main = groups.groupBy("gram").agg(F.max_by("root", F.struct("texts", "root")).alias("main"), F.count("*").alias("groups"))
    many = stored(many.join(main.where("groups > 1").select("gram", "main"), "gram"), "divided-shingles")
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    return _pairs(many.where("root <> main").alias("a").join(many.alias("b"), _may_link(similarity) & once)).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles have at least this Jaccard similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("own"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    return both.where(common >= similarity * (F.size("own") + F.size("other") - common)).select("a", "b")


def group_near_duplicates(docs: DataFrame, *, similarity: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates of every document, one row per input row.

    Returns ``doc_id``, ``text_key`` (a digest of the text), ``group_id`` (the
    least doc_id of the group), ``group_size`` and ``representative``, true for
    all rows with the doc_id and text that stand for the group. Texts are compared
    as sets of SHINGLE consecutive words in lower case; a shorter text is one
    shingle. Groups join all links of ``similarity`` or more. Equal texts are
    reduced to one before any comparison, so they cost one row each. A null
    text, or one without words, is alone in its group, as nothing tells it from
    others. A null doc_id comes after all others.
    """
    texts = docs.select(column("doc_id").alias("doc_id"), _text_key(column("text")).alias("key"), column("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed_docs = stored(texts.mapInArrow(_sign, f"doc_id {id_type}, key binary, bands array<long>"), "signatures")
    with_words = signed_docs.where(F.size("bands") > 0)
    distinct = with_words.groupBy("key").agg(F.first("bands").alias("bands"))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-texts")

    pairs = stored(_candidates(distinct), "candidate-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(distinct.select("id", "key"), "id")
    wanted = texts.join(named, "key").select("id", "text")
    # Equal texts give equal sets, so any one of them will do.
    sets = stored(wanted.mapInArrow(_shingle_sets, "id long, grams array<int>").dropDuplicates(["id"]), "shingle-sets")
    # Most texts are settled by the centre they share most bands with. Only pairs
    # that are still in different groups after that are checked as well.
    likeliest = pairs.groupBy("a").agg(F.max_by("b", F.struct("bands", "b")).alias("b"))
    roots = connected_components(_confirmed(likeliest, sets, similarity))
    open_pairs = (
        pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    more = _confirmed(open_pairs, sets, similarity)
    roots = connected_components(roots.toDF("a", "b").union(more))
    every_root = lambda: distinct.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    rarest = _shared_rarest(distinct.select("id", "bands"), every_root(), sets, similarity)
    late = _confirmed(_later_candidates(rarest, similarity), sets, similarity)
    roots = connected_components(roots.toDF("a", "b").union(late))
    last = stored(_confirmed(_last_candidates(rarest, every_root(), similarity), sets, similarity), "last-links")
    if not last.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(last))

    labelled = distinct.select("key", "id").join(roots, "id", "left").select("key", F.coalesce("root", "id").alias("root"))
    named_docs = with_words.select("doc_id", "key").join(labelled, "key")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    groups = named_docs.groupBy("root").agg(F.min(order).alias("least"), F.count("*").alias("group_size"))
    # Stored apart from the sums, the join can split the rows of a large group.
    groups = stored(groups, "group-totals")
    grouped = named_docs.join(groups, "root").select(
        "doc_id", F.col("key").alias("text_key"), F.col("least.doc_id").alias("group_id"), "group_size",
        (order == F.col("least")).alias("representative"),
    )
    alone = signed_docs.where(F.size("bands") == 0).select(
        "doc_id", F.col("key").alias("text_key"), F.col("doc_id").alias("group_id"),
        F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("representative"),
    )
    return grouped.union(alone)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of each group, with the columns of ``docs`` unchanged.

    Rows that repeat both doc_id and text are the same document and stay once.
    """
    name = free_name(docs, "copy_key")
    id_text = F.coalesce(column("doc_id").cast("string"), F.lit("null"))
    kept = group_near_duplicates(docs, **options).where("representative")
    kept = kept.select(F.concat(id_text, F.lit(":"), F.hex("text_key")).alias(name)).distinct()
    keyed = docs.withColumn(name, F.concat(id_text, F.lit(":"), F.hex(_text_key(column("text")))))
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).select(*[column(c) for c in docs.columns])


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_source(spark, source_dir, "documents")).drop("text_key")
