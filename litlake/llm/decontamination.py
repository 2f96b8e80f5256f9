"""Find benchmark passages in training texts by winnowed fingerprints.

A passage of SPAN consecutive words is what counts as a leak. Every text is
reduced to the least hash of GRAM words in each window of SPAN - GRAM + 1 such
hashes. Two texts that share SPAN words share a whole window, hence its
fingerprint, so no leak is missed. Each match is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column, free_name, stored, where_once
from litlake.llm.text import LETTERS_DIGITS, TextSlice, Words, split_words, text_slices, window_hashes
from litlake.sources.catalog import read_source

SPAN = 13
GRAM = 5
WINDOW = SPAN - GRAM + 1
# Benchmark text that one pass over the documents holds in memory; more text takes more passes.
BLOCK_BYTES = 16 << 20
# Blocks that a task holds at once. After these the findings so far are stored.
BLOCKS_AT_ONCE = 4
# Matched (document word, item word) pairs that a task extends at a time.
PAIRS_AT_ONCE = 1 << 18

SPANS = "array<struct<start:int,end:int>>"


def _sliding(op: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``op`` over every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = op(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the least gram in each window inside a text, ties included."""
    rows = words.rows
    if len(rows) < SPAN:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = window_hashes(words.hashes, GRAM) | np.uint64(1)
    least = _sliding(np.minimum, grams, WINDOW)
    least = np.where(rows[:len(least)] == rows[SPAN - 1:], least, np.uint64(0))
    # A gram is kept if it is the least of any window that holds it.
    edge = np.zeros(WINDOW - 1, dtype=np.uint64)
    kept = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), WINDOW) == grams)
    return kept, grams[kept]


@dataclass
class Lookup:
    """Hashes in order, each with the places where it occurs."""

    keys: np.ndarray
    first: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, places: np.ndarray) -> "Lookup":
        order = np.argsort(hashes, kind="stable")
        keys, first = np.unique(hashes[order], return_index=True)
        return cls(keys, np.append(first, len(order)), places[order])

    def pairs(self, at: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All (position, place) pairs with equal hashes, in blocks of bounded size."""
        if not len(self.keys):
            return
        slot = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        same = self.keys[slot] == hashes
        at, slot = at[same], slot[same]
        until = np.cumsum(self.first[slot + 1] - self.first[slot])
        total = int(until[-1]) if len(until) else 0
        for begin in range(0, total, PAIRS_AT_ONCE):
            pair = np.arange(begin, min(begin + PAIRS_AT_ONCE, total))
            match = np.searchsorted(until, pair, side="right")
            yield at[match], self.places[self.first[slot[match] + 1] - (until[match] - pair)]


@dataclass
class BenchmarkBlock:
    """Some benchmark items: their words, fingerprints and ids."""

    ids: list[str]
    hashes: np.ndarray
    item: np.ndarray
    long: Lookup
    short: dict[int, Lookup]

    @classmethod
    def build(cls, items: pa.Table) -> "BenchmarkBlock":
        hashes, item = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        places, prints = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        short: dict[int, list[tuple[int, int]]] = {}
        offset = 0
        for part in text_slices(items.column("text")):
            words = split_words(part, LETTERS_DIGITS)
            at, found = fingerprints(words)
            places.append(at + offset)
            prints.append(found)
            hashes.append(words.hashes)
            item.append(words.rows + part.first_row)
            for row in np.flatnonzero((words.counts > 0) & (words.counts < SPAN)):
                size = int(words.counts[row])
                own = words.hashes[words.first[row]:words.first[row + 1]]
                short.setdefault(size, []).append((int(window_hashes(own, size)[0]), part.first_row + int(row)))
            offset += len(words.hashes)
        return cls(
            items.column("id").to_pylist(), np.concatenate(hashes), np.concatenate(item),
            Lookup.build(np.concatenate(prints), np.concatenate(places)),
            {
                size: Lookup.build(np.array([h for h, _ in found], dtype=np.uint64), np.array([i for _, i in found]))
                for size, found in short.items()
            },
        )

    def leaks(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first word, end, item) of passages of the slice that occur in an item."""
        rows = words.rows
        for p, q in self.long.pairs(*fingerprints(words)):
            reach = []
            for step, begin in ((-1, -1), (1, GRAM)):
                length, going = np.zeros(len(p), dtype=np.int64), np.ones(len(p), dtype=bool)
                for j in range(WINDOW - 1):
                    a, b = p + begin + step * j, q + begin + step * j
                    going &= (a >= 0) & (a < len(rows)) & (b >= 0) & (b < len(self.item))
                    a, b = np.where(going, a, p), np.where(going, b, q)
                    going &= (rows[a] == rows[p]) & (self.item[b] == self.item[q]) & (words.hashes[a] == self.hashes[b])
                    length += going
                reach.append(length)
            long = reach[0] + GRAM + reach[1] >= SPAN
            yield (p - reach[0])[long], (p + GRAM + reach[1])[long], self.item[q[long]]
        for size, lookup in self.short.items():
            found = window_hashes(words.hashes, size)
            at = np.flatnonzero(rows[:len(found)] == rows[size - 1:]) if len(found) else np.zeros(0, dtype=np.int64)
            for p, item in lookup.pairs(at, found[at]):
                yield p, p + size, item


def _runs(words: Words, covered: np.ndarray) -> pa.Array:
    """Per text, the runs of covered words as (start, end) within it."""
    rows = words.rows
    joined = covered[:-1] & covered[1:] & (rows[1:] == rows[:-1])  # with the next word
    starts = np.flatnonzero(covered & ~np.append(False, joined)[:len(rows)])
    ends = np.flatnonzero(covered & ~np.append(joined, False)[:len(rows)]) + 1
    row = rows[starts]
    runs = pa.StructArray.from_arrays(
        [pa.array(starts - words.first[row], pa.int32()), pa.array(ends - words.first[row], pa.int32())], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(words.counts) + 1)), pa.int32()), runs)


def _scan_part(part: TextSlice, block: BenchmarkBlock, spans: pa.ListArray, items: pa.ListArray) -> list[pa.Array]:
    words = split_words(part, LETTERS_DIGITS)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    earlier = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
    known = spans.flatten()
    np.add.at(change, words.first[earlier] + known.field("start").to_numpy(), 1)
    np.add.at(change, words.first[earlier] + known.field("end").to_numpy(), -1)
    rows, found = words.rows, [np.zeros(0, dtype=np.int64)]
    for start, end, item in block.leaks(words):
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
        found.append(np.unique(rows[start] * len(block.ids) + item))
    listed = items.to_pylist()
    for pair in np.unique(np.concatenate(found)).tolist():
        listed[pair // len(block.ids)].append(block.ids[pair % len(block.ids)])
    return [pa.array(words.counts, pa.int64()), _runs(words, np.cumsum(change[:-1]) > 0), pa.array(listed, pa.list_(pa.string()))]


def _scanner(block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over (row, text, n_words, spans, items) that adds the leaks from one block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                own = batch.slice(part.first_row, part.rows)
                found = _scan_part(part, block.value, own.column(3), own.column(4))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), *found], names=batch.schema.names)

    return scan


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``block_bytes``, so no block grows with it."""
    items = benchmark.select(F.coalesce(column("item_id").cast("string"), F.lit("")).alias("id"), column("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    count = max(-(-size // block_bytes), 1)
    for i in range(count):
        own = items if count == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i)
        yield BenchmarkBlock.build(own.toArrow())


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, keep: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document, one row per input row.

    Words are runs of letters and digits in lower case. A word is hit if it lies
    in an occurrence of SPAN consecutive words of an item, or of a whole item
    that is shorter. Returns the ``keep`` columns, ``n_words``, ``n_hit``,
    ``n_items``, ``items`` (their ids in order), ``spans`` (word ranges hit) and
    ``contaminated`` (at least a twentieth of the words, and one, are hit).
    A null text has no words. A null item id reads as an empty one, and equal
    ids count once. Documents are read once per benchmark block and never
    shuffled, so repeated rows and common passages cost no more than others.
    A task holds few blocks at a time, however large the benchmark is.
    """
    spark = docs.sparkSession
    kept = F.struct(*[column(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    nothing = F.array().cast
    df = docs.select(
        kept.alias("row"), column("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        nothing(SPANS).alias("spans"), nothing("array<string>").alias("items"),
    )
    held: list = []
    for block in benchmark_blocks(benchmark, block_bytes):
        if len(held) == BLOCKS_AT_ONCE:
            df = stored(df, "benchmark-leaks")
            while held:
                held.pop().unpersist()
        held.append(spark.sparkContext.broadcast(block))
        df = df.mapInArrow(_scanner(held[-1]), df.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    df = df.select("row", "n_words", hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "spans")
    return df.select(
        *[F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)], "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"), "items", "spans",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without a leak that counts, with their columns unchanged."""
    row = free_name(docs, "row")
    packed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias(row), column("text"))
    found = find_leaks(packed, benchmark, keep=(row,), **options)
    clean = where_once(found.withColumn("clean", ~F.col("contaminated")), "clean")
    return clean.select(*[F.col(row).getField(c).alias(c) for c in docs.columns])


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark leaks in every document, with a digest of the items found."""
    found = find_leaks(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated", "spans")
