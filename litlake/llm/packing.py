"""Pack tokenised documents into as few training sequences as possible.

Best-fit decreasing takes the longest piece first and puts it where the least
room stays free. Pieces of one length are alike, so the plan works on the count
of each length, at most one per token of a sequence, and places all equal pieces
that go into equal sequences at once. A segment tree over the remaining
capacities finds the tightest open sequences in logarithmic time. The result is
that of packing piece by piece, at any size of the corpus. The pieces themselves
stay on the cluster: each finds its place from its length and its rank among the
pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.llm.frames import column, stored
from litlake.llm.text import text_slices
from litlake.llm.token_shards import read_vocabulary
from litlake.llm.tokenizer import PieceEncoder
from litlake.sources.catalog import read_source

SEQUENCE_TOKENS = 2048
# Closes every document.
END_ID = 0
# A rank among pieces of one length stays below this.
RANKS = 1 << 48


class CapacityTree:
    """Which remaining capacities have open sequences, as a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        at = self.leaves + capacity
        self.any[at] = is_open
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, size: int) -> int | None:
        """The least open capacity of at least ``size``."""
        at = self.leaves + size
        while not self.any[at]:
            # Up to the next subtree on the right.
            while at % 2:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.leaves


def plan_packing(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, first sequence, pieces per sequence, offset).

    A row holds from its first rank up to that of the next row of its length.
    """
    tree, open_runs, rows, sequences = CapacityTree(capacity), defaultdict(list), [], 0

    def reopen(room: int, first: int, count: int) -> None:
        if room and count:
            open_runs[room].append((first, count))
            tree.mark(room, True)

    for size in sorted(counts, reverse=True):
        rank = 0
        while left := counts[size] - rank:
            room = tree.tightest(size)
            if room is None:
                room, first, count = capacity, sequences, -(-left // (capacity // size))
                sequences += count
            else:
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            # The sequence that a piece went into stays the tightest, so it is filled up first.
            each = room // size
            if left < each:
                each = left
            used = min(count, left // each)
            rows.append((size, rank, first, each, capacity - room))
            reopen(room - each * size, first, used)
            reopen(room, first + used, count - used)
            rank += used * each
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _cutter(vocabulary, capacity: int, with_tokens: bool, schema: pa.Schema):
    """(doc_id, text) rows to pieces, with their rank among the task's pieces of that length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = PieceEncoder(vocabulary.value), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for part in text_slices(batch.column(1)):
                tokens, first = encoder.encode(part)
                tokens = np.insert(tokens, first[1:], END_ID).astype("<u4")
                ends = first + np.arange(part.rows + 1)
                docs, pieces, starts, lengths, checks, ranks, contents = [], [], [], [], [], [], []
                for doc, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    at, piece = begin, 0
                    until = begin + ((end - begin - 1) % capacity + 1)
                    while at < end:
                        content = tokens[at:until].tobytes()
                        docs.append(doc)
                        pieces.append(piece)
                        starts.append(at - begin)
                        lengths.append(until - at)
                        checks.append(zlib.crc32(content))
                        ranks.append(seen[until - at])
                        contents.append(content if with_tokens else None)
                        seen[until - at] += 1
                        at, until, piece = until, until + capacity, piece + 1
                own = batch.column(0).slice(part.first_row, part.rows).take(pa.array(docs, pa.int64()))
                columns = [pieces, starts, lengths, checks, contents, [task] * len(docs), ranks]
                yield pa.RecordBatch.from_arrays([own, *[pa.array(c, t) for c, t in zip(columns, schema.types[1:])]], schema=schema)

    return cut


def _placer(plan, schema: pa.Schema):
    """The sequence and the offset of each piece, by its length and rank."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, ranks, firsts, each, offsets = plan.value.T
        keys = sizes * RANKS + ranks
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            row = np.searchsorted(keys, length * RANKS + rank, side="right") - 1
            beyond = rank - ranks[row]
            found = [pa.array(firsts[row] + beyond // each[row]), pa.array(offsets[row] + beyond % each[row] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], schema=schema)

    return place


def pack_documents(docs: DataFrame, *, vocabulary: bytes, sequence_tokens: int = SEQUENCE_TOKENS, with_tokens: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    A document is its token ids and a closing END_ID. One longer than a sequence is cut
    so that all pieces but the first fill whole sequences. Returns doc_id, piece (from
    0), start (the document's tokens before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id, and offset in that sequence. The
    pieces of a sequence lie side by side from offset 0. ``with_tokens`` adds ``ids``,
    those numbers, from which ``join_sequences`` makes the sequences.

    A null text is an empty one, of one token. Repeated rows are packed as often as
    they come, and a null doc_id is kept. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(column("doc_id").alias("doc_id"), column("text").cast("string").alias("text"))
    arrow = lambda schema: spark.createDataFrame([], schema).toArrow().schema
    piece = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, ids binary"
    cut = _cutter(spark.sparkContext.broadcast(vocabulary), sequence_tokens, with_tokens, arrow(f"{piece}, task int, own_rank long"))
    pieces = stored(texts.mapInArrow(cut, f"{piece}, task int, own_rank long"), "document-pieces")

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "piece-counts")
    counts = {row["length"]: row["pieces"] for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = spark.sparkContext.broadcast(plan_packing(counts, sequence_tokens))
    ranked = pieces.join(by_task.select("length", "task", "before"), ["length", "task"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("own_rank") + F.col("before")).alias("rank"))
    placed = ranked.mapInArrow(_placer(plan, arrow(f"{piece}, sequence_id long, offset long")), f"{piece}, sequence_id long, offset long")
    return placed if with_tokens else placed.drop("ids")


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of documents packed ``with_tokens``: each sequence's ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in packed sequences of SEQUENCE_TOKENS."""
    return pack_documents(read_source(spark, source_dir, "documents"), vocabulary=read_vocabulary())
