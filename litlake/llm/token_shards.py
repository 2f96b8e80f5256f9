"""Write a corpus as token sequences in training order, in shards of fixed stride.

All documents of a task are joined, each closed by an end token, and cut into
sequences of one length. A keyed permutation gives every sequence its slot in
the training order without a sort and without a table of slots. Slot s lies at
a known byte of a known shard, so a reader can start anywhere.
"""

from __future__ import annotations

import json
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column, stored
from litlake.llm.text import mix, text_slices
from litlake.llm.tokenizer import PieceEncoder
from litlake.session import fresh_workspace
from litlake.sources.catalog import read_source

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 32 << 20
ROUNDS = 4
VOCABULARY = "byte_bpe_50k.tiktoken"
LAYOUT = "layout.json"


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. count - 1``.

    A Feistel network permutes the next power of four; an index that it sends
    beyond ``count`` goes through again until it lands inside.
    """
    half = np.uint64(max((count - 1).bit_length() + 1, 2) // 2)
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for i in range(ROUNDS):
            secret = mix(np.array([(key * ROUNDS + i) % (1 << 64)], dtype=np.uint64))
            left, right = right, left ^ (mix(right + secret) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Keep the cut of scans into tasks while executors come and go."""
    name = "spark.sql.leafNodeDefaultParallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[tuple[PieceEncoder, pa.Array, np.ndarray, np.ndarray]]:
    """(encoder, ids, tokens, first) per slice, each document closed by an end token."""
    encoder = PieceEncoder(vocabulary)
    for batch in batches:
        for part in text_slices(batch.column(1)):
            tokens, first = encoder.encode(part)
            tokens = np.insert(tokens, first[1:], encoder.end)
            yield encoder, batch.column(0).slice(part.first_row, part.rows), tokens, first + np.arange(part.rows + 1)


def _counter(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(len(tokens) for _, _, tokens, _ in _encoded(batches, vocabulary.value))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total])], names=["task", "tokens"])

    return count


def _cutter(vocabulary, plan, length: int, key: int, schema: pa.Schema):
    """Cut a task's tokens into sequences with their slots and the documents they hold."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, expected = plan.value["tasks"].get(TaskContext.get().partitionId(), (0, 0))
        tokens, spans, done, seen, encoder = np.zeros(0, dtype=np.uint16), [], 0, 0, None

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal tokens, spans, done
            count = -(-len(tokens) // length) if last else len(tokens) // length
            if not count:
                return
            full = np.full(count * length, encoder.end, dtype=encoder.dtype)
            full[:min(len(full), len(tokens))] = tokens[:len(full)]
            held: list[list[dict]] = [[] for _ in range(count)]
            rest = []
            for doc, at, start, size in spans:
                while size and start < len(full):
                    own = min(size, length - start % length)
                    held[start // length].append({"doc_id": doc, "token": at, "start": start % length, "tokens": own})
                    at, start, size = at + own, start + own, size - own
                if size:
                    rest.append((doc, at, start - len(full), size))
            slots = permute(np.arange(base + done, base + done + count), plan.value["sequences"], key)
            data = full.tobytes()
            size = length * encoder.dtype.itemsize
            rows = [data[i * size:(i + 1) * size] for i in range(count)]
            tokens, spans, done = tokens[len(full):], rest, done + count
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(held, schema.field("documents").type), pa.array(rows, pa.binary())], schema=schema
            )

        for encoder, ids, more, first in _encoded(batches, vocabulary.value):
            spans += [(d, 0, len(tokens) + a, b - a) for d, a, b in zip(ids.to_pylist(), first[:-1].tolist(), first[1:].tolist())]
            tokens = np.concatenate([tokens.astype(encoder.dtype), more])
            seen += len(more)
            yield from sequences(False)
        if seen != expected:
            raise RuntimeError("the documents changed between counting and writing; store them as a table first")
        yield from sequences(True)

    return cut


def _writer(uri: str, layout: dict, schema: pa.Schema):
    """Write each task's slots as one shard, whole or not at all."""
    stride, per_shard = layout["sequence_tokens"] * layout["token_bytes"], layout["shard_sequences"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, content = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            slots = batch.column(0).to_numpy()
            if shard is None:
                shard = int(slots[0]) // per_shard
                content = bytearray(min(per_shard, layout["sequences"] - shard * per_shard) * stride)
            offsets = (slots - shard * per_shard) * stride
            for offset, row in zip(offsets.tolist(), batch.column(2)):
                content[offset:offset + stride] = row.as_buffer()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shard] * len(slots), pa.int32()), pa.array(offsets), batch.column(1)], schema=schema
            )
        if shard is not None:
            store, folder = fs.FileSystem.from_uri(uri)
            name = posixpath.join(folder, shard_name(shard))
            draft = f"{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(content)
            store.move(draft, name)

    return write


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_token_shards(
    docs: DataFrame, uri: str, *, vocabulary: bytes, sequence_tokens: int = SEQUENCE_TOKENS, shard_bytes: int = SHARD_BYTES, key: int = 1
) -> DataFrame:
    """Write ``docs`` as token shards to the folder ``uri`` and return what each sequence holds.

    One row per sequence: its ``slot`` in the training order, ``shard``,
    ``offset`` (the byte where it begins) and ``documents``: for each one in it,
    doc_id, the first of its tokens that lies here, where it starts in the
    sequence, and how many there are. The last sequence of a task is filled up with
    end tokens. A null text is an empty one and gives an end token. Repeated
    rows are written as often as they come; an empty table gives no shard.

    The texts are encoded twice, first to count, so that tokens are never stored
    between the steps. Both passes must see the same rows in the same tasks: read
    ``docs`` from a stored table. A task whose count differs stops the job. Each
    shard is one task's work and appears whole, so a task that runs again after a
    lost executor only replaces equal bytes.
    """
    spark = docs.sparkSession
    store, folder = fs.FileSystem.from_uri(uri)
    store.create_dir(folder, recursive=True)
    texts = docs.select(column("doc_id").alias("doc_id"), column("text").cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(vocabulary)
    encoder = PieceEncoder(vocabulary)
    with _same_splits(spark):
        counts = texts.mapInArrow(_counter(shared), "task int, tokens long").toArrow().sort_by("task")
        tasks, total = {}, 0
        for task, tokens in zip(counts.column("task").to_pylist(), counts.column("tokens").to_pylist()):
            tasks[task] = (total, tokens)
            total += -(-tokens // sequence_tokens)
        stride = sequence_tokens * encoder.dtype.itemsize
        per_shard = max(shard_bytes // stride, 1)
        layout = {
            "sequences": total, "sequence_tokens": sequence_tokens, "token_bytes": encoder.dtype.itemsize,
            "shard_sequences": per_shard, "end": encoder.end,
        }
        id_type = texts.schema["doc_id"].dataType.simpleString()
        held = f"documents array<struct<doc_id:{id_type},token:long,start:int,tokens:int>>"
        cut_type, out_type = f"slot long, {held}, content binary", f"slot long, shard int, offset long, {held}"
        plan = spark.sparkContext.broadcast({"tasks": tasks, "sequences": total})
        cut = texts.mapInArrow(_cutter(shared, plan, sequence_tokens, key, _arrow(spark, cut_type)), cut_type)
        # One partition per range of slots, one shard per partition.
        ranged = cut.repartitionById(max(-(-total // per_shard), 1), F.floor(F.col("slot") / per_shard).cast("int"))
        written = stored(ranged.mapInArrow(_writer(uri, layout, _arrow(spark, out_type)), out_type), "token-manifest")
    with store.open_output_stream(posixpath.join(folder, LAYOUT)) as out:
        out.write(json.dumps(layout).encode())
    return written


def _arrow(spark: SparkSession, schema: str) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def read_sequences(uri: str, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order."""
    store, folder = fs.FileSystem.from_uri(uri)
    with store.open_input_file(posixpath.join(folder, LAYOUT)) as file:
        layout = json.loads(file.read())
    stride = layout["sequence_tokens"] * layout["token_bytes"]
    while slot < layout["sequences"]:
        shard, place = divmod(slot, layout["shard_sequences"])
        with store.open_input_file(posixpath.join(folder, shard_name(shard))) as file:
            file.seek(place * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, dtype=f"<u{layout['token_bytes']}")
                slot += 1


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token shards to a new shared folder; returns what each sequence holds."""
    docs = read_source(spark, source_dir, "documents")
    return write_token_shards(docs, fresh_workspace(spark, "token-shards"), vocabulary=read_vocabulary())
