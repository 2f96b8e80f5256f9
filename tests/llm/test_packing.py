"""Packing against piece-by-piece best-fit decreasing, and sequences back into documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from litlake.llm.packing import join_sequences, pack_documents, plan_packing
from litlake.llm.token_shards import read_vocabulary

SCHEMA = "doc_id long, text string, piece string, ids string"


def best_fit(counts: dict[int, int], capacity: int) -> list[int]:
    """Free room of each sequence after placing one piece after the other."""
    free: list[int] = []
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            fitting = [room for room in free if room >= size]
            if fitting:
                free[free.index(min(fitting))] -= size
            else:
                free.append(capacity - size)
    return sorted(free)


def test_plan_equals_placing_single_pieces():
    for seed in range(200):
        rng = random.Random(seed)
        capacity = rng.choice((1, 5, 16, 37, 64))
        counts = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(rng.randint(0, 12))}
        plan, sequences = plan_packing(counts, capacity).tolist(), {}
        for size, count in counts.items():
            for rank in range(count):
                _, first_rank, first, each, offset = [row for row in plan if row[0] == size and row[1] <= rank][-1]
                beyond = rank - first_rank
                sequences.setdefault(first + beyond // each, []).append((offset + beyond % each * size, size))
        for pieces in sequences.values():
            pieces.sort()
            assert [offset for offset, _ in pieces] == [sum(size for _, size in pieces[:i]) for i in range(len(pieces))]
        assert sorted(capacity - sum(size for _, size in p) for p in sequences.values()) == best_fit(counts, capacity)


def test_sequences_hold_all_documents(spark):
    # Made-up texts: empty, null, repeated, longer than several sequences, and a null id.
    rng = random.Random(5)
    texts = [" ".join(rng.choice(("one", "deux", "drei", "\n", "été", "42")) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (300, ""), (301, None), (302, "word " * 500), (303, "same"), (303, "same"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    packed = pack_documents(docs, vocabulary=read_vocabulary(), sequence_tokens=64, with_tokens=True).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in join_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    pieces, total = {}, 0
    for r in packed.collect():
        ids = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert zlib.crc32(ids.tobytes()) == r["ids_crc32"] and len(ids) == r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], ids.tolist()))
        total += len(ids)
    assert len(sequences) <= -(-total // 64) + 1
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in rows:
        want = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[doc_id])
        if doc_id == 303:
            assert [ids for _, _, ids in own] == [want, want]
            continue
        assert [i for _, _, ids in own for i in ids] == want
        assert [start for _, start, _ in own] == [sum(len(ids) for _, _, ids in own[:i]) for i in range(len(own))]
        assert all(len(ids) == 64 for _, _, ids in own[1:])
    assert pack_documents(docs.where("doc_id < 0"), vocabulary=read_vocabulary()).count() == 0
