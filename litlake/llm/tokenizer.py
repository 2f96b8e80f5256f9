"""Fast byte-pair encoding of whole text slices.

No token spans the step from a visible character to white space. So a text
falls into pieces there, and most pieces are words met before: their tokens
come from a table, and only new pieces go through the encoder.
"""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

from litlake.llm.text import NOT_SPACE, TextSlice, hash_spans

# How the vocabulary's training split texts before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TABLE_SIZE = 1 << 20
TABLE_TOKENS = 8


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PieceEncoder:
    """Token ids of texts; ``end`` is the first id that the vocabulary leaves free."""

    def __init__(self, vocabulary: bytes):
        ranks = parse_ranks(vocabulary)
        self.end = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(self.end, dtype=np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.keys = np.zeros(TABLE_SIZE, dtype=np.uint64)
        self.lengths = np.zeros(TABLE_SIZE, dtype=np.int64)
        self.table = np.zeros((TABLE_SIZE, TABLE_TOKENS), dtype=self.dtype)

    def _pieces(self, part: TextSlice) -> np.ndarray:
        """Where pieces begin: at texts, and at white space after a character that surely is none."""
        data = part.data
        visible = (data > 0x20) & (data < 0x7F)
        # Two-byte characters from U+00C0 on are no white space.
        visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        begins = ~NOT_SPACE[data]
        begins[1:] &= visible[:-1]
        begins[part.offsets[:-1][part.offsets[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, count per piece) of distinct pieces."""
        # Pieces from white space to a visible character can share one call: no token crosses them.
        last = data[ends - 1]
        joined = ~NOT_SPACE[data[starts]] & (last > 0x20) & (last < 0x7F)
        counts = np.zeros(len(starts), dtype=np.int64)
        text = b"".join(data[a:b].tobytes() for a, b in zip(starts[joined].tolist(), ends[joined].tolist()))
        together = np.array(self.encoding.encode_ordinary(text.decode("utf-8", "replace")), dtype=np.int64)
        reached = np.cumsum(self.token_bytes[together])
        until = np.searchsorted(reached, np.cumsum((ends - starts)[joined]), side="left") + 1
        counts[joined] = np.diff(np.concatenate([[0], until])) if joined.any() else 0
        others = [
            self.encoding.encode_ordinary(data[a:b].tobytes().decode("utf-8", "replace"))
            for a, b in zip(starts[~joined].tolist(), ends[~joined].tolist())
        ]
        counts[~joined] = [len(x) for x in others]
        tokens = np.zeros(int(counts.sum()), dtype=self.dtype)
        own = np.repeat(joined, counts)
        tokens[own] = together
        tokens[~own] = np.array([t for x in others for t in x], dtype=self.dtype)
        return tokens, counts

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, first): those of text r are ``first[r]:first[r + 1]``."""
        starts = self._pieces(part)
        ends = np.append(starts[1:], len(part.data))[:len(starts)]
        hashes = hash_spans(part.data, starts, ends) | np.uint64(1)
        slots = ((hashes >> np.uint64(1)) & np.uint64(TABLE_SIZE - 1)).astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        _, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        tokens, counts = self._encode_new(part.data, starts[new[at]], ends[new[at]])
        begins = np.cumsum(counts) - counts
        length, source = self.lengths[slots], slots * TABLE_TOKENS
        length[new], source[new] = counts[which], self.table.size + begins[which]
        until = np.cumsum(length)
        total = int(until[-1]) if len(until) else 0
        gather = np.repeat(source - until + length, length) + np.arange(total)
        out = np.concatenate([self.table.reshape(-1), tokens])[gather]
        # First come, first kept: frequent pieces come early.
        free = np.flatnonzero((self.keys[slots[new[at]]] == 0) & (counts <= TABLE_TOKENS))
        free = free[np.unique(slots[new[at[free]]], return_index=True)[1]]
        slot = slots[new[at[free]]]
        self.keys[slot], self.lengths[slot] = hashes[new[at[free]]], counts[free]
        for j in range(TABLE_TOKENS):
            more = counts[free] > j
            self.table[slot[more], j] = tokens[begins[free[more]] + j]
        return out, np.concatenate([[0], until])[np.searchsorted(starts, part.offsets)]
