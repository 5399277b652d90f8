"""Byte-level BPE encoding and decoding by merge ranks.

A pre-token that is itself in the vocabulary is found by a minimal perfect
hash; any other is merged from single bytes, with the pairs' ranks in a heap
over a doubly linked list of parts.
"""

from __future__ import annotations

import base64
import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, whole_text
from weekcast.llm.token_counts import PRE_TOKEN, REMEMBERED


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one ``base64 rank`` pair a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings: n keys in n slots.

    Keys fall into small buckets.  The largest bucket is placed first: it takes
    the first displacement that sends all its keys to free slots.  A bucket of
    one key names a free slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.buckets = max(1, self.n // 4)
        self.shift = np.zeros(self.buckets, np.int64).tolist()
        self.slots: list[int] = [-1] * self.n
        self.keys = keys
        members: list[list[tuple[int, int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            bucket, start, step = self._spread(key)
            members[bucket].append((start, step, i))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            group, d = members[bucket], 0
            if len(group) < 2:
                break
            while True:
                places = {(start + d * step + d // self.n) % self.n for start, step, _ in group}
                if len(places) == len(group) and all(self.slots[p] < 0 for p in places):
                    break
                d += 1
            self.shift[bucket] = d
            for start, step, i in group:
                self.slots[(start + d * step + d // self.n) % self.n] = i
        free = (slot for slot, i in enumerate(self.slots) if i < 0)
        for bucket, group in enumerate(members):
            if len(group) == 1:
                slot = next(free)
                self.shift[bucket], self.slots[slot] = -1 - slot, group[0][2]

    def _spread(self, key: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return h % self.buckets, (h >> 32) % self.n, 1 + (h >> 80) % max(1, self.n - 1)

    def find(self, key: bytes) -> int:
        """The key's index, or -1: another key may fall into a slot, so bytes are compared."""
        if not self.n:
            return -1
        bucket, start, step = self._spread(key)
        d = self.shift[bucket]
        i = self.slots[(start + d * step + d // self.n) % self.n if d >= 0 else -1 - d]
        return i if self.keys[i] == key else -1


class ByteBPE:
    """Encodes by ranks, which must hold all 256 single bytes.

    ``whole`` is the perfect hash of the vocabulary in the order of ``ranks``.
    """

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash, pattern: str = PRE_TOKEN):
        self.ranks = ranks
        self.ids = list(ranks.values())
        self.whole = whole
        self.pattern = regex.compile(pattern)
        self.remembered: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a byte string: again and again the leftmost pair of lowest rank is merged."""
        n, ranks = len(piece), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n))
        bits = n.bit_length()  # an entry is one integer: rank, then start, then end
        low, push, pop = (1 << bits) - 1, heapq.heappush, heapq.heappop
        heap = [(ranks[pair] << bits | i) << bits | i + 2
                for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            end, i = entry & low, entry >> bits & low
            j = after[i]
            if j >= n or j < 0 or after[j] != end:  # a part of this pair has been merged since
                continue
            after[i], after[j] = end, -1
            if end < n:
                before[end] = i
                if (pair := piece[i:after[end]]) in ranks:
                    push(heap, (ranks[pair] << bits | i) << bits | after[end])
            if (left := before[i]) >= 0 and (pair := piece[left:end]) in ranks:
                push(heap, (ranks[pair] << bits | left) << bits | end)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        found = self.whole.find(piece)
        return [self.ids[found]] if found >= 0 else self.merge(piece)

    def encode(self, text: str) -> bytes:
        """A text's ids as 32-bit integers, one after another."""
        remembered, pieces = self.remembered, self.pattern.findall(text)
        if len(remembered) > REMEMBERED:
            remembered.clear()
        for piece in pieces:
            if piece not in remembered:
                remembered[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
        return b"".join(map(remembered.__getitem__, pieces))


def encode_texts(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PRE_TOKEN) -> DataFrame:
    """Token ids of every text, as ``ids array<int>``.

    Each match of ``pattern`` is encoded by itself.  Special strings are
    ordinary text.  One row per input row; a null text gives no ids.
    """
    ranks = read_ranks(ranks_path)
    whole = PerfectHash(list(ranks))
    schema = pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def worker():
        bpe = ByteBPE(ranks, whole, pattern)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            encoded = [bpe.encode(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded])
            ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            return record_batch(schema, [batch.column(0),
                                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)])

        return encode

    rows = docs.select(F.col(id_col).cast("long"), whole_text(text_col))
    return map_slices(rows, worker, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, *, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded binary``, the bytes that a row's ``ids`` stand for."""
    by_rank = {rank: token for token, rank in read_ranks(ranks_path).items()}
    tokens = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())
    schema = pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    def worker():
        def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch.column(1)
            starts = ids.offsets.to_numpy()
            spelled = pa.ListArray.from_arrays(pa.array(starts - starts[0]), tokens.take(ids.flatten()))
            decoded = pc.binary_join(spelled, b"")
            if decoded.null_count:
                raise ValueError("an id has no token")
            return record_batch(schema, [batch.column(0), ids.cast(schema.field("ids").type), decoded])

        return decode

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return map_slices(rows, worker, "id long, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
