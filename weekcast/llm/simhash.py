"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Fingerprints within a few bits of each other agree on at least one of a few
bit ranges.  Fingerprints that agree on a range form a shard, and each shard's
BK-tree finds its near pairs: children hang on a node by their distance to it,
and a search follows only the edges that can lead to a fingerprint in reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import join_groups, keep_documents, map_slices, record_batch, staged, whole_text
from weekcast.llm.components import components
from weekcast.session import ship_with_tasks

SEED = 42
BITS = 64
#: Shingles whose bits are added up at a time.
BLOCK = 1 << 16
#: Fingerprints that one tree holds about; a larger shard gets several trees.
TREE_SIZE = 20_000


def shingles(text: str, words: int) -> list[bytes]:
    """Runs of consecutive words, lower-cased in A-Z only; all words if there are fewer."""
    found = text.encode().lower().split()  # on bytes, both touch ASCII alone
    if len(found) <= words:
        return [b" ".join(found)] if found else []
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-words] + 1])
    return [joined[a:b] for a, b in zip(starts.tolist(), ends[words - 1:].tolist(), strict=True)]


def fingerprint(text: str, words: int) -> int:
    """64 bits, each set when it is set in over half of the shingles' hashes."""
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles(text, words)], "<u8")
    if not len(hashes):
        return 0
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Distinct fingerprints, each under its parent by integer Hamming distance."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            distance = (self.values[node] ^ value).bit_count()
            node = self.children[node].setdefault(distance, new)
            if node == new:
                return

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the fingerprints at most ``radius`` bits away."""
        values, children, stack = self.values, self.children, [0] if self.values else []
        while stack:
            node = stack.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                yield node
            below = children[node]
            if below:
                stack += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values just as all pairs in reach would, one a value at most."""
    tree, root = BKTree(), list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
        tree.add(value)
    return [(value, values[top]) for i, value in enumerate(values) if (top := find(i)) != i]


def _shards(values: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Each fingerprint with every shard and tree that it has to be in.

    A shard with more fingerprints than a tree should hold is dealt into parts,
    and each pair of parts has a tree, so that all pairs still meet.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    ranges = [F.struct(F.lit(i).alias("range"), F.shiftrightunsigned("value", low).bitwiseAND((1 << (high - low)) - 1)
                       .alias("bits")) for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]
    entries = values.select("value", F.explode(F.array(*ranges)).alias("shard"))
    large = entries.groupBy("shard").count().where(F.col("count") > tree_size)
    dealt = entries.join(large, "shard", "left").select(
        "shard", "value", F.ceil(F.coalesce("count", F.lit(1)) / tree_size).cast("int").alias("parts"))
    own = dealt.withColumn("part", F.pmod(F.xxhash64("value"), "parts").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("shard", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                      "value")


def near_fingerprints(values: DataFrame, radius: int, *, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``value`` at most ``radius`` bits apart."""
    ship_with_tasks()
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    tree = ["shard", "first", "second"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, found = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4).to_pylist(), strict=True)
            for *key, value in keys:
                if key != current:
                    found += tree_links(members, radius) if len(members) > 1 else []
                    current, members = key, []
                members.append(value % (1 << BITS))
            yield _links_batch(found, schema)
            found = []
        yield _links_batch(tree_links(members, radius), schema)

    sharded = _shards(values, radius, tree_size).repartition(*tree).sortWithinPartitions(*tree)
    return sharded.select("shard.range", "shard.bits", "first", "second", "value").mapInArrow(links, "a long, b long")


def _links_batch(found: list[tuple[int, int]], schema: pa.Schema) -> pa.RecordBatch:
    flat = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return record_batch(schema, [pa.array(flat[:, 0]), pa.array(flat[:, 1])])


def _rooted(docs: DataFrame, words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's ``id``, ``text_hash`` and fingerprint ``value``, with its component's ``root`` and ``component_id``.

    The root is a fingerprint of the component, so no other component has it.
    """
    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("value", pa.int64())])

    def worker():
        def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = np.array([fingerprint(t, words) for t in batch.column(2).to_pylist()], np.uint64)
            return record_batch(schema, [batch.column(0), batch.column(1), pa.array(values.view(np.int64))])

        return mark

    text = whole_text(text_col)
    rows = staged(map_slices(docs.select(F.col(id_col).cast("long"), F.xxhash64(text), text), worker,
                             "id long, text_hash long, value long"), "fingerprints")
    values = rows.groupBy("value").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    roots = components(near_fingerprints(values.select("value"), max_bits))
    placed = staged(values.join(roots, F.col("value") == F.col("node"), "left")
                    .select("value", "least", "rows", F.coalesce("root", "value").alias("root")), "components")
    smallest = staged(placed.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("values")),
                      "component_ids")
    known = staged(join_groups(placed, smallest, ["root"], "values").drop("least"), "fingerprint_components")
    return join_groups(rows, known, ["value"], "rows")


def near_duplicates(docs: DataFrame, *, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every row.

    Texts link when their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the smallest id reachable over any number of links, the
    row's own included; null only where no row of the component has an id.  A
    text without words has fingerprint zero and links like any other.
    ``text_hash`` is the text's ``xxhash64``.
    """
    return _rooted(docs, words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id",
        "text_hash")


def drop_near_duplicates(docs: DataFrame, *, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each component: the one with the smallest id, all columns kept."""
    first = _rooted(docs, words, max_bits, id_col, text_col).groupBy("root").agg(
        F.min_by(F.struct(F.col("id").alias("keep_id"), F.col("text_hash").alias("keep_hash")),
                 F.struct(F.isnull("id"), "id", "text_hash")).alias("keep"))
    return keep_documents(docs, first.select("keep.*"), id_col=id_col, text_col=text_col)
