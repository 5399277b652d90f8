"""Removal of passages that an earlier document already has.

Every run of ``length`` bytes that also starts in a document with a smaller id
goes; the first copy stays.  A suffix array covers the passages that may repeat.
In its order, the nearest suffixes of smaller document ids, one before and one
after, give each suffix its longest previous factor: the bytes it shares with an
earlier document.

To keep each suffix array small, a window of ``length`` bytes is filed under
the smallest hash among its short substrings.  Equal windows have equal hashes,
so they meet in one bucket wherever they stand, and hashes that only one
document has are left out before any passage travels.  Under a hash that very
many documents have, passages would be too many for one bucket; their windows
are filed one by one, each under a hash of all its bytes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import whole_text
from weekcast.session import ship_with_tasks

#: Bytes in the substrings whose hashes file a window.
SHORT = 20
#: Bytes of text handled at a time within a block.
PIECE = 1 << 20
#: Documents with a hash from which its windows are filed one by one.
FREQUENT = 10_000
NO_ID = np.iinfo(np.int64).max
BEFORE_ALL = np.iinfo(np.int64).min
ODD = 0x9E3779B97F4A7C15


def short_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``SHORT`` bytes from each position."""
    odd, square = np.uint64(ODD), np.uint64(ODD * ODD % 2**64)
    two = data.astype(np.uint64) + np.uint64(1)
    two = two[:-1] * odd + two[1:]
    four = two[:-2] * square + two[2:]
    eight = four[:-4] * odd + (four[4:] ^ (four[4:] >> np.uint64(29)))
    sixteen = eight[:-8] * odd + (eight[8:] ^ (eight[8:] >> np.uint64(31)))
    h = sixteen[:len(data) - SHORT + 1] * odd + four[16:]
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    left = width - covered
    return np.minimum(values[:-left], values[left:]) if left else values


class Runs:
    """The windows of a block's texts, in runs that are filed under one hash.

    ``text`` and ``start`` say where a run's first window begins, ``windows``
    how many it has, one byte apart, and ``hash`` where they are filed.
    """

    def __init__(self, texts: list[bytes], length: int):
        parts = [self._of(piece, length) for piece in self._pieces(texts, length)]
        columns = list(zip(*parts, strict=True)) or [[np.zeros(0, np.int64)]] * 3 + [[np.zeros(0, np.uint64)]]
        self.text, self.start, self.windows, self.hash = map(np.concatenate, columns)

    @staticmethod
    def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
        """Texts, long ones in overlapping parts, gathered to about ``PIECE`` bytes."""
        piece, size = [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text) - length + 1, PIECE):
                piece.append((i, at, text[at:at + PIECE + length - 1]))
                size += len(piece[-1][2])
                if size >= PIECE:
                    yield piece
                    piece, size = [], 0
        if piece:
            yield piece

    @staticmethod
    def _of(piece: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
        sizes = np.array([len(part) for _, _, part in piece])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(part for _, _, part in piece), np.uint8)
        least = window_minima(short_hashes(data), length - SHORT + 1)
        owner = np.repeat(np.arange(len(piece)), sizes)[:len(least)]
        within = np.arange(len(least)) + length <= ends[owner]
        new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (within[1:] != within[:-1])]
        first = np.flatnonzero(new)
        windows = np.diff(np.r_[first, len(least)])
        first, windows = first[within[first]], windows[within[first]]
        own = owner[first]
        text, base = np.array([i for i, _, _ in piece]), np.array([at for _, at, _ in piece])
        return text[own], first - (ends - sizes)[own] + base[own], windows, least[first]


def _block(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """A block's ids, null as the largest, and texts in bytes; always in the same order."""
    rows = sorted(zip((NO_ID if i is None else i for i in table["id"].to_pylist()),
                      table["text"].cast(pa.binary()).to_pylist(), strict=True))
    return np.array([i for i, _ in rows], np.int64), [t for _, t in rows]


def _filed(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's bucket and, within it, a 32-bit name."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), hashes.astype(np.uint32)


def _documents_by_hash(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and how many texts have each."""
    order = np.lexsort([text, hashes])
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes = hashes[new]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    return hashes[first], np.diff(np.r_[first, len(hashes)]).astype(np.int32)


def _cells(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Stretches of equal values in a sorted array."""
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(bucket)], strict=True):
        if b > a:
            yield int(bucket[a]), slice(int(a), int(b))


class Passages:
    """The distinct passages of a block that are filed under shared hashes.

    The order is the same whenever it is built from the same block, so answers
    can be matched by position alone.
    """

    def __init__(self, ids: np.ndarray, texts: list[bytes], shared: pa.Table, length: int, buckets: int):
        runs = Runs(texts, length)
        bucket, name = _filed(runs.hash, buckets)
        keys = np.concatenate([np.zeros(0, np.int64)] + [
            (b << 32) + np.frombuffer(names, np.uint32).astype(np.int64)
            for b, names in zip(shared["bucket"].to_pylist(), shared["names"].to_pylist(), strict=True)])
        documents = np.frombuffer(b"".join(shared["documents"].to_pylist()), np.int32)
        order = np.argsort(keys)
        keys, documents = keys[order], documents[order]
        own = (bucket << 32) + name.astype(np.int64)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        chosen = np.flatnonzero(keys[at] == own) if len(keys) else np.zeros(0, int)
        frequent = documents[at[chosen]] > FREQUENT
        whole, split = chosen[~frequent], chosen[frequent]
        n = runs.windows[split]
        text, start = np.repeat(runs.text[split], n), stretches(runs.start[split], n)
        single = np.array([zlib.crc32(texts[t][s:s + length]) % buckets for t, s in
                           zip(text.tolist(), start.tolist(), strict=True)], np.int64)
        bucket = np.r_[bucket[whole], single]
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        self.text, self.start = np.r_[runs.text[whole], text][order], np.r_[runs.start[whole], start][order]
        self.windows = np.r_[runs.windows[whole], np.ones(len(text), np.int64)][order]
        places: dict[tuple[int, bytes], int] = {}
        self.place = np.array([places.setdefault((b, texts[t][s:s + n + length - 1]), len(places)) for b, t, s, n in
                               zip(bucket.tolist(), self.text.tolist(), self.start.tolist(),
                                   self.windows.tolist(), strict=True)], np.int64)
        self.bucket = np.array([b for b, _ in places], np.int64)
        self.passages = [p for _, p in places]
        self.first = np.full(len(places), NO_ID)
        np.minimum.at(self.first, self.place, ids[self.text])


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length says, one stretch after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def nearest_smaller(values: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """What each entry has in common with the nearest earlier entry of a smaller value; 0 if that is below ``least``.

    ``shared`` says how much each entry has in common with the one before it.
    All entries look back at once: one whose neighbour is not smaller goes on
    from where that neighbour has got to.
    """
    at, common = np.arange(len(values)) - 1, shared.copy()
    open_ = np.flatnonzero(common >= least)
    common[common < least] = 0
    while len(open_):
        open_ = open_[values[at[open_]] >= values[open_]]
        before = at[open_]
        common[open_], at[open_] = np.minimum(common[open_], common[before]), at[before]
        open_ = open_[common[open_] >= least]
    return common


def common_bytes(words: list[np.ndarray], offsets: list[int]) -> np.ndarray:
    """Leading bytes that each entry shares with the one before it, as far as its 8-byte words go; 0 for the first."""
    shared = np.zeros(len(words[0]), np.int32)
    same = np.arange(1, len(shared))
    for word, offset in zip(words, offsets, strict=True):
        different = word[same] ^ word[same - 1]
        shared[same] = offset + sum((different < np.uint64(1 << bits)).astype(np.int32) for bits in range(0, 64, 8))
        same = same[different == 0]
    return shared


def longest_previous_factors(passages: list[bytes], first: np.ndarray, length: int) -> np.ndarray:
    """For each window of each passage, how many of its bytes also start in a document with a smaller id.

    The suffix array covers the windows' starts, in order of their ``length``
    bytes.  Of all suffixes of smaller ids, the nearest before and after a
    suffix have most in common with it.  Matches shorter than ``length`` are
    of no use here and count as 0.
    """
    data = np.frombuffer(b"".join(passages), np.uint8).astype(np.uint64)
    sizes = np.array([len(p) for p in passages])
    windows = sizes - length + 1
    starts = stretches(np.cumsum(sizes) - sizes, windows)
    words = data[:-1] << np.uint64(8) | data[1:]
    words = words[:-2] << np.uint64(16) | words[2:]
    words = words[:-4] << np.uint64(32) | words[4:]
    offsets = [*range(0, length - 7, 8), length - 8]
    keys = [words[starts + at] for at in offsets]
    suffixes = np.lexsort(keys[::-1])
    shared = common_bytes([key[suffixes] for key in keys], offsets)
    ids = np.repeat(first, windows)[suffixes]
    previous = nearest_smaller(ids, shared, length)
    following = nearest_smaller(ids[::-1], np.r_[0, shared[:0:-1]], length)[::-1]
    factors = np.empty(len(suffixes), np.int32)
    factors[suffixes] = np.maximum(previous, following)
    return factors


def repeated_passages(docs: DataFrame, *, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      block_bytes: int = 4 << 20) -> DataFrame:
    """Every text without the bytes that an earlier document has in a run of ``length`` or more.

    Texts are taken as UTF-8 bytes, null as empty; matches never cross texts and
    are judged on the input.  Rows with equal ids do not count as earlier than
    each other, and a null id counts as later than any other.  One row per input
    row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the
    bytes ``kept``.

    Texts lie in blocks of about ``block_bytes``; their one shuffle is used by
    all three steps.
    """
    if length < SHORT + 8:
        raise ValueError(f"length must be at least {SHORT + 8} bytes")
    ship_with_tasks()
    text = whole_text(text_col)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.pmod(F.xxhash64(id_col, text), F.lit(blocks)).cast("int").alias("block"))
    cell = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("names", pa.binary()),
                      ("documents", pa.binary())])

    def file_hashes(table: pa.Table) -> pa.Table:
        """The block's hashes by bucket, and how many of its documents have each."""
        _, texts = _block(table)
        runs = Runs(texts, length)
        distinct, documents = _documents_by_hash(runs.hash, runs.text)
        bucket, name = _filed(distinct, blocks)
        order = np.argsort(bucket, kind="stable")
        bucket, name, documents = bucket[order], name[order], documents[order]
        found = [(b, table["block"][0].as_py(), name[part].tobytes(), documents[part].tobytes())
                 for b, part in _cells(bucket)]
        return pa.Table.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(cell)], schema=cell)

    def shared_hashes(table: pa.Table) -> pa.Table:
        """Which of each block's hashes some other document has too, and how many documents have them in all."""
        names = [np.frombuffer(n, np.uint32) for n in table["names"].to_pylist()]
        documents = np.frombuffer(b"".join(table["documents"].to_pylist()), np.int32)
        _, at = np.unique(np.concatenate(names), return_inverse=True)
        total = np.minimum(np.bincount(at, documents), np.iinfo(np.int32).max).astype(np.int32)[at]
        totals = np.split(total, np.cumsum([len(n) for n in names])[:-1])
        return pa.Table.from_arrays([
            table["bucket"].cast(pa.int32()), table["block"].cast(pa.int32()),
            pa.array([n[t > 1].tobytes() for n, t in zip(names, totals, strict=True)], pa.binary()),
            pa.array([t[t > 1].tobytes() for t in totals], pa.binary())], schema=cell)

    passage = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("sizes", pa.binary()),
                         ("first", pa.binary()), ("passages", pa.binary())])

    def send_passages(left: pa.Table, shared: pa.Table) -> pa.Table:
        if not left.num_rows:
            return passage.empty_table()
        p = Passages(*_block(left), shared, length, blocks)
        sizes, block = np.array([len(x) for x in p.passages], np.int32), left["block"][0].as_py()
        found = [(b, block, sizes[part].tobytes(), p.first[part].tobytes(), b"".join(p.passages[part]))
                 for b, part in _cells(p.bucket)]
        return pa.Table.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(passage)],
                                    schema=passage)

    answer = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("at", pa.binary()), ("after", pa.binary())])

    def answer_passages(table: pa.Table) -> pa.Table:
        """From which id on a document is not the first to have a window, for each window of each block's passages.

        That is the smallest id with the whole passage, or any id if the window has a longest previous factor of
        ``length``.  Only the windows where the answer changes are sent back.
        """
        places: dict[bytes, int] = {}
        place, first, counts = [], [], []
        for sizes, ids, joined in zip(*(table[c].to_pylist() for c in ("sizes", "first", "passages")), strict=True):
            sizes = np.frombuffer(sizes, np.int32)
            ends = np.cumsum(sizes).tolist()
            place += [places.setdefault(joined[a:b], len(places)) for a, b in zip([0, *ends], ends, strict=False)]
            first.append(np.frombuffer(ids, np.int64))
            counts.append(int((sizes - length + 1).sum()))
        least = np.full(len(places), NO_ID)
        np.minimum.at(least, place, np.concatenate(first))
        windows = np.array([len(p) - length + 1 for p in places])
        repeated = longest_previous_factors(list(places), least, length) == length
        after = np.where(repeated, BEFORE_ALL, np.repeat(least, windows))
        every = after[stretches((np.cumsum(windows) - windows)[place], windows[place])]
        found = np.split(every, np.cumsum(counts)[:-1])
        changes = [np.flatnonzero(np.r_[True, f[1:] != f[:-1]]) for f in found]
        return pa.Table.from_arrays([
            table["bucket"].cast(pa.int32()), table["block"].cast(pa.int32()),
            pa.array([c.astype(np.int32).tobytes() for c in changes], pa.binary()),
            pa.array([f[c].tobytes() for f, c in zip(found, changes, strict=True)], pa.binary())], schema=answer)

    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return result.empty_table()
        ids, texts = _block(left)
        answers = right.filter(pa.compute.is_valid(right["at"]))
        p = Passages(ids, texts, right.filter(pa.compute.is_valid(right["names"])), length, blocks)
        known = {b: (np.frombuffer(at, np.int32), np.frombuffer(e, np.int64)) for b, at, e in
                 zip(*(answers[c].to_pylist() for c in ("bucket", "at", "after")), strict=True)}
        counts = np.array([len(x) - length + 1 for x in p.passages], np.int64)
        after = np.concatenate([np.zeros(0, np.int64)] + [
            np.repeat(known[b][1], np.diff(np.r_[known[b][0], counts[part].sum()])) for b, part in _cells(p.bucket)])
        offset = np.cumsum(counts) - counts
        n = p.windows
        later = np.repeat(ids[p.text], n) > after[stretches(offset[p.place], n)]
        sizes = np.array([len(t) for t in texts], np.int64)
        base = np.cumsum(sizes) - sizes
        at = stretches(base[p.text] + p.start, n)[later]
        total = int(sizes.sum())
        depth = np.bincount(at, minlength=total + 1) - np.bincount(at + length, minlength=total + 1)[:total + 1]
        gone = np.cumsum(depth)[:total] > 0
        data = np.frombuffer(b"".join(texts), np.uint8)
        rows = []
        for i, size, start in zip(ids.tolist(), sizes.tolist(), base.tolist(), strict=True):
            own = gone[start:start + size]
            rows.append((None if i == NO_ID else i, size, int(own.sum()),
                         int(np.count_nonzero(own[1:] & ~own[:-1]) + (size > 0 and own[0])),
                         data[start:start + size][~own].tobytes()))
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(result)],
                                    schema=result)

    hashes = rows.groupBy("block").applyInArrow(file_hashes, "bucket int, block int, names binary, documents binary")
    shared = hashes.groupBy("bucket").applyInArrow(shared_hashes, "bucket int, block int, names binary, documents binary")
    passages = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send_passages, "bucket int, block int, sizes binary, first binary, passages binary")
    answers = passages.groupBy("bucket").applyInArrow(
        answer_passages, "bucket int, block int, at binary, after binary")
    told = shared.withColumns({"at": F.lit(None).cast("binary"), "after": F.lit(None).cast("binary")}).unionByName(
        answers.withColumns({"names": F.lit(None).cast("binary"), "documents": F.lit(None).cast("binary")}))
    removed = rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return removed.withColumnRenamed("id", id_col)
