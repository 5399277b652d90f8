"""Document fingerprints by order MinHash.

A text's k-mers are numbered by occurrence, so that repeats count, and hashed
into slots.  Of each slot the smallest few are taken, put back into text order
and hashed together.  Two texts agree in a slot when they share these k-mers in
the same order, so the likeness falls with edits and with rearrangement alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import SLICE_ROWS, record_batch, staged, whole_text
from weekcast.session import ship_with_tasks

K = 8
SLOTS = 64
TAKEN = 2
#: Low bits that hold a position while hashes are sorted; longer texts are sorted by two keys.
POSITION_BITS = 24
LOW = np.uint64((1 << POSITION_BITS) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _sorted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """High hash bits in ascending order and their positions, equal ones by position."""
    high = hashes & ~LOW
    if len(hashes) <= int(LOW):
        packed = np.sort(high | np.arange(len(hashes), dtype=np.uint64))
        return packed & ~LOW, (packed & LOW).astype(np.int64)
    order = np.argsort(high, kind="stable")
    return high[order], order


def sketch(text: str) -> np.ndarray:
    """One 16-bit value a slot; 0 where the text has no k-mer for it."""
    result = np.zeros(SLOTS, np.uint16)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return result
    k = min(K, len(codes))
    grams = np.zeros(len(codes) - k + 1, np.uint64)
    for i in range(k):
        grams = grams * np.uint64(0x100000001B3) + codes[i:i + len(grams)]
    same, positions = _sorted(_mixed(grams))
    index = np.arange(len(same))
    first = np.r_[True, same[1:] != same[:-1]]
    occurrence = index - np.maximum.accumulate(np.where(first, index, 0))
    values, order = _sorted(_mixed(same + occurrence.astype(np.uint64)))
    positions = positions[order]
    slot = (values >> np.uint64(64 - 6)).astype(np.int64)
    start = np.searchsorted(slot, np.arange(SLOTS))
    size = np.minimum(np.searchsorted(slot, np.arange(SLOTS), side="right") - start, TAKEN)
    taken = np.minimum(start[:, None] + np.arange(TAKEN), len(values) - 1)
    absent = np.arange(TAKEN) >= size[:, None]
    chosen = np.where(absent, np.uint64(0), values[taken])
    in_text = np.argsort(np.where(absent, len(codes), positions[taken]), axis=1, kind="stable")
    chosen = np.take_along_axis(chosen, in_text, axis=1)
    together = np.zeros(SLOTS, np.uint64)
    for i in range(TAKEN):
        together = _mixed(together * np.uint64(3) + chosen[:, i])
    result[:] = 1 + together % np.uint64(0xFFFF)
    result[size == 0] = 0
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots among those that either text fills; two empty texts are alike."""
    filled = (a > 0) | (b > 0)
    return float((a[filled] == b[filled]).mean()) if filled.any() else 1.0


def spelled(sketched: np.ndarray) -> str:
    return sketched.astype(">u2").tobytes().hex()


def edited(text: str, other: str) -> str:
    """The text, its last half replaced by the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


FIELDS = [("id", pa.int64(), "long"), ("n_chars", pa.int64(), "long"), ("edited_text", pa.string(), "string"),
          ("fingerprint", pa.string(), "string"), ("edited_fingerprint", pa.string(), "string"),
          ("near_edited", pa.float64(), "double"), ("near_next", pa.float64(), "double")]


def _compared(key: int | None, text: str, own: np.ndarray, other: str, others: np.ndarray) -> tuple:
    changed = edited(text, other)
    after = sketch(changed)
    return key, len(text), changed, spelled(own), spelled(after), likeness(own, after), likeness(own, others)


def compare_neighbours(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, and their likenesses.

    The next document is the one with the next smaller id, and for the last one
    the first; rows that share an id follow each other by a hash of their text,
    and null ids come last.  ``near_edited`` compares a text with its edited
    form, ``near_next`` with the next document.  Null texts count as empty.

    Rows are dealt by id ranges and walked in order, so a text crosses the
    network once.  What meets at the borders of ranges, one row a range, is
    compared afterwards.
    """
    ship_with_tasks()
    spark = docs.sparkSession
    schema = pa.schema([(n, t) for n, t, _ in FIELDS] + [
        ("range", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])
    names = [f.name for f in schema]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part, rows = batch.slice(start, SLICE_ROWS), []
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = sketch(text)
                    if held is None:
                        first = text
                    else:
                        rows.append((*_compared(*held, text, own), None, None, None))
                    held = key, text, own
                if rows:
                    yield record_batch(schema, [list(c) for c in zip(*rows, strict=True)])
        if held is not None:
            border = {"id": held[0], "range": place, "first_text": first, "last_text": held[1]}
            yield record_batch(schema, [[border.get(n)] for n in names])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    order = [F.col("id").desc_nulls_last(), F.xxhash64("text")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = ", ".join([f"{n} {t}" for n, _, t in FIELDS] + ["range int", "first_text string", "last_text string"])
    walked = staged(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(walk, types)
                    .withColumn("edited_sha256", F.sha2(F.encode("edited_text", "UTF-8"), 256)).drop("edited_text"),
                    "fingerprints")
    whole = walked.where("range is null").drop("range", "first_text", "last_text")
    borders = walked.where("range is not null").select("id", "range", "first_text", "last_text")
    return whole.unionByName(_joined_borders(borders)).withColumnRenamed("id", id_col)


def _joined_borders(borders: DataFrame) -> DataFrame:
    """Compares each range's last row with the next range's first; there is one row a range."""
    schema = pa.schema([(n, t) for n, t, _ in FIELDS])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(key, last, sketch(last), first, sketch(first))
                    for key, last, first in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield record_batch(schema, [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * len(schema))

    numbers = borders.select("range")
    following = numbers.withColumn("next", F.coalesce(
        F.lead("range").over(Window.orderBy("range")),
        F.first("range").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0))))
    firsts = borders.select(F.col("range").alias("next"), F.col("first_text").alias("text"))
    pairs = borders.join(following, "range").join(firsts, "next").select("id", "last_text", "text")
    return (pairs.mapInArrow(compare, ", ".join(f"{n} {t}" for n, _, t in FIELDS))
            .withColumn("edited_sha256", F.sha2(F.encode("edited_text", "UTF-8"), 256)).drop("edited_text"))
