"""Runs of words that repeat with a period, as templates and stuck generators leave them.

A run of period ``p`` is a stretch in which words ``p`` apart are equal.  For
each octave of periods, a text is laid out in overlapping tiles whose size goes
with the period; a tile finds the periods at its own border from Z-functions of
what follows and precedes it, and reports how far each reaches within the tile.
These fragments are shuffled by document and period and stitched into runs.
"""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, whole_text
from weekcast.session import ship_with_tasks

#: A run has at least so many words, and so many periods.
LENGTH, PERIODS = 24, 3

#: The smallest tiles' step: a run of a shorter period repeats for a whole step from one of its multiples on.
STEP = 8

#: White space between words.
SPACES = " \t\n\x0b\x0c\r"


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those from the start on."""
    n = len(words)
    reach = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, reach[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        reach[i] = k
        if i + k > right:
            left, right = i, i + k
    return reach


def _tile(words: np.ndarray, at: int, step: int, periods: list[int]) -> list[tuple[int, int, int]]:
    """(period, first, last) of the periods that hold from ``at`` for a whole step.

    Words ``first`` to ``last`` - 1 equal those a period later; the tile reaches
    one step back and two ahead.  A period whose words repeat a shorter one is
    left out: then the whole run has the shorter one.
    """
    gap = periods[-1] - periods[-2] if len(periods) > 1 else 0
    if 0 < gap < periods[0] and not any(p % gap for p in periods):
        stretch = words[at:at + periods[-1]]
        if np.array_equal(stretch[gap:], stretch[:-gap]):
            return []
    before, after = words[max(0, at - step):at].tolist(), words[at:at + 4 * step].tolist()
    ahead = z_function(after)
    whole = [p for p in periods if p + step <= len(after) and ahead[p] >= step and
             not any(p % d == 0 and ahead[d] >= p - d for d in range(1, p // 2 + 1))]
    if not whole:
        return []
    back = z_function([*before[::-1], -1, *after[:2 * step][::-1], *before[::-1]])
    border = len(before) + 1 + min(2 * step, len(after))
    return [(p, at - min(back[border - p], len(before)), at + min(ahead[p], 2 * step)) for p in whole]


def fragments(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Fragments of the runs in numbered words, of which ``longest`` at most belong to one text.

    A period holds for a whole step only if the step's first and last few words
    stand a period later too.  Their hashes rule out most tiles.
    """
    hashed, width, factor = words.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < STEP:
        later = np.append(hashed[width:], np.zeros(width, np.uint64))
        hashed, width, factor = hashed * np.uint64(factor) + later, 2 * width, factor * factor % 2**64
    found, step, least = [], STEP, 0
    while max(LENGTH, PERIODS * least) <= longest:
        tiles = -(-len(words) // step)
        padded = np.append(hashed, np.zeros(3 * step, np.uint64))
        same = np.ones((tiles, step), bool)
        for at in {0, step - STEP}:
            here = padded[at:at + tiles * step:step]
            same &= padded[at + least:at + least + tiles * step].reshape(tiles, step) == here[:, None]
        same[:, 0] &= least > 0
        for tile in np.flatnonzero(same.any(axis=1)).tolist():
            found += _tile(words, tile * step, step, (np.flatnonzero(same[tile]) + least).tolist())
        least, step = step if not least else 2 * step, step if not least else 2 * step
    return found


def _run_fragments(docs: DataFrame) -> DataFrame:
    """(id, hash, period, first, last) from rows of id, text hash and text."""
    schema = pa.schema([("id", pa.int64()), ("hash", pa.int64()), ("period", pa.int64()), ("first", pa.int64()),
                        ("last", pa.int64())])

    def worker():
        def solve(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t.encode().split() for t in batch.column(2).to_pylist()]
            # a number of its own after each text keeps runs within it
            starts = list(accumulate((len(t) + 1 for t in texts), initial=0))
            every = list(chain.from_iterable(texts))
            number = {word: i for i, word in enumerate(dict.fromkeys(every), len(texts))}
            words = np.insert(np.fromiter(map(number.__getitem__, every), np.int64, len(every)),
                              np.cumsum([len(t) for t in texts]), np.arange(len(texts)))
            found = np.array(fragments(words, max(map(len, texts), default=0)), np.int64).reshape(-1, 3)
            rows = np.searchsorted(starts, found[:, 1], "right") - 1
            offset = np.take(starts, rows)
            at = pa.array(rows)
            return record_batch(schema, [batch.column(0).take(at), batch.column(1).take(at), pa.array(found[:, 0]),
                                         pa.array(found[:, 1] - offset), pa.array(found[:, 2] - offset)])

        return solve

    return map_slices(docs, worker, "id long, hash long, period long, first long, last long")


def stitch(found: DataFrame) -> DataFrame:
    """(id, hash, runs) from fragments: those of one period that overlap or touch belong to one run."""
    key = ["id", "hash", "period"]
    once = found.groupBy(*key, "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(*key).orderBy("first")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opened = once.withColumn("opens", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    whole = (opened.withColumn("run", F.sum("opens").over(earlier)).groupBy(*key, "run")
             .agg(F.min("first").alias("start"), F.max("last").alias("last"))
             .withColumn("length", F.col("last") + F.col("period") - F.col("start"))
             .where(F.col("length") >= F.greatest(F.lit(LENGTH), PERIODS * F.col("period"))))
    return whole.groupBy("id", "hash").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length")))
                                           .alias("runs"))


def _collapse() -> Column:
    """A text without the words that a run repeats, from ``text`` and ``runs``."""
    ship_with_tasks()

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, froms: pd.Series, tos: pd.Series) -> pd.Series:
        def keep(text: str | None, first: np.ndarray, last: np.ndarray) -> str | None:
            if text is None:
                return None
            words = text.encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, first, 1)
            np.add.at(covered, last, -1)
            return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)).decode()

        return pd.Series([keep(*row) for row in zip(texts, froms, tos, strict=True)], dtype=object)

    return collapse(F.when(F.col("runs").isNotNull(), F.col("text")),
                    F.transform("runs", lambda r: r["start"] + r["period"]),
                    F.transform("runs", lambda r: r["start"] + r["length"]))


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's periodic runs, and the text without their repetitions.

    ``runs array<struct<start, period, length>>`` counts words from 0 and is in
    order of start and period; a run's period is its smallest.  ``collapsed`` has
    the words that no run covers after its first period, joined by one space.
    One row per input row, repeated rows and null ids included; other columns
    are left out.  A null text counts as empty: no runs, nothing left.
    """
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    runs = stitch(_run_fragments(rows)).alias("r")
    same = F.col("d.id").eqNullSafe(F.col("r.id")) & (F.col("d.hash") == F.col("r.hash"))
    joined = rows.alias("d").join(runs, same, "left").select("d.id", "text", "runs")
    single = F.regexp_replace(F.btrim("text", F.lit(SPACES)), r"[\x20\x09-\x0D]+", " ")
    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    return joined.select(F.col("id").alias(id_col), F.coalesce("runs", none).alias("runs"),
                         F.coalesce(_collapse(), single).alias("collapsed"))
