"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.session import fresh_run_dir, ship_with_tasks

#: Rows turned into Python objects at a time inside a task.
SLICE_ROWS = 256
#: A group with over one in this many of all rows is joined by broadcast; there are fewer such groups than that.
LARGE_SHARE = 1_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later jobs read the files, so a lost executor costs a re-read, and row
    numbers given before the write stay the same ever after.
    """
    spark = df.sparkSession
    path = fresh_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column) -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Each row with the columns of its group, no group's rows gathered in one task.

    ``groups`` has one row a group, and ``size`` names the column with its
    number of rows, which is left out of the result.  The few large groups are
    broadcast, so their rows stay where they are; the others meet by shuffle.
    Both tables are read several times and should be written ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_SHARE > total
    large, small = F.broadcast(groups.where(is_large).drop(size)), groups.where(~is_large).drop(size)
    return rows.join(large, keys).unionByName(rows.join(large, keys, "left_anti").join(small, keys))


def map_slices(df: DataFrame, worker: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Run a function over small slices of each partition's rows.

    ``worker`` is called once per task and returns the function, so tables and
    caches it builds live as long as the task.
    """
    ship_with_tasks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = worker()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield apply(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, schema)


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch of Python lists or arrays, typed by the schema."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
         for c, f in zip(columns, schema, strict=True)], schema=schema)


def keep_documents(docs: DataFrame, keepers: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named in ``keepers``, one row each.

    ``keepers`` holds ``keep_id`` and ``keep_hash`` (``xxhash64`` of the text):
    an id that several texts share does not bring back the ones to drop, and
    of wholly repeated (id, text) rows one stays.
    """
    key = [F.col(id_col).alias("keep_id"), F.xxhash64(whole_text(text_col)).alias("keep_hash")]
    keyed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), *key)
    wanted = keepers.select("keep_id", "keep_hash").distinct()
    same = F.col("d.keep_id").eqNullSafe(F.col("k.keep_id")) & (F.col("d.keep_hash") == F.col("k.keep_hash"))
    kept = keyed.alias("d").join(wanted.alias("k"), same, "left_semi")
    return kept.dropDuplicates(["keep_id", "keep_hash"]).select("doc.*")
