"""Sharding by fixed virtual slots.

Records hash into a few thousand slots, whose number never changes.  A
versioned map gives each slot's shard.  It is laid out from the bytes that
each slot holds, and edited, not made anew, when shards are added or have
drifted apart; only the records of the slots that move have to be copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import staged, whole_text
from weekcast.session import fresh_run_dir

#: Row groups within a slot, so that a slot with very many rows is numbered by several tasks.
LANES = 8


def slot_of(key: Column, slots: int) -> Column:
    """A record's virtual slot; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int) -> DataFrame:
    """Bytes held by each of the slots, empty ones included."""
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(held, "virtual_slot", "left").na.fill(0, ["bytes"])


def _placed(free: DataFrame, loads: DataFrame) -> DataFrame:
    """A shard for every free slot: largest slot first, each to the lightest shard.

    Both sides are as long as the map at most, whatever the data's size, so the
    choice is one fold over one array.
    """
    order = free.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("free"))
    start = loads.agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "load"))),
                                  lambda x: x["load"]).alias("loads"))
    lightest = "cast(array_position(acc.loads, array_min(acc.loads)) as int)"
    fold = F.expr(f"""
        aggregate(free, struct(loads as loads, cast(array() as array<int>) as shards),
                  (acc, x) -> struct(
                      transform(acc.loads, (l, i) -> if(i + 1 = {lightest}, l + x.bytes, l)) as loads,
                      concat(acc.shards, array({lightest} - 1)) as shards)).shards""")
    zipped = order.join(start).select(F.explode(F.arrays_zip("free", fold.alias("shards"))).alias("x"))
    return zipped.select("x.free.virtual_slot", F.col("x.shards").alias("shard"), "x.free.bytes")


def _empty_loads(spark: SparkSession, shards: int) -> DataFrame:
    return spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(0).cast("long").alias("load"))


def new_map(sizes: DataFrame, shards: int) -> DataFrame:
    """The first map: ``virtual_slot``, ``shard``, ``bytes``."""
    return _placed(sizes, _empty_loads(sizes.sparkSession, shards))


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The map edited for ``shards`` shards and the slots' present sizes.

    A shard gives up its smallest slots beyond an even share, and these go to
    the lightest shards.  All other slots stay where they are.
    """
    current = slot_map.select("virtual_slot", "shard").join(sizes, "virtual_slot")
    share = current.agg((F.sum("bytes") / shards).alias("share"))
    running = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    judged = current.join(share).withColumn("stays", F.sum("bytes").over(running) <= F.col("share"))
    judged = judged.withColumn("stays", F.col("stays") & (F.col("shard") < shards))
    stays = judged.where("stays").select("virtual_slot", "shard", "bytes")
    loads = (_empty_loads(slot_map.sparkSession, shards)
             .unionByName(stays.select("shard", F.col("bytes").alias("load")))
             .groupBy("shard").agg(F.sum("load").alias("load")))
    return stays.unionByName(_placed(judged.where("not stays").select("virtual_slot", "bytes"), loads))


class SlotMaps:
    """The versions of one slot-to-shard map, each in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, slot_map: DataFrame, version: int) -> DataFrame:
        """Store a version; one that exists already is never changed."""
        slot_map.coalesce(1).write.mode("error").parquet(f"{self.path}/version={version}")
        return self.load(version)

    def load(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={version}")


def shard_records(docs: DataFrame, shards: int, *, slots: int = 4096, maps: SlotMaps | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shards of nearly equal bytes, and each row's place in its shard.

    A row's size is its text's UTF-8 bytes and one more, so null and empty
    texts count too.  Rows with equal ids share a virtual slot.  ``slot`` counts
    a shard's rows from 0 without gaps.  The map is stored as version 1 of
    ``maps``, or under the shared folder.
    """
    spark = docs.sparkSession
    text = F.encode(whole_text(text_col), "UTF-8")
    records = staged(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), slot_of(F.col(id_col), slots).alias("virtual_slot"),
        F.pmod(F.monotonically_increasing_id(), F.lit(LANES)).cast("int").alias("lane")), "records")
    maps = maps or SlotMaps(spark, fresh_run_dir(spark, "slot_maps"))
    slot_map = maps.save(new_map(slot_bytes(records, slots), shards), 1)
    lanes = records.groupBy("virtual_slot", "lane").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot", "lane")
    places = lanes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "lane", "shard", (F.sum("n").over(before) - F.col("n")).alias("first"))
    within = Window.partitionBy("virtual_slot", "lane").orderBy("id")
    numbered = records.withColumn("n", F.row_number().over(within) - 1)
    # slots x lanes rows at most, whatever the data's size
    return numbered.join(F.broadcast(places), ["virtual_slot", "lane"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("n")).alias("slot"),
        "virtual_slot")
