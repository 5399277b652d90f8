"""Weekly close and OHLCV tables kept in numbered versions while bars keep landing.

A merge adds files and never changes any.  Under the tables' folder there are

* ``current/merge=<name>/month=<yyyy-MM>``  the bars merged, as they landed;
* ``closes/merge=<name>``, ``ohlcv/merge=<name>``  the symbol-weeks that these bars changed;
* ``versions/<number>.json``  which merges make up a version, and how far deliveries have been merged.

A version exists once its manifest does.  The manifest is renamed into place
after all three tables are written, so a merge that stops anywhere leaves the
version before it, and files that no manifest names are never read.  A table
is read as the newest row of each key among its version's merges; weeks
without any bar are filled in then.

A merge reads only the months around its own bars and writes only these bars
and the symbol-weeks that they touch.  Most bars open a week that is later than
all merged ones; earlier bars are needed for the other weeks alone, and while
these are few, no other earlier bars are shuffled.  Once a version is made up of
``compact_after`` merges, the next one writes the whole tables anew, so that
reading stays cheap; earlier versions stay as they are.
Nothing is dropped for lateness: a bar landing a year late reopens its week.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.calendar import week_ending
from weekcast.operators.resample import fill_calendar
from weekcast.sources import bars as B

VALUES = ["adj_close", *B.OHLCV_FIELDS]
CURRENT = "symbol string, ts timestamp_ntz, received_at timestamp_ntz, adj_close double, open double, high double, " \
          "low double, close double, volume bigint, merge string, month string"
CLOSES = "symbol string, week date, close double, merge string"
OHLCV = "symbol string, week date, open double, high double, low double, close double, volume bigint, merge string"


#: Late bars whose weeks a merge broadcasts, about 100 MB; with more of them, earlier bars are shuffled to meet these weeks.
LATE_BARS = 2_000_000


@dataclass(frozen=True)
class Version:
    """A published state: its number, its merges from old to new, and what has been merged so far.

    ``last_bar`` is the time of the latest bar; without it, any week may have been merged before.
    """

    number: int = 0
    merges: tuple[str, ...] = ()
    received_at: str | None = None
    batch: int | None = None
    last_bar: str | None = None


def _when(column: str) -> Column:
    """The bar's time where the column has a value, to order first and last values by."""
    return F.when(F.col(column).isNotNull(), F.col("ts"))


def _latest(deliveries: DataFrame, *carried: str) -> DataFrame:
    """The current delivery of every bar.  ``carried`` columns follow from the symbol and time."""
    values = [F.max_by(c, "received_at").alias(c) for c in VALUES]
    return deliveries.groupBy("symbol", "ts", *carried).agg(F.max("received_at").alias("received_at"), *values)


def _months_around(months: Iterable[str]) -> list[str]:
    """The months and those next to them, which hold all bars of their weeks."""
    return sorted({f"{at // 12:04d}-{at % 12 + 1:02d}" for month in months
                   for own in [12 * int(month[:4]) + int(month[5:]) - 1] for at in (own - 1, own, own + 1)})


def _closes(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "week").agg(F.max_by("adj_close", _when("adj_close")).alias("close"))


def _ohlcv(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "week").agg(
        F.min_by("open", _when("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", _when("close")).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"))


class WeeklyTables:
    """Versioned weekly tables under ``root``.  One writer at a time; readers need no coordination."""

    def __init__(self, spark: SparkSession, root: str, start: str | None = "2018-01-01", compact_after: int = 16):
        self.spark, self.root, self.start, self.compact_after = spark, root.rstrip("/"), start, compact_after

    # -- versions ----------------------------------------------------------
    def _fs(self, path: str):
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), at

    def latest(self) -> int:
        """Number of the newest version, 0 before the first merge."""
        fs, folder = self._fs("versions")
        if not fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0)

    def version(self, number: int | None = None) -> Version:
        """A published version, by default the newest."""
        number = self.latest() if number is None else number
        if not number:
            return Version()
        text = self.spark.read.text(f"{self.root}/versions/{number:08d}.json").first()[0]
        fields = json.loads(text)
        return Version(**{**fields, "merges": tuple(fields["merges"])})

    def _publish(self, version: Version) -> None:
        """Make a version visible: its manifest is written aside and renamed, which cannot stop half-way."""
        fs, final = self._fs(f"versions/{version.number:08d}.json")
        if fs.exists(final):
            raise RuntimeError(f"version {version.number} of {self.root} has been published by another writer")
        _, aside = self._fs(f"versions/.{uuid.uuid4().hex}")
        out = fs.create(aside)
        out.write(bytearray(json.dumps(asdict(version)).encode()))
        out.close()
        if not fs.rename(aside, final):
            raise RuntimeError(f"version {version.number} of {self.root} could not be published")

    # -- tables ------------------------------------------------------------
    def _read(self, table: str, schema: str, merges: tuple[str, ...]) -> DataFrame:
        if not merges:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.root}/{table}"
        return (self.spark.read.schema(schema).option("basePath", folder)
                .parquet(*[f"{folder}/merge={name}" for name in merges]))

    def _write(self, rows: DataFrame, table: str, merge: str, partition_by: tuple[str, ...] = ()) -> None:
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{table}/merge={merge}")

    def _newest(self, table: str, schema: str, merges: tuple[str, ...]) -> DataFrame:
        """Each symbol-week as the last merge that changed it left it; merge names rise with time."""
        rows = self._read(table, schema, merges)
        values = [c for c in rows.columns if c not in ("symbol", "week", "merge")]
        newest = rows.groupBy("symbol", "week").agg(F.max_by(F.struct(*values), "merge").alias("row"))
        return newest.select("symbol", "week", "row.*")

    def closes(self, number: int | None = None) -> DataFrame:
        """(symbol, week, close) of a version, by default the newest."""
        return fill_calendar(self._newest("closes", CLOSES, self.version(number).merges), ["symbol"], "week", 7)

    def ohlcv(self, number: int | None = None) -> DataFrame:
        """(symbol, week, open, high, low, close, volume) of a version, by default the newest."""
        rows = self._newest("ohlcv", OHLCV, self.version(number).merges)
        return fill_calendar(rows, ["symbol"], "week", 7, zero_cols=["volume"])

    def changed_closes(self, number: int) -> DataFrame:
        """(symbol, week, close, is_new): the rows that a version added or gave another close."""
        version, before = self.version(number), self.version(number - 1)
        if version.merges == before.merges:
            return self.closes(0).withColumn("is_new", F.lit(True))
        symbols = self._read("closes", CLOSES, version.merges[-1:]).select("symbol").distinct()
        now, then = (self.closes(v.number).join(symbols, "symbol", "left_semi") for v in (version, before))
        both = now.alias("now").join(then.withColumn("there", F.lit(True)).alias("then"), ["symbol", "week"], "left")
        is_new = F.col("then.there").isNull()
        return (both.where(is_new | ~F.col("now.close").eqNullSafe(F.col("then.close")))
                .select("symbol", "week", "now.close", is_new.alias("is_new")))

    # -- merge -------------------------------------------------------------
    def merge(self, landed: DataFrame, batch: int | None = None) -> int:
        """Merge landed bars (any order, repeats and corrections included); returns the version they are in.

        ``batch`` numbers rise.  One that has been merged is not merged again, so
        a batch that is replayed after a stop leaves everything as it is.
        """
        B.require_columns(landed, B.OHLCV_FIELDS)
        before = self.version()
        if batch is not None and before.batch is not None and batch <= before.batch:
            return before.number
        number, name = before.number + 1, f"{before.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows = B.since(landed, self.start).select("symbol", "ts", "received_at", *[
            B.nan_to_null(F.col(c)).alias(c) if c in B.DOUBLE_FIELDS else F.col(c) for c in VALUES])
        whole = not before.merges or len(before.merges) >= self.compact_after
        if whole:
            rows = self._read("current", CURRENT, before.merges).select(*rows.columns).unionByName(rows)
        rows = rows.withColumn("month", F.date_format("ts", "yyyy-MM"))
        if whole and before.merges:
            # only the latest deliveries are kept, in few files: a month is in as many parts as a dozen months need
            parts = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 12)
            dealt = rows.withColumn("part", F.pmod(F.hash("symbol"), F.lit(parts))).repartition("month", "part")
            rows = _latest(dealt, "month", "part").drop("part")
        self._write(rows, "current", name, ("month",))
        added = self._read("current", CURRENT, (name,))
        # weeks that start after the latest bar so far have no earlier bars
        late = F.lit(True) if before.last_bar is None else \
            F.col("ts") < F.to_timestamp_ntz(F.lit(before.last_bar)) + F.expr("INTERVAL 7 DAYS")
        received, last, months, late_months, n_late = added.agg(
            F.max("received_at").cast("string"), F.max("ts").cast("string"), F.collect_set("month"),
            F.collect_set(F.when(late, F.col("month"))), F.count_if(late)).first()
        merges = before.merges
        if months:
            merges = (name,) if whole else (*before.merges, name)
            for table, day, weekly in (("closes", "MON", _closes), ("ohlcv", "FRI", _ohlcv)):
                bars = added.withColumn("week", week_ending("ts", day))
                if not whole and n_late > LATE_BARS:
                    latest = self._touched(merges, bars, months, day)
                else:
                    if not whole:
                        bars = bars.unionByName(self._reopened(before.merges, bars.where(late), late_months, day))
                    latest = _latest(bars.repartition("symbol", "week"), "week")
                self._write(weekly(latest), table, name)
        newest = lambda *times: max(filter(None, times), default=None)
        self._publish(Version(number, merges, newest(before.received_at, received),
                              before.batch if batch is None else batch, newest(before.last_bar, last)))
        return number

    def _reopened(self, merges: tuple[str, ...], late: DataFrame, months: list[str], day: str) -> DataFrame:
        """Merged bars of the symbol-weeks that few late bars belong to; the others are left out where they are read."""
        bars = self._read("current", CURRENT, merges).where(F.col("month").isin(_months_around(months)))
        weeks = F.broadcast(late.select("symbol", "week").distinct())
        return bars.withColumn("week", week_ending("ts", day)).join(weeks, ["symbol", "week"], "left_semi")

    def _touched(self, merges: tuple[str, ...], added: DataFrame, months: list[str], day: str) -> DataFrame:
        """Current bars of the symbol-weeks that have an added bar, read from the months around those."""
        bars = self._read("current", CURRENT, merges).where(F.col("month").isin(_months_around(months)))
        weeks = added.select("symbol", "week").distinct().hint("shuffle_hash")
        # bars are left by symbol and week, where their latest deliveries and weekly values need no further shuffle
        return _latest(bars.withColumn("week", week_ending("ts", day)).join(weeks, ["symbol", "week"], "left_semi"), "week")


def merge_by_cutoffs(bars: DataFrame, tables: WeeklyTables, cutoffs: Sequence[str]) -> None:
    """Merge bars as they were received: up to each of the rising cutoffs, then all later ones.

    After a stop, the merges that were published are not made again.  The last
    one goes on from the newest delivery merged; bars received in that same
    instant are merged twice, which changes nothing.
    """
    received, after = F.col("received_at"), None
    for batch, cutoff in enumerate(cutoffs, 1):
        until = F.to_timestamp_ntz(F.lit(cutoff))
        tables.merge(bars.where(received <= until if after is None else (received > after) & (received <= until)), batch)
        after = until
    merged = tables.version().received_at
    tables.merge(bars if merged is None else bars.where(received >= F.to_timestamp_ntz(F.lit(merged))))


def weekly_close_changes(bars: DataFrame, root: str, cutoffs: Sequence[str]) -> DataFrame:
    """(version, symbol, week, close, is_new): what each version of the weekly closes changed, from version 1 on."""
    tables = WeeklyTables(bars.sparkSession, root)
    merge_by_cutoffs(bars, tables, cutoffs)
    changes = [tables.changed_closes(n).select(F.lit(n).alias("version"), "*") for n in range(1, tables.latest() + 1)]
    return reduce(DataFrame.unionByName, changes)


def upsert_weekly_closes(spark: SparkSession, bars: DataFrame, root: str,
                         cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Build weekly closes from bars landed by ``cutoff``, then merge everything landed after it.

    A restart after a stop merges only what is missing.
    """
    tables = WeeklyTables(spark, root)
    merge_by_cutoffs(bars, tables, [cutoff])
    return tables.closes()


def stream_weekly_tables(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         files_per_trigger: int | None = 1) -> WeeklyTables:
    """Run a stream over landed bar files until everything available has been merged.

    Files are taken in landing order, and each micro-batch becomes a version;
    without ``files_per_trigger`` all files that have landed are one.
    The checkpoint records the files read; a micro-batch that was merged before
    a stop but not recorded there is known by its number and not merged again.
    """
    tables = WeeklyTables(spark, root)
    reader = spark.readStream.schema(B.BAR_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing)
    query = (stream.writeStream.foreachBatch(lambda df, epoch: tables.merge(df, epoch) and None)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return tables
