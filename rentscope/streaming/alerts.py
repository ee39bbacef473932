"""Live alerts for vehicles that are booked twice at once.

Each micro-batch is replayed export by export against the rentals that were current
before it. Alerts go to one folder per batch, which is written whole before the
current rentals change: a batch that is repeated after a stop finds its alerts there
and adds none.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators.versions import VERSION_ORDER, latest_by_key
from rentscope.plans.tables import is_complete, path_exists
from rentscope.sources.schemas import RENTAL_COLUMNS, RENTAL_TRANSACTIONS
from rentscope.streaming.jobs import _run, merge_current_rentals, read_current_rentals, read_stream

ALERTS = "rental_id_a bigint, rental_id_b bigint, vehicle_id bigint, alerted_at timestamp"
FOUND = "rental_id_a bigint, rental_id_b bigint, vehicle_id bigint, at bigint"
#: Ends after every start: a rental not yet returned. Times are microseconds.
OPEN = np.iinfo(np.int64).max
#: Starts before every other: a rental that leaves its vehicle.
GONE = np.iinfo(np.int64).min
#: What decides which version of a rental is current, and what is watched of it.
WATCHED = [c for c in RENTAL_COLUMNS if c not in ("pickup_location", "dropoff_location")]


class Bookings:
    """One vehicle's rentals (start, id, end) in order, changed moment by moment.

    Two conflict if the earlier one ends after the later starts, or if it is open and
    the later one follows next. Only neighbours of a change and rentals that overlap
    it are looked at, so a long history costs little.
    """

    def __init__(self) -> None:
        self.rows: list[tuple[int, int, int]] = []
        self.place: dict[int, tuple[int, int, int]] = {}
        # Returned rentals by length: those under 8**k microseconds that reach into a
        # later one start less than that before it.
        self.returned: dict[int, list[tuple[int, int, int]]] = {}
        self.last_return = GONE
        self.found: dict[tuple[int, int], int] = {}

    def _same_length(self, row: tuple[int, int, int]) -> list[tuple[int, int, int]]:
        return self.returned.setdefault(((row[2] - row[0]).bit_length() + 2) // 3, [])

    def _conflicts(self, row: tuple[int, int, int]) -> Iterator[int]:
        """The rentals in conflict with one that the vehicle holds."""
        rows, (start, _, end) = self.rows, row
        i = bisect_left(rows, row)
        if i and rows[i - 1][2] == OPEN:
            yield rows[i - 1][1]
        for k, own in self.returned.items() if start < self.last_return else ():
            for at in range(bisect_left(own, (start - 8**k,)), bisect_left(own, row)):
                if own[at][2] > start:
                    yield own[at][1]
        i += 1
        if end == OPEN:
            yield from (r[1] for r in rows[i : i + 1])
        else:
            while i < len(rows) and rows[i][0] < end:
                yield rows[i][1]
                i += 1

    def change(self, at: int, changes: Iterable[tuple[int, int, int]]) -> None:
        """Apply all changes of one moment, then note the pairs that now conflict."""
        rows, fresh, left = self.rows, [], []
        for row in changes:
            if old := self.place.pop(row[1], None):
                del rows[bisect_left(rows, old)]
                left.append(old)
                if old[2] < OPEN:
                    own = self._same_length(old)
                    del own[bisect_left(own, old)]
            if row[0] != GONE:
                insort(rows, row)
                self.place[row[1]] = row
                fresh.append(row)
                if row[2] < OPEN:
                    insort(self._same_length(row), row)
        before = self.last_return
        self.last_return = max([before, *(row[2] for row in fresh if row[2] < OPEN)])
        for row in fresh:
            if len(fresh) == 1 and row[0] >= before and rows[-1] is row and (len(rows) == 1 or rows[-2][2] < OPEN):
                break  # the usual case: the vehicle was back before
            for other in self._conflicts(row):
                self.found.setdefault((min(row[1], other), max(row[1], other)), at)
        for old in left:  # what stood around it may now follow one another
            i = bisect_left(rows, old)
            if 0 < i < len(rows) and rows[i - 1][2] == OPEN:
                a, b = rows[i - 1][1], rows[i][1]
                self.found.setdefault((min(a, b), max(a, b)), at)


def conflicts(changes: DataFrame) -> DataFrame:
    """Pairs of one vehicle's rentals that conflict, with the moment they first do.

    `changes` has `vehicle_id`, `at`, `rental_id`, `start` and `end`; a rental without
    a start leaves the vehicle. Changes of one moment count together.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_numpy().tolist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int, int]] = []
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["rental_id_a", "rental_id_b", "vehicle_id", "at"])
        for vehicle, own in groupby(rows(batches), key=itemgetter(0)):
            bookings = Bookings()
            for at, now in groupby(own, key=itemgetter(1)):
                bookings.change(at, [row[2:] for row in now])
            found += [(a, b, vehicle, at) for (a, b), at in bookings.found.items()]
            if len(found) >= 10_000:
                yield table()
                found = []
        if found:
            yield table()

    times = [F.coalesce("start", F.lit(GONE)).alias("start"), "rental_id", F.coalesce("end", F.lit(OPEN)).alias("end")]
    ordered = changes.repartition("vehicle_id").sortWithinPartitions("vehicle_id", "at")
    return ordered.select("vehicle_id", "at", *times).mapInArrow(run, FOUND)


def _usable(rows: DataFrame) -> DataFrame:
    """Times in microseconds; no start for rentals that cannot conflict."""
    fits = F.col("rental_end_time").isNull() | (F.col("rental_end_time") > F.col("rental_start_time"))
    return rows.withColumn("start", F.when(fits, F.unix_micros("rental_start_time"))).withColumn("end", F.unix_micros("rental_end_time"))


def _changes(batch: DataFrame, current: DataFrame | None) -> DataFrame:
    """What each vehicle gains and loses, moment by moment, on top of what it held."""
    columns = ["rental_id", "vehicle_id", "at", "start", "end"]
    versions = latest_by_key(batch.where("rental_id IS NOT NULL").withColumn("at", F.unix_micros("ingested_at")), ["rental_id", "at"], VERSION_ORDER, [*WATCHED, "at"])
    both = _usable(versions).select(columns)
    if current is not None:
        before = current.join(versions.select("rental_id").distinct(), "rental_id", "left_semi").withColumn("at", F.lit(-1).cast("long"))
        both = both.unionByName(_usable(before).select(columns))
    last = F.lag("vehicle_id").over(Window.partitionBy("rental_id").orderBy("at"))
    moved = both.withColumn("left", last).where("at >= 0")
    # A rental that moves to another vehicle leaves the one that had it.
    vehicles = F.array("vehicle_id", F.when(~F.col("left").eqNullSafe(F.col("vehicle_id")), F.col("left")))
    stays = F.col("vehicle") == F.col("vehicle_id")
    news = moved.withColumn("vehicle", F.explode(vehicles)).where("vehicle IS NOT NULL")
    news = news.select("rental_id", F.col("vehicle").alias("vehicle_id"), "at", F.when(stays, F.col("start")).alias("start"), "end")
    if current is None:
        return news
    # A moment before all others: what the vehicles concerned held already.
    held = _usable(current).join(news.select("vehicle_id").distinct(), "vehicle_id", "left_semi").withColumn("at", F.lit(-1).cast("long")).where("start IS NOT NULL")
    return news.unionByName(held.select(columns))


def run_double_booking_alerts(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> None:
    """Stream rental versions; write alerts to `target`/alerts and keep `target`/current."""

    def watch(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{target}/alerts/batch={batch_id}"
        if not is_complete(session, folder):
            current = read_current_rentals(session, f"{target}/current") if path_exists(session, f"{target}/current") else None
            found = conflicts(_changes(batch, current)).where("at >= 0")
            alerts = found.select("rental_id_a", "rental_id_b", "vehicle_id", F.timestamp_micros("at").alias("alerted_at"))
            alerts.write.mode("overwrite").parquet(folder)
        merge_current_rentals(session, batch, f"{target}/current")

    stream = read_stream(spark, source, RENTAL_TRANSACTIONS, max_files_per_trigger, file_glob)
    _run(stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_double_booking_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every pair that was ever alerted, when and for which vehicle it first was, and
    whether the two still conflict (`in_conflict`)."""
    kind = f"{ALERTS}, in_conflict boolean"
    if not path_exists(spark, f"{target}/alerts"):
        return spark.createDataFrame([], kind)
    pair = ["rental_id_a", "rental_id_b"]
    alerts = spark.read.schema(ALERTS).parquet(f"{target}/alerts/*")
    first = alerts.groupBy(*pair).agg(F.min(F.struct("alerted_at", "vehicle_id")).alias("first"))
    held = _usable(read_current_rentals(spark, f"{target}/current")).where("start IS NOT NULL AND vehicle_id IS NOT NULL")
    follows = F.lead("rental_id").over(Window.partitionBy("vehicle_id").orderBy("start", "rental_id"))
    known = held.select("rental_id", F.struct("start", "rental_id", "end", "vehicle_id", follows.alias("next")).alias("own"))
    told = first
    for side in ("a", "b"):
        told = told.join(known.select(F.col("rental_id").alias(f"rental_id_{side}"), F.col("own").alias(side)), f"rental_id_{side}", "left")
    told = told.withColumns({"earlier": F.least("a", "b"), "later": F.greatest("a", "b")})
    meet = F.when(F.col("earlier.end").isNull(), F.col("earlier.next") == F.col("later.rental_id")).otherwise(F.col("earlier.end") > F.col("later.start"))
    now = F.coalesce((F.col("a.vehicle_id") == F.col("b.vehicle_id")) & meet, F.lit(False))
    return told.select(*pair, "first.vehicle_id", "first.alerted_at", now.alias("in_conflict"))
