"""Live three-strike regression detection over the request event stream.

Every micro-batch stores its events as sums per (endpoint, 10-second tick, minute) and takes
the readings of the days it touches anew from their stored sums.  Of a day's readings, the
few that the three-strike rule needs are kept.  The rule then runs from the oldest touched
day on, over these.  So a late event counts in its own tick, a late resolution ends its
mute, and a batch opens neither the sums of other days nor those of a busy endpoint's single
requests.  The firings are kept as one snapshot per batch.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latencylens.functions.timewin import UTC, ts_lit
from latencylens.operators import detection as det
from latencylens.sources.snapshots import read_snapshot, write_snapshot
from latencylens.streaming.parts import PartTable
from latencylens.streaming.sources import batch_writer, newest_batch, newest_time, trigger_options

SUMS = "endpoint string, tick timestamp, minute timestamp, ok_sum double, ok_n long, q_sum long, q_n long"
READINGS = "endpoint string, tick timestamp, latency_ms double, query_count double, score double"
_WINDOW = timedelta(minutes=det.TREND_WINDOW_MIN)


def add_up(sums: DataFrame) -> DataFrame:
    """Sums of several batches as one per (endpoint, tick, minute)."""
    return sums.groupBy("endpoint", "tick", "minute").agg(*[F.sum(name).alias(name) for name in ("ok_sum", "ok_n", "q_sum", "q_n")])


def tick_sums(path: str) -> PartTable:
    """The sums that ``start_detect`` keeps below ``path``, by day."""
    return PartTable(f"{path}/sums", SUMS, "tick", merge=add_up)


def unmuted(readings: DataFrame, firings: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Readings without those of endpoints that an earlier firing still mutes."""
    last = firings.groupBy("endpoint").agg(F.max("fired_at").alias("fired_at"))
    later = resolutions.join(last, "endpoint").filter(F.col("resolved_at") > F.col("fired_at"))
    ends = last.join(later.groupBy("endpoint").agg(F.min("resolved_at").alias("ends")), "endpoint", "left")
    known = readings.join(ends, "endpoint", "left")
    return known.filter(F.col("fired_at").isNull() | (F.col("tick") > F.col("ends"))).drop("fired_at", "ends")


def read_firings(spark: SparkSession, path: str) -> DataFrame:
    """The firings after the newest batch of ``start_detect``."""
    return read_snapshot(spark, f"{path}/firings", str(newest_batch(spark, f"{path}/batches")), det.FIRING_SCHEMA)


def touched_days(ticks: DataFrame, known: datetime | None, last: datetime) -> list[date]:
    """The days up to ``last`` with a reading that changes with sums at ``ticks``.

    Readings look back half an hour.  Those after ``known``, the newest tick until now, are
    still to be taken.
    """
    both = F.explode(F.array("tick", F.col("tick") + F.lit(_WINDOW)))
    days = {row[0] for row in ticks.select(both.alias("tick")).select(F.to_date("tick")).distinct().collect()}
    if known is not None:
        days |= {known.date(), (known + _WINDOW).date()}
    return sorted(day for day in days if day <= last.date())


def _take_readings(spark, path: str, number: int, days: list[date], last: datetime, baselines: DataFrame | None) -> None:
    """Replace the kept readings of ``days`` by those of the sums up to batch ``number``."""
    table = tick_sums(path)
    near = {day - timedelta(days=back) for day in days for back in (0, 1)}
    sums = table.read(spark, number, [str(day) for day in near])
    seen = F.to_date("tick").isin(days) | F.to_date(F.col("tick") + F.lit(_WINDOW)).isin(days)
    first = datetime.combine(days[0], time(), UTC)
    readings = det.readings_of_sums(add_up(sums.filter(seen)), first, last, baselines)
    kept = det.strike_readings(readings.filter(F.to_date("tick").isin(days)).withColumn("day", F.to_date("tick")), "day")
    rows = kept.select("day", "endpoint", "tick", "latency_ms", "query_count", "score").hint("rebalance", "day")
    # a day without any reading never had one, so there is none to remove
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{path}/readings")


def _firing_writer(path: str, incidents: DataFrame, baselines: DataFrame | None, input_ends: bool):
    finish = batch_writer(f"{path}/batches")

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        table = tick_sums(path)
        table.add(det.sum_ticks(batch), number)
        added = table.added(spark, number)
        firings, known = spark.createDataFrame([], det.FIRING_SCHEMA), None
        if number > 0:
            firings = read_snapshot(spark, f"{path}/firings", str(number - 1), det.FIRING_SCHEMA)
            known = newest_time(spark.read.schema("newest timestamp").parquet(f"{path}/batches/batch_id={number - 1}"), "newest")
        newest = max(filter(None, [known, newest_time(added, "tick")]), default=None)
        if not added.isEmpty():
            # when the input ends, the windows of the next ticks are complete too
            last = newest + _WINDOW if input_ends else newest
            days = touched_days(added, known, last)
            _take_readings(spark, path, number, days, last, baselines)
            start = datetime.combine(days[0], time(), UTC)
            resolutions = det.resolutions_from_incidents(incidents)
            firings = firings.filter(F.col("fired_at") < ts_lit(start))
            # strikes carry over from the day before; it holds no firing that isn't known
            readings = spark.read.schema(f"{READINGS}, day date").parquet(f"{path}/readings")
            readings = readings.filter(F.col("day") >= F.lit(days[0] - timedelta(days=1))).drop("day")
            found = det.detect_regressions(unmuted(readings, firings, resolutions), resolutions)
            firings = firings.unionByName(found.filter(F.col("fired_at") >= ts_lit(start)))
        write_snapshot(firings, f"{path}/firings", str(number))
        finish(spark.range(1).select((ts_lit(newest) if newest else F.lit(None).cast("timestamp")).alias("newest")), number)

    return write


def start_detect(
    events: DataFrame,
    incidents: DataFrame,
    path: str,
    checkpoint: str,
    baselines: DataFrame | None = None,
    available_now: bool = False,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the live detector.

    ``incidents`` is the incident table, read again by every batch; ``baselines`` is a stored
    slot table, without which all endpoints are scored against the default baseline.  A batch
    that is run again replaces its own sums and snapshot.
    """
    return (
        events.writeStream.foreachBatch(_firing_writer(path, incidents, baselines, input_ends=available_now))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
