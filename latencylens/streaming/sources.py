"""Streaming reads of the input tables and the idempotent batch writer used by update-mode sinks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from latencylens.functions.timewin import UTC
from latencylens.schemas import TABLES
from latencylens.sources.tables import table_path


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` as a stream, a file or a folder of part files.

    New part files are picked up as they appear, and so are files and folders beside the
    table whose names start with its own (``<name>.parquet-2``).
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(data_dir, name)}*")


def trigger_options(available_now: bool, interval: str) -> dict:
    """``availableNow`` drains what is there and stops; otherwise fire every ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def batch_writer(path: str, *partition_cols: str):
    """foreachBatch function writing micro-batch ``n`` to ``<path>/batch_id=n``.

    A batch that is re-run after a failure overwrites its own folder, so the
    output never holds a batch twice.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{path}/batch_id={batch_id}")

    return write


def existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of some files or folders of one file system that exist."""
    context = spark.sparkContext
    located = [(path, context._jvm.org.apache.hadoop.fs.Path(path)) for path in paths]
    if not located:
        return []
    files = located[0][1].getFileSystem(context._jsc.hadoopConfiguration())
    return [path for path, place in located if files.exists(place)]


def newest_batch(spark: SparkSession, path: str) -> int:
    """The newest batch that ``batch_writer`` has finished below ``path``, -1 before the first.

    Batches are numbered without gaps, so a few lookups find it among any number of folders.
    """

    def done(number: int) -> bool:
        return bool(existing(spark, [f"{path}/batch_id={number}/_SUCCESS"]))

    step = 1
    while done(step - 1):
        step *= 2
    newest = -1
    while step:
        if done(newest + step):
            newest += step
        step //= 2
    return newest


def newest_time(rows: DataFrame, *columns: str) -> datetime | None:
    """The newest time in some columns of ``rows``, in UTC; None without any."""
    times = [F.max(F.unix_micros(name)) for name in columns]
    found = [us for us in rows.agg(*times).first() if us is not None]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=max(found)) if found else None


HEARTBEAT_SCHEMA = StructType([StructField("ts", TimestampType())])


def wall_clock(spark: SparkSession) -> DataFrame:
    """A heartbeat a second, so that time goes on when no data arrives."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("ts"))


def heartbeat_at(spark: SparkSession, path: str, at: datetime) -> DataFrame:
    """A stream of one heartbeat, stored in the new folder ``path``, for replaying old data."""
    spark.createDataFrame([(at,)], HEARTBEAT_SCHEMA).write.parquet(path)
    return spark.readStream.schema(HEARTBEAT_SCHEMA).parquet(path)
