"""The request-event archive: Snappy Parquet partitioned by event hour.

Partition folders are ``year=YYYY/month=MM/day=DD/hour=HH`` (zero-padded text of the
UTC event time).  Writes only append; a late event lands in the folder of its own
event hour.  Reads name the partition span, so only those folders are listed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from latencylens.functions.timewin import history_span, ts_lit, utc
from latencylens.schemas import EVENT_COLUMNS, REQUEST_EVENTS

PARTITION_COLUMNS = ["year", "month", "day", "hour"]
ARCHIVE_SCHEMA = StructType(
    list(REQUEST_EVENTS.fields) + [StructField(c, StringType(), True) for c in PARTITION_COLUMNS]
)
# Upper bound on rows per written file, so one busy hour never becomes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def to_archive_rows(events: DataFrame) -> DataFrame:
    """Archive form of events: millisecond timestamps, NULL error as empty text, hour keys."""
    ts = F.date_trunc("millisecond", F.col("timestamp"))
    return with_hour_keys(
        events.select(
            ts.alias("timestamp"),
            *[c for c in EVENT_COLUMNS if c not in ("timestamp", "error_message")],
            F.coalesce(F.col("error_message"), F.lit("")).alias("error_message"),
        )
    )


def with_hour_keys(events: DataFrame) -> DataFrame:
    """Events with the zero-padded text ``year, month, day, hour`` of their UTC event time."""
    return events.select(
        *EVENT_COLUMNS,
        F.date_format("timestamp", "yyyy").alias("year"),
        F.date_format("timestamp", "MM").alias("month"),
        F.date_format("timestamp", "dd").alias("day"),
        F.date_format("timestamp", "HH").alias("hour"),
    )


def write_archive(events: DataFrame, path: str, archived: bool = False) -> bool:
    """Append events to the archive at ``path``; returns False (and writes nothing) when empty.

    New events are put in archive form first; ``archived=True`` appends rows that are
    already in archive form (such as an existing archive being re-partitioned) as they
    are.  Rows are sorted by hour inside each task instead of shuffled by hour, so a
    busy hour is written by every task that holds some of it rather than by one task.
    """
    rows = with_hour_keys(events.select(*EVENT_COLUMNS)) if archived else to_archive_rows(events)
    if rows.isEmpty():
        return False
    (
        rows.sortWithinPartitions(*PARTITION_COLUMNS)
        .write.mode("append")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return True


def compact_archive(
    spark: SparkSession, path: str, compacted_path: str, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Rewrite an archive beside itself with few files per hour and one row per event.

    Rows equal in every column are copies of one event.  Rows are dealt by hour and, within
    it, by adaptive splits, so a busy hour is not one task.  With ``start`` or ``end``, only the
    clock hours from that of ``start`` to before ``end`` are read and written; the files of all
    others stay as they are.  Writing an hour again replaces it.  Returns each hour's row counts.
    """
    span = F.lit(True)
    if start is not None:
        span &= _hour_key() >= utc(start).strftime("%Y%m%d%H")
    if end is not None:
        span &= _hour_key() <= (utc(end) - timedelta(microseconds=1)).strftime("%Y%m%d%H")
    events = spark.read.schema(ARCHIVE_SCHEMA).parquet(path).filter(span)
    (
        events.distinct()
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(compacted_path)
    )
    kept = spark.read.schema(ARCHIVE_SCHEMA).parquet(compacted_path).filter(span)
    before, after = (rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias(name)) for rows, name in ((events, "rows_before"), (kept, "rows_after")))
    return before.join(after, PARTITION_COLUMNS).select(
        F.to_timestamp(F.concat_ws(" ", *PARTITION_COLUMNS), "yyyy MM dd HH").alias("hour"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("copies_dropped"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive at ``path`` with its hour partition columns as text."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def _hour_key() -> F.Column:
    return F.concat(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))


def read_span(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Archived events with ``start <= timestamp < end``; none where the archive has no such day.

    The read names the day folders of the span, so no other folder is listed.  The filter on
    the hour prunes the first and last day, and the timestamp filter is pushed into the
    Parquet reader.
    """
    last = end - timedelta(microseconds=1)  # the last instant inside
    days = [(start + timedelta(days=n)).date() for n in range((last.date() - start.date()).days + 1)]
    folders = ",".join(day.strftime("year=%Y/month=%m/day=%d") for day in days)
    reader = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path)
    try:
        rows = reader.parquet(f"{path.rstrip('/')}/{{{folders}}}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], ARCHIVE_SCHEMA)
    return (
        rows.filter((_hour_key() >= start.strftime("%Y%m%d%H")) & (_hour_key() <= last.strftime("%Y%m%d%H")))
        .filter((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
        .select(*EVENT_COLUMNS)
    )


def read_history(spark: SparkSession, path: str, as_of: datetime, hours_back: int = 168) -> DataFrame:
    """Events of the clock hour of ``as_of`` and the ``hours_back - 1`` hours before it."""
    start, end = history_span(as_of, hours_back)
    return read_span(spark, path, start, end)
