"""Tables that micro-batches add to: kept by time span, merged as they grow.

Batch ``n`` writes part ``n`` of level 0.  The batch that completes ten parts of a level
also writes them merged, as one part of the next level.  So everything up to a batch lies
in about ten parts a level, those that the digits of its number count, and a reader opens
only the folders of the spans it asks for.  A part's name follows from the
batch number alone: a batch that runs again writes the same parts, and none is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latencylens.streaming.sources import batch_writer, existing, newest_batch

#: Parts of a level that make one of the next.
MERGED = 10

DAY, HOUR = "yyyy-MM-dd", "yyyy-MM-dd-HH"


def cover(batches: int) -> list[tuple[int, int]]:
    """The fewest parts that hold the first ``batches`` batches, as (level, number)."""
    parts, level = [], 0
    while batches:
        parts += [(level, number) for number in range(batches - batches % MERGED, batches)]
        batches, level = batches // MERGED, level + 1
    return parts


@dataclass(frozen=True)
class PartTable:
    """A table below ``path`` whose rows have the columns ``schema`` (DDL).

    ``time_col`` and ``span`` (a date format) say which folder a row belongs to.  ``merge``
    may shorten the rows of several parts, for example by adding up sums; by default they
    stay as they are.
    """

    path: str
    schema: str
    time_col: str
    span: str = DAY
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def span_of(self, time: Column) -> Column:
        """The name of the span that holds a time."""
        return F.date_format(time, self.span)

    def _write(self, rows: DataFrame, level: int, number: int) -> None:
        dated = rows.withColumn("span", self.span_of(F.col(self.time_col))).hint("rebalance", "span")
        batch_writer(f"{self.path}/level={level}", "span")(dated, number)

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        names = [field.split()[0] for field in self.schema.split(", ")]
        reader = spark.read.schema(f"{self.schema}, span string").option("basePath", self.path)
        return reader.parquet(*paths).select(*names)

    def add(self, rows: DataFrame, number: int) -> None:
        """Write what batch ``number`` adds, and the merged parts that it completes."""
        self._write(rows, 0, number)
        level, done = 1, number + 1
        while done % MERGED == 0:
            parts = [f"{self.path}/level={level - 1}/batch_id={part}" for part in range(done - MERGED, done)]
            done //= MERGED
            self._write(self.merge(self._read(rows.sparkSession, parts)), level, done - 1)
            level += 1

    def added(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows that batch ``number`` added."""
        return self._read(spark, [f"{self.path}/level=0/batch_id={number}"])

    def read(self, spark: SparkSession, newest: int | None = None, spans: Iterable[str] | None = None) -> DataFrame:
        """The rows up to batch ``newest`` (default: all written), of some ``spans`` or of all."""
        if newest is None:
            newest = newest_batch(spark, f"{self.path}/level=0")
        if newest < 0:
            return spark.createDataFrame([], self.schema)
        # the parts that the newest batch completes may still be in the making
        parts = [f"{self.path}/level={level}/batch_id={number}" for level, number in [*cover(newest), (0, newest)]]
        if spans is not None:
            parts = existing(spark, [f"{part}/span={span}" for part in parts for span in sorted(spans)])
        return self._read(spark, parts) if parts else spark.createDataFrame([], self.schema)
