"""The deploy log: headerless ``epoch_seconds,sha`` text lines, appended per notification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latencylens.schemas import DEPLOY_LOG

UNKNOWN_SHA = "unknown"

# Text is written and read exactly: no trimming, no quoting of plain values.
_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def _sha_or_unknown(c: F.Column) -> F.Column:
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_SHA)).otherwise(c)


def append_deploys(notifications: DataFrame, path: str) -> None:
    """Append ``(epoch_seconds, commit_sha)`` notifications; a missing sha is written as unknown."""
    (
        notifications.select("epoch_seconds", _sha_or_unknown(F.col("commit_sha")).alias("commit_sha"))
        .write.mode("append")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def read_deploys(spark: SparkSession, path: str) -> DataFrame:
    """The deploy table: one row per logged line, repeats kept, with the deploy instant."""
    raw = spark.read.schema(DEPLOY_LOG).options(**_CSV_OPTIONS).csv(path)
    return deploy_table(raw)


def deploy_table(raw: DataFrame) -> DataFrame:
    """Raw deploy lines as deploys: instant, sha (missing as unknown) and epoch seconds."""
    return raw.select(
        F.timestamp_seconds("epoch_seconds").alias("deployed_at"),
        _sha_or_unknown(F.col("commit_sha")).alias("commit_sha"),
        "epoch_seconds",
    )
