"""Keyed tables kept as versioned Parquet snapshots.

Parquet has no MERGE, so a keyed update (baselines, incidents, file patterns) reads
one version and writes the next one beside it.  A version is named by its caller
from what produced it, so re-running the same update rewrites the same version with
the same rows, and a job never writes over the version it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def snapshot_path(table_root: str, version: str) -> str:
    """The folder of one version of a keyed table."""
    return f"{table_root.rstrip('/')}/version={version}"


def write_snapshot(df: DataFrame, table_root: str, version: str, read_version: str | None = None) -> str:
    """Write ``df`` as ``version`` of the table; returns the snapshot folder."""
    if read_version is not None and read_version == version:
        raise ValueError(f"version {version!r} would overwrite the snapshot it was computed from")
    path = snapshot_path(table_root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, table_root: str, version: str, schema: StructType) -> DataFrame:
    """One version of a keyed table, read with its schema."""
    return spark.read.schema(schema).parquet(snapshot_path(table_root, version))
