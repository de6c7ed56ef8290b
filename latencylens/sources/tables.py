"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latencylens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Where an input table lies in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table (``<data_dir>/<name>.parquet``) read with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
