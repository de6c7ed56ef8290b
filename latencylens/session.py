"""Session settings every job relies on, and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators assume.

    Timestamps are instants and every hour, weekday and minute is taken in UTC, so
    the session zone must be UTC.  Adaptive execution re-plans joins and coalesces
    shuffle partitions at run time, and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    _ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a single-machine session.

    On a cluster the package is installed on the executors (or passed with
    ``--py-files``).  A local session started from elsewhere may have workers that
    cannot find it, so the package is zipped once and added with ``addPyFile``.
    """
    context = spark.sparkContext
    if not context.master.startswith("local") or id(context) in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    handle, path = tempfile.mkstemp(prefix="latencylens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    context.addPyFile(path)
    _SHIPPED.add(id(context))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables (archive, snapshots, stream checkpoints) go below it so that any
    executor can read them after another one is lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # a single-machine session has no cluster-wide folder; use a private scratch one
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="latencylens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for small intermediate results that several branches of a job read (firings,
    typed findings, recovery verdicts), so each is computed once, and a lost executor
    re-reads the checkpoint instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
