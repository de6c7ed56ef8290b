"""latencylens: find and explain performance regressions in API request telemetry with Spark.

The package turns request events into per-minute trends, hour-of-week baselines,
three-strike regression detections, incident context and recovery verdicts.  Every
operator is a function from DataFrames to a DataFrame, so one definition serves a
live evaluation time, a whole-day backtest and a Structured Streaming query.

Layout:
    functions/  column helpers: time windows, rounding, reply parsing, text
    sources/    payload ingest, the hour-partitioned archive, deploy log, snapshots
    operators/  metrics, baselines, detection, diagnosis, incidents, decisions, shop data
    plans/      the jobs a data team schedules, each taking (spark, data_dir)
    streaming/  Structured Streaming forms of ingest, trends, detection and recovery
"""

__version__ = "0.1.0"
