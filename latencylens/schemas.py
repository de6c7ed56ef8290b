"""One StructType per table; every reader passes its schema instead of inferring one."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENT_COLUMNS = [
    "timestamp",
    "endpoint",
    "method",
    "status_code",
    "latency_ms",
    "db_query_count",
    "db_query_time_ms",
    "user_id",
    "session_id",
    "memory_mb",
    "commit_sha",
    "error_message",
]

REQUEST_EVENTS = _schema(
    ("timestamp", TimestampType()),
    ("endpoint", StringType()),
    ("method", StringType()),
    ("status_code", IntegerType()),
    ("latency_ms", DoubleType()),
    ("db_query_count", IntegerType()),
    ("db_query_time_ms", DoubleType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("memory_mb", DoubleType()),
    ("commit_sha", StringType()),
    ("error_message", StringType()),
)

INGEST_PAYLOADS = _schema(("value", StringType()), ("received_at", TimestampType()))

REQUEST_LOG = _schema(
    ("request_id", LongType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("path", StringType()),
    ("method", StringType()),
    ("status_code", IntegerType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("commit_sha", StringType()),
    ("db_call_ms", ArrayType(DoubleType())),
)

DEPLOY_LOG = _schema(("epoch_seconds", DoubleType()), ("commit_sha", StringType()))

COMMIT_DIFFS = _schema(("commit_sha", StringType()), ("diff", StringType()))

INCIDENT_LOG = _schema(
    ("incident_id", StringType()),
    ("endpoint", StringType()),
    ("started_at", TimestampType()),
    ("resolved_at", TimestampType()),
    ("root_cause", StringType()),
    ("fix_applied", StringType()),
    ("confidence_score", DoubleType()),
    ("affected_user_count", IntegerType()),
    ("time_to_detect_sec", DoubleType()),
    ("time_to_resolve_sec", DoubleType()),
    ("commit_sha", StringType()),
    ("resolved", BooleanType()),
)

MODEL_REPLIES = _schema(
    ("incident_id", StringType()),
    ("step", StringType()),
    ("text", StringType()),
    ("replied_at", TimestampType()),
)

FIX_DEPLOYS = _schema(
    ("incident_id", StringType()),
    ("endpoint", StringType()),
    ("deployed_at", TimestampType()),
    ("succeeded", BooleanType()),
    ("baseline_latency_ms", DoubleType()),
)

CANARY_PROBES = _schema(
    ("run_id", StringType()), ("latency_ms", DoubleType()), ("status_code", IntegerType())
)

SELLERS = _schema(("id", LongType()), ("name", StringType()), ("tax_rate", DoubleType()))

PRODUCTS = _schema(
    ("id", LongType()), ("name", StringType()), ("price", DoubleType()), ("seller_id", LongType())
)

CART_ITEMS = _schema(
    ("id", LongType()), ("cart_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType())
)

BASELINES = _schema(
    ("endpoint", StringType()),
    ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("avg_latency_ms", DoubleType()),
    ("p95_latency_ms", DoubleType()),
    ("avg_query_count", DoubleType()),
    ("sample_size", LongType()),
    ("last_updated", TimestampType()),
)

FILE_PATTERNS = _schema(
    ("file_path", StringType()),
    ("incident_count", LongType()),
    ("common_root_cause", StringType()),
    ("common_fix", StringType()),
    ("last_seen", TimestampType()),
)

PATTERN_GROWTH = _schema(
    ("run_date", DateType()),
    ("file_path", StringType()),
    ("new_incidents", LongType()),
    *[(f.name, f.dataType) for f in FILE_PATTERNS.fields[1:]],
)

REGRESSION_LOG = _schema(
    ("incident_id", StringType()),
    ("detected_at", TimestampType()),
    ("anomaly_score", DoubleType()),
    ("latency_before_ms", DoubleType()),
    ("query_count_before", DoubleType()),
    ("latency_after_ms", DoubleType()),
    ("query_count_after", DoubleType()),
    ("commit_sha", StringType()),
    ("affected_user_ids", ArrayType(StringType())),
)

TABLES = {
    "request_events": REQUEST_EVENTS,
    "ingest_payloads": INGEST_PAYLOADS,
    "request_log": REQUEST_LOG,
    "deploy_log": DEPLOY_LOG,
    "commit_diffs": COMMIT_DIFFS,
    "incident_log": INCIDENT_LOG,
    "regression_log": REGRESSION_LOG,
    "model_replies": MODEL_REPLIES,
    "fix_deploys": FIX_DEPLOYS,
    "canary_probes": CANARY_PROBES,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "cart_items": CART_ITEMS,
}
