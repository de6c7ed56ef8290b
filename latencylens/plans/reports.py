"""Jobs over the shop tables, the app's request log, the deploy log and the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latencylens.operators import archive_stats as st
from latencylens.operators import commerce as cm
from latencylens.operators import impact as im
from latencylens.operators import requests as rq
from latencylens.session import configure, fresh_dir
from latencylens.sources import deploys as dp
from latencylens.sources import payloads as pl
from latencylens.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def _shop(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read(spark, data_dir, "cart_items"),
        _read(spark, data_dir, "products"),
        _read(spark, data_dir, "sellers"),
    )


def checkout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart line with its product and its seller's tax rate; orphan lines drop out."""
    return cm.checkout_lines(*_shop(spark, data_dir))


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout total and line count per cart over lines with a product and a seller."""
    return cm.cart_totals(*_shop(spark, data_dir))


def cart_totals_default_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout total per cart with an 8% tax where the seller is missing."""
    return cm.cart_totals_default_tax(*_shop(spark, data_dir))


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product page: the twenty products with the smallest ids."""
    return cm.list_products(_read(spark, data_dir, "products"))


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app's request log as request events, with defaults for missing fields."""
    return rq.normalize_requests(_read(spark, data_dir, "request_log"))


def request_db_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database call count and total time per logged request."""
    return rq.request_db_rollup(_read(spark, data_dir, "request_log"))


def request_log_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app's request log as complete request events, database figures included."""
    return rq.request_log_to_events(_read(spark, data_dir, "request_log"))


def endpoint_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic, errors, exact latency percentiles and query load per endpoint."""
    return st.endpoint_hourly_health(_read(spark, data_dir, "request_events"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, p95 and p99 latency per endpoint and hour."""
    return st.approx_latency_quantiles(_read(spark, data_dir, "request_events"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users per endpoint and day."""
    return st.approx_distinct_users(_read(spark, data_dir, "request_events"))


def commit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and commit, latency, queries and errors against the endpoint's other commits."""
    return st.commit_impact(_read(spark, data_dir, "request_events"))


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages by kind and endpoint: how many, since when and since which build."""
    return im.error_groups(_read(spark, data_dir, "request_events"))


def memory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory growth per hour of every endpoint under every deployed build."""
    return im.memory_growth(_read(spark, data_dir, "request_events"), _read(spark, data_dir, "deploy_log"))


def customer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers hit by incidents, the worst hit first."""
    tables = [_read(spark, data_dir, name) for name in ("request_events", "incident_log", "regression_log")]
    return im.customer_impact(*tables)


def n_plus_one_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits whose queries per request exceed ten times the endpoint's other commits."""
    return st.n_plus_one_commits(_read(spark, data_dir, "request_events"))


def deploy_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the deploy notifications as headerless text lines and read the log back typed."""
    configure(spark)
    path = log_dir or fresh_dir(spark, "deploys")
    dp.append_deploys(read_table(spark, data_dir, "deploy_log"), path)
    return dp.read_deploys(spark, path)


def deploy_rollout_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each logged deploy to the first archived request of its commit."""
    deploys = dp.deploy_table(_read(spark, data_dir, "deploy_log"))
    return st.deploy_rollout_lag(deploys, _read(spark, data_dir, "request_events"))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid payloads as typed request events."""
    return pl.ingest_events(_read(spark, data_dir, "ingest_payloads"))


def payload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, how many payloads are valid and timed and how late they arrive."""
    return st.payload_lateness(pl.validate_payloads(_read(spark, data_dir, "ingest_payloads")))
