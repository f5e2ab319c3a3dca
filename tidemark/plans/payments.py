"""Jobs over two-channel payment confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reconcile
from tidemark.operators.scan import range_chunk
from tidemark.sources.tables import distinct_records, read_table

TIMEOUT_MS = 5_000


def _payments(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "payment_events").where(F.col("order_id").isNotNull())
    return distinct_records(df, "payment_events")


def reconcile_payments(spark: SparkSession, root: str,
                       timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Matched app/third-party confirmations per order, and confirmations
    whose partner did not arrive within the timeout."""
    return reconcile.reconcile(_payments(spark, root), timeout_ms,
                               chunk=range_chunk(read_table(spark, root, "payment_events"), "ts"))


def reconciliation_summary(spark: SparkSession, root: str,
                           timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Hourly numbers of matched and unmatched confirmations."""
    return reconcile.hourly_summary(reconcile_payments(spark, root, timeout_ms))
