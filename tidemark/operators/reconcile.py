"""Two-channel payment reconciliation with a timeout.

Per order, confirmations are taken in ``(ts, seq)`` order.  Each channel
holds at most one pending record; before a record at time ``t`` is handled,
a pending record with ``ts + timeout < t`` expires; a record then matches the
other channel's pending record, or else becomes its own channel's pending
record (replacing an older one silently).  At the end all pending records
expire.

Because a record either matches (leaving nothing pending) or becomes
pending, at most one record is pending after each step, and it is always the
latest one.  Let ``c_i`` say that record ``i`` can match record ``i - 1``:
different channel and within the timeout.  Record ``i`` is pending afterwards
exactly when ``i - 1`` was not pending or ``c_i`` is false, so the state
restarts at every record with ``c_i`` false and then alternates.  Record
``i`` is pending iff the distance to the last restart is even.  That turns a
sequential state machine into neighbour lookups and a running maximum - both
parallel ordered scans - so even an order with millions of records is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import (Agg, ordered_neighbors, ordered_scan,
                                     range_chunk, running_count)
from tidemark.session import materialize

APP = "app"
THIRD_PARTY = "third-party"


def reconcile(events: DataFrame, timeout_ms: int = 5_000, key: str = "order_id",
              channel: str = "channel", first: str = APP, chunk: Column | None = None) -> DataFrame:
    """Outcomes of reconciling ``events`` (``seq``, key, channel, ``ts``;
    distinct, key non-null).

    One row per outcome: key, ``status`` (``matched``,
    ``third_party_missing``, ``app_missing``), ``app_seq``, ``app_ts``,
    ``third_party_seq``, ``third_party_ts`` and ``decided_at`` (the later
    time of a match, or the pending time plus the timeout on expiry).  ``chunk`` rises
    with ``ts``; without it, an extra pass over the events finds one.
    """
    order = ["ts", "seq"]
    # One chunk column for all three scans, so they share one partitioning
    # and the events are shuffled once.
    events = events.withColumn("_rc", F.coalesce(range_chunk(events, "ts") if chunk is None else chunk,
                                                      F.lit(0).cast("bigint")))
    nb = ordered_neighbors(events, [key], order, "_rc", [channel, "ts", "seq"])
    can_match = (F.col("prev").isNotNull()
                 & (F.col(f"prev.{channel}") != F.col(channel))
                 & (F.col("prev.ts") + F.lit(timeout_ms) >= F.col("ts")))
    nb = nb.withColumn("_c", F.coalesce(can_match, F.lit(False)))
    numbered = materialize(ordered_scan(nb, [key], order, "_rc", {"_i": running_count()}))
    restarts = ordered_scan(numbered, [key], order, "_rc",
                            {"_r": Agg("max", F.when(~F.col("_c"), F.col("_i")))})
    pending = ((F.col("_i") - F.col("_r")) % 2) == 0

    # Each record gives at most one outcome: a match (it was not left
    # pending), an expiry (it was left pending and its partner never came in
    # time), or nothing (it was replaced by a newer record of its channel).
    is_app = F.col(channel) == F.lit(first)
    expires = F.col("next").isNull() | (F.col("ts") + F.lit(timeout_ms) < F.col("next.ts"))
    matched = ~pending
    status = (F.when(matched, F.lit("matched"))
              .when(expires & is_app, F.lit("third_party_missing"))
              .when(expires, F.lit("app_missing")))
    app_side = F.when(matched, F.when(is_app, F.struct("seq", "ts")).otherwise(
        F.struct(F.col("prev.seq").alias("seq"), F.col("prev.ts").alias("ts")))) \
        .when(is_app, F.struct("seq", "ts"))
    third_side = F.when(matched, F.when(~is_app, F.struct("seq", "ts")).otherwise(
        F.struct(F.col("prev.seq").alias("seq"), F.col("prev.ts").alias("ts")))) \
        .when(~is_app, F.struct("seq", "ts"))
    decided = F.when(matched, F.greatest(F.col("ts"), F.col("prev.ts"))) \
        .otherwise(F.col("ts") + F.lit(timeout_ms))
    out = restarts.select(F.col(key), status.alias("status"), app_side.alias("_a"),
                          third_side.alias("_t"), decided.alias("decided_at"))
    return out.where(F.col("status").isNotNull()).select(
        key, "status", F.col("_a.seq").alias("app_seq"), F.col("_a.ts").alias("app_ts"),
        F.col("_t.seq").alias("third_party_seq"), F.col("_t.ts").alias("third_party_ts"),
        "decided_at")


def hourly_summary(outcomes: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    """Outcome counts per hour of ``decided_at``."""
    hour = F.col("decided_at") - F.pmod(F.col("decided_at"), F.lit(hour_ms))

    def n(status: str) -> F.Column:
        return F.count(F.when(F.col("status") == status, F.lit(1))).alias(status)

    return (outcomes.groupBy(hour.alias("hour_start"))
            .agg(n("matched"), n("app_missing"), n("third_party_missing")))
