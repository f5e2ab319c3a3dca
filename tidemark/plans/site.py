"""Reports on the site's visitors: visits, checkout funnel, revenue by page and
hourly totals.

One user (a crawler) may make a large share of all views.  Every report first
cuts a user's time line into slots and keeps one row per slot or less, so no
task ever holds all views of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start
from tidemark.operators.scan import ordered_scan, running_max
from tidemark.sources.tables import distinct_records, read_table

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
FUNNEL = ["product", "cart", "checkout", "purchase"]


def _views(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct page views that have all ``columns`` but ``url``."""
    views = read_table(spark, root, "page_views").select("seq", *columns)
    return distinct_records(views.dropna(subset=[c for c in columns if c != "url"]), "page_views")


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(read_table(spark, root, "purchases"), "purchases")


def user_sessions(spark: SparkSession, root: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Each user's visits: views with no pause of more than ``gap_ms`` between.

    Two views in one slot of ``gap_ms`` always belong to the same visit, so only
    slots, not views, are compared with the ones before them.
    """
    at = F.struct("ts", "seq")
    pages = _views(spark, root, "username", "url", "ts") \
        .groupBy("username", bucket_start("ts", gap_ms).alias("slot"), "url") \
        .agg(F.count(F.lit(1)).alias("views"), F.min(at).alias("first"), F.max(at).alias("last"))
    line = Window.partitionBy("username").orderBy("slot")
    slots = pages.groupBy("username", "slot") \
        .agg(F.min("first.ts").alias("start"), F.max("last.ts").alias("end")) \
        .withColumn("before", F.lag("end").over(line)) \
        .withColumn("opens", F.when(F.col("before").isNull()
                                    | (F.col("start") - F.col("before") > gap_ms), F.col("start"))) \
        .select("username", "slot", F.max("opens").over(line).alias("session_start"))
    return pages.join(slots, ["username", "slot"]).groupBy("username", "session_start").agg(
        F.max("last.ts").alias("session_end"), F.sum("views").alias("views"),
        F.countDistinct("url").alias("urls"),
        F.min(F.struct("first", "url"))["url"].alias("entry_url"),
        F.max(F.struct("last", "url"))["url"].alias("exit_url")) \
        .select("username", "session_start", "session_end", "views", "urls", "entry_url", "exit_url")


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users per UTC day who viewed a product, then the cart, then the checkout,
    and then bought.

    A user's earliest way through the steps decides.  It is looked up hour by
    hour, so that a busy user's events are spread over the hours of the day.
    """
    url = F.col("url")
    name = F.when(url.startswith("/product?"), "product").when(url == "/cart", "cart") \
        .when(url == "/checkout", "checkout")
    views = _views(spark, root, "username", "url", "ts").select("username", "ts", name.alias("name"))
    buys = _purchases(spark, root).dropna(subset=["username", "ts"]) \
        .select("username", "ts", F.lit("purchase").alias("name"))
    # Views of other pages only tell that the day has any.
    named = F.col("name").isNotNull()
    events = views.unionByName(buys).select(
        bucket_start("ts", DAY_MS).alias("day_start"), "name",
        *[F.when(named, c).alias(n) for n, c in (
            ("username", F.col("username")), ("hour", bucket_start("ts", HOUR_MS)),
            ("ts", F.col("ts")))]).distinct()
    reached = events.where(F.col("name") == FUNNEL[0]).groupBy("username", "day_start") \
        .agg(F.min("ts").alias("since"))
    steps = [reached.withColumn("step", F.lit(1))]
    for step, name in enumerate(FUNNEL[1:], 2):
        hours = F.sequence(bucket_start("since", HOUR_MS), F.col("day_start") + DAY_MS - HOUR_MS,
                           F.lit(HOUR_MS).cast("bigint"))
        reached = events.where(F.col("name") == name) \
            .join(reached.withColumn("hour", F.explode(hours)), ["username", "day_start", "hour"]) \
            .where(F.col("ts") > F.col("since")) \
            .groupBy("username", "day_start").agg(F.min("ts").alias("since"))
        steps.append(reached.withColumn("step", F.lit(step)))
    users = events.select("day_start").distinct() \
        .select("day_start", F.explode(F.sequence(F.lit(1), F.lit(len(FUNNEL)))).alias("step"),
                F.lit(0).cast("bigint").alias("users"))
    for part in steps:
        users = users.unionByName(part.groupBy("day_start", "step").agg(F.count(F.lit(1)).alias("users")))
    names = F.array(*[F.lit(n) for n in FUNNEL])
    return users.groupBy("day_start", "step").agg(F.sum("users").alias("users")) \
        .select("day_start", "step", F.element_at(names, F.col("step")).alias("name"), "users")


def revenue_by_last_view(spark: SparkSession, root: str, lookback_ms: int = 600_000) -> DataFrame:
    """Purchases and revenue per page, each purchase credited to the page its
    buyer viewed last in the ten minutes before; without one, to a null page."""
    buys = _purchases(spark, root).select("purchase_id", "username", "ts", "amount_cents")
    views = _views(spark, root, "username", "url", "ts").where(F.col("url").isNotNull())
    # At equal times views come first, so that a purchase sees them.
    line = views.select("username", "ts", F.lit(0).alias("kind"), F.col("seq").alias("ref"), "url",
                        F.lit(None).cast("bigint").alias("amount_cents")) \
        .unionByName(buys.where("username is not null").select(
            "username", "ts", F.lit(1).alias("kind"), F.col("purchase_id").alias("ref"),
            F.lit(None).cast("string").alias("url"), "amount_cents"))
    seen = ordered_scan(line, ["username"], ["ts", "kind", "ref"], bucket_start("ts", lookback_ms),
                        {"view": running_max(F.when(F.col("kind") == 0, F.struct("ts", "ref", "url")))})
    credited = seen.where("kind = 1").select(
        F.when(F.col("view.ts") >= F.col("ts") - lookback_ms, F.col("view.url")).alias("url"),
        "amount_cents")
    unknown = buys.where("username is null").select(F.lit(None).cast("string").alias("url"),
                                                    "amount_cents")
    return credited.unionByName(unknown).groupBy("url").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount_cents").alias("revenue_cents"))


def hourly_site_report(spark: SparkSession, root: str) -> DataFrame:
    """Views, visitors, purchases, buyers and revenue of every UTC hour."""
    hour = bucket_start("ts", HOUR_MS).alias("hour_start")
    nothing = F.lit(0).cast("bigint")
    # One row per hour and user first: distinct users are then a plain count.
    views = distinct_records(read_table(spark, root, "page_views").where("ts is not null")
                             .select("seq", "username", "ts"), "page_views") \
        .groupBy(hour, "username").agg(
            F.count(F.lit(1)).alias("views"), nothing.alias("purchases"), nothing.alias("revenue_cents"))
    buys = _purchases(spark, root).where("ts is not null").groupBy(hour, "username").agg(
        nothing.alias("views"), F.count(F.lit(1)).alias("purchases"),
        F.sum("amount_cents").alias("revenue_cents"))
    return views.unionByName(buys).groupBy("hour_start").agg(
        F.sum("views").alias("views"),
        F.count(F.when(F.col("views") > 0, F.col("username"))).alias("users"),
        F.sum("purchases").alias("purchases"),
        F.count(F.when(F.col("purchases") > 0, F.col("username"))).alias("buyers"),
        F.sum("revenue_cents").alias("revenue_cents"))
