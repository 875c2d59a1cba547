"""The shop visit that each completed order is credited to.

An order's touch is the user's latest click before it.  Clicks and orders are ordered together
within a user's day; days hand their last click on through one summary row each.  So no order
meets all clicks of its user, and a very busy account is worked on day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import completed

LOOKBACK_DAYS = 30


def latest_touch(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """(order_id, touch) for orders with an earlier click of the same user, however long before.

    `orders` has order_id, user_id and created_at, `clicks` user_id, event_id, event_ts,
    session_id and device.  Of clicks at one time the lowest event_id counts.
    """
    # The smallest of these is the latest click, then the lowest id.
    newest = F.struct((-F.unix_micros("event_ts")).alias("before"), "event_id", "session_id", "device", F.col("event_ts").alias("touch_ts"))
    day = lambda c: F.to_date(c).alias("day")
    touches = clicks.select("user_id", day("event_ts"), F.unix_micros("event_ts").alias("at"), newest.alias("click"), F.lit(None).cast("string").alias("order_id"))
    placed = orders.select("user_id", day("created_at"), F.unix_micros("created_at").alias("at"), F.lit(None).cast(touches.schema["click"].dataType).alias("click"), "order_id")
    rows = touches.union(placed)
    so_far = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = rows.withColumn("touch", F.min("click").over(so_far)).where("order_id is not null").select("user_id", "day", "order_id", "touch")
    days = rows.groupBy("user_id", "day").agg(F.min("click").alias("click"), F.count("order_id").alias("orders"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = days.withColumn("earlier", F.min("click").over(earlier)).where("orders > 0").select("user_id", "day", "earlier")
    return (same_day.join(handed_on, ["user_id", "day"])
            .select("order_id", F.coalesce("touch", "earlier").alias("touch")).where("touch is not null"))


def order_attribution(silver_orders: DataFrame, silver_clicks: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each completed order with session, device and time of its touch and the page that led to the visit.

    A click more than `lookback_days` before the order is no touch.  Orders without a touch, or
    without a creation time, stay with NULLs.
    """
    orders = silver_orders.where(completed("status")).select("order_id", "user_id", "created_at", "total_amt")
    clicks = silver_clicks.where("user_id is not null and session_id is not null")
    found = latest_touch(orders.where("created_at is not null"), clicks).select("order_id", "touch.*")
    found = found.join(orders.select("order_id", "created_at"), "order_id").where(
        F.unix_micros("created_at") - F.unix_micros("touch_ts") <= lookback_days * 86_400_000_000)
    landing = (silver_clicks.where("session_id is not null and referrer is not null").groupBy("session_id")
               .agg(F.min(F.struct("event_ts", "event_id", "referrer")).alias("first")))
    found = found.join(landing, "session_id", "left").select("order_id", "session_id", "device", "touch_ts", F.col("first.referrer").alias("landing_referrer"))
    return orders.join(found, "order_id", "left").select(
        "order_id", "user_id", "created_at", "total_amt", "session_id", "device", "touch_ts", "landing_referrer")


def order_attribution_job(spark: SparkSession, raw_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    from shoplake.operators.gold import _silver_orders
    from shoplake.operators.sessions import _silver_clicks
    return order_attribution(_silver_orders(spark, raw_dir), _silver_clicks(spark, raw_dir), lookback_days)
