"""The SQL-model branch: order facts, sessions, daily marts, customers and products.

Rounded measures are computed from exact integer totals (cents, microseconds, counts),
so every rounding is a single half-away-from-zero step on the exact value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import (
    band_by_threshold,
    cents,
    completed,
    customer_tier,
    elapsed_days_exact,
    round_quotient,
)
from shoplake.operators.sessions import session_events
from shoplake.operators.staging import staged_clicks, staged_orders, staged_products, staged_users
from shoplake.session import as_date, run_timestamp
from shoplake.sources.tables import write_and_read

DEFAULT_AS_OF = "2024-06-30"
LOOKBACK_DAYS = 3
CUTOFF_FLOOR = "2023-01-01"
_MICROS_PER_MIN = 60_000_000


def _ts(run_ts) -> Column:
    return F.lit(run_timestamp(run_ts)).cast("timestamp")


def order_fulfillment(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged order row with a completed flag and days to delivery."""
    return staged.select(
        "order_id", "user_id", "status", "order_date", "total_amt", "payment_method",
        "item_count", "created_at",
        F.coalesce(completed("status"), F.lit(False)).alias("is_completed"),
        elapsed_days_exact("created_at", "delivered_at").alias("fulfillment_days"), *keep)


def daily_revenue_all_orders(facts: DataFrame, run_ts=None) -> DataFrame:
    """Every order row per order date, with the revenue of non-completed orders apart."""
    agg = (facts.groupBy("order_date")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("total_amt").alias("_gross"),
                F.sum(cents("total_amt")).alias("_cents"),
                F.count("total_amt").alias("_n"),
                F.countDistinct("user_id").alias("unique_customers"),
                F.sum(F.when(~F.col("is_completed"), F.col("total_amt"))).alias("_cancelled")))
    return agg.select(
        "order_date", "order_count",
        F.col("_gross").cast("decimal(15,2)").alias("gross_revenue"),
        round_quotient("_cents", F.col("_n") * 100, 2, 12).cast("decimal(10,2)").alias("avg_order_value"),
        "unique_customers",
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast("decimal(15,2)").alias("cancelled_revenue"),
        _ts(run_ts).alias("updated_at"))


def conversion_funnel_pct(sessions: DataFrame, run_ts=None) -> DataFrame:
    """Staged sessions per date with means and rates as percentages to 2 places."""
    dur = F.unix_micros("session_end") - F.unix_micros("session_start")
    agg = (sessions.groupBy("session_date")
           .agg(F.count(F.lit(1)).alias("total_sessions"),
                F.count_if(F.col("add_to_cart_events") > 0).alias("sessions_with_cart"),
                F.count_if(F.col("converted")).alias("converted_sessions"),
                F.sum(dur).alias("_micros"),
                F.sum("event_count").alias("_events")))
    n = F.col("total_sessions")
    return agg.select(
        "session_date", "total_sessions", "sessions_with_cart", "converted_sessions",
        round_quotient("_micros", n * _MICROS_PER_MIN, 2, 8).alias("avg_session_min"),
        round_quotient("_events", n, 2, 8).alias("avg_events_per_session"),
        round_quotient(F.col("sessions_with_cart") * 100, n, 2, 6).alias("cart_rate_pct"),
        round_quotient(F.col("converted_sessions") * 100, n, 2, 6).alias("conversion_rate_pct"),
        _ts(run_ts).alias("updated_at"))


def _user_activity_parts(users: DataFrame, facts: DataFrame, sessions: DataFrame) -> DataFrame:
    orders = (facts.where(F.col("is_completed"))
              .groupBy("user_id")
              .agg(F.count("order_id").alias("total_orders"),
                   F.sum("total_amt").alias("_value"),
                   F.sum(cents("total_amt")).alias("_cents"),
                   F.count("total_amt").alias("_n"),
                   F.min("created_at").alias("first_order_at"),
                   F.max("created_at").alias("last_order_at")))
    dur = F.unix_micros("session_end") - F.unix_micros("session_start")
    visits = (sessions.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count("session_id").alias("total_sessions"),
                   F.sum(dur).alias("_micros"),
                   F.count(dur).alias("_nsess"),
                   F.avg("session_duration_min").alias("avg_session_min")))
    return (users.select("user_id", "email", "segment", "acquisition_channel", "created_at")
            .join(orders, "user_id", "left")
            .join(visits, "user_id", "left"))


def user_activity(users: DataFrame, facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per staged user: completed-order totals and signed-in session activity.

    Counts and money are 0 where there is none; the mean session length is NULL.
    """
    p = _user_activity_parts(users, facts, sessions)
    return p.select(
        "user_id", "email", "segment", "acquisition_channel", "created_at",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(15,2)").alias("lifetime_value"),
        F.coalesce(F.try_divide(F.col("_value").cast("double"), F.col("_n")), F.lit(0.0)).alias("avg_order_value"),
        "first_order_at", "last_order_at",
        F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
        "avg_session_min")


def customer_dimension(users: DataFrame, facts: DataFrame, sessions: DataFrame,
                       as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Customer mart: rounded activity, a value tier and a recency status as of a date."""
    p = _user_activity_parts(users, facts, sessions)
    day = as_date(as_of)
    active_from = _dt.datetime.combine(day - _dt.timedelta(days=30), _dt.time())
    at_risk_from = _dt.datetime.combine(day - _dt.timedelta(days=90), _dt.time())
    value = F.coalesce(F.col("_value"), F.lit(0))
    last = F.col("last_order_at")
    rfm = (F.when(last.isNull(), "never_purchased")
            .when(last >= F.lit(active_from).cast("timestamp"), "active")
            .when(last >= F.lit(at_risk_from).cast("timestamp"), "at_risk")
            .otherwise("churned"))
    return p.select(
        "user_id", "email", "segment", "acquisition_channel",
        F.col("created_at").alias("customer_since"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        value.cast("decimal(15,2)").alias("lifetime_value"),
        F.coalesce(round_quotient("_cents", F.col("_n") * 100, 2, 10), F.lit(0).cast("decimal(10,2)")).alias("avg_order_value"),
        "first_order_at", "last_order_at",
        F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
        round_quotient("_micros", F.col("_nsess") * _MICROS_PER_MIN, 2, 8).alias("avg_session_min"),
        customer_tier(value).alias("customer_tier"),
        rfm.alias("rfm_status"),
        _ts(run_ts).alias("updated_at"))


# Stock bands: none in stock, fewer than 10, else in stock.  Rating bands: from 4.5
# excellent, from 3.5 good, from 2.5 average, else poor.
RATING_BANDS = [(4.5, "excellent"), (3.5, "good"), (2.5, "average")]


def product_dimension(staged: DataFrame) -> DataFrame:
    """Staged products with a stock status and a rating band."""
    stock = F.col("stock_qty")
    status = (F.when(stock == 0, "out_of_stock").when(stock < 10, "low_stock").otherwise("in_stock"))
    return staged.select(
        "product_id", "sku", "product_name", "category", "subcategory", "brand", "price",
        "discount_pct", "final_price", "stock_qty", "rating", "review_count", "is_active",
        status.alias("stock_status"),
        band_by_threshold(F.col("rating"), RATING_BANDS, "poor").alias("rating_band"),
        "created_at", "updated_at")


def orphan_orders(staged_orders_df: DataFrame, staged_users_df: DataFrame) -> DataFrame:
    """Staged order rows whose user id matches no staged user."""
    return (staged_orders_df.select("order_id", "user_id")
            .join(staged_users_df.select("user_id"), "user_id", "left_anti")
            .select("order_id", "user_id"))


def negative_revenue_days(mart: DataFrame) -> DataFrame:
    """Days of the revenue mart with negative gross revenue; the test passes when empty."""
    return mart.where(F.col("gross_revenue") < 0).select("order_date", "gross_revenue")


def lookback_cutoff(target: DataFrame, date_col: str, days: int = LOOKBACK_DAYS,
                    floor: str = CUTOFF_FLOOR) -> DataFrame:
    """One row: the latest non-NULL date minus the lookback, or the floor date."""
    return target.agg(
        F.coalesce(F.date_sub(F.max(date_col), days), F.lit(floor).cast("date")).alias("cutoff_date"))


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from start to end inclusive with calendar attributes."""
    from shoplake.functions import calendar_parts
    days = spark.range(1).select(F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date_day"))
    return days.select("date_day", *calendar_parts("date_day"))


# Jobs --------------------------------------------------------------------------------


def facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_fulfillment(staged_orders(spark, raw_dir))


def staged_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_events(staged_clicks(spark, raw_dir))


def stage_clickstream_job(spark, raw_dir):
    return staged_clicks(spark, raw_dir)


def stage_orders_job(spark, raw_dir):
    return staged_orders(spark, raw_dir)


def stage_users_job(spark, raw_dir):
    return staged_users(spark, raw_dir)


def stage_products_job(spark, raw_dir):
    return staged_products(spark, raw_dir)


def order_fulfillment_job(spark, raw_dir):
    return facts(spark, raw_dir)


def session_events_job(spark, raw_dir):
    return staged_sessions(spark, raw_dir)


def daily_revenue_all_orders_job(spark, raw_dir, run_ts=None, lake=None):
    """Write the revenue mart, one row per order date, and return it."""
    from shoplake.plans.lake import Lake
    path = Lake.of(spark, lake, "revenue_mart").path("marts", "daily_revenue")
    return write_and_read(daily_revenue_all_orders(facts(spark, raw_dir), run_ts), path)


def conversion_funnel_pct_job(spark, raw_dir, run_ts=None, lake=None):
    """Write the funnel mart, one row per session date, and return it."""
    from shoplake.plans.lake import Lake
    path = Lake.of(spark, lake, "funnel_mart").path("marts", "conversion_funnel")
    return write_and_read(conversion_funnel_pct(staged_sessions(spark, raw_dir), run_ts), path)


def user_activity_job(spark, raw_dir):
    return user_activity(staged_users(spark, raw_dir), facts(spark, raw_dir),
                         staged_sessions(spark, raw_dir))


def customer_dimension_job(spark, raw_dir, as_of=DEFAULT_AS_OF, run_ts=None):
    return customer_dimension(staged_users(spark, raw_dir), facts(spark, raw_dir),
                              staged_sessions(spark, raw_dir), as_of, run_ts)


def product_dimension_job(spark, raw_dir):
    return product_dimension(staged_products(spark, raw_dir))


def orphan_orders_job(spark, raw_dir):
    return orphan_orders(staged_orders(spark, raw_dir), staged_users(spark, raw_dir))


def negative_revenue_days_job(spark, raw_dir):
    return negative_revenue_days(daily_revenue_all_orders(facts(spark, raw_dir)))


def lookback_cutoff_job(spark, raw_dir, days=LOOKBACK_DAYS):
    return lookback_cutoff(daily_revenue_all_orders(facts(spark, raw_dir)), "order_date", days)


def date_dimension_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar over the months that the staged orders span."""
    bounds = staged_orders(spark, raw_dir).agg(F.min("order_date"), F.max("order_date")).first()
    if bounds[0] is None:
        return calendar(spark, CUTOFF_FLOOR, CUTOFF_FLOOR).limit(0)
    start = bounds[0].replace(day=1)
    end = (bounds[1].replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    return calendar(spark, start, end)
