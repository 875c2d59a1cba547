"""Silver to gold: daily completed revenue, the daily funnel and customer value.

Money arrives as doubles.  Sums are taken over exact decimals and only the totals are
turned back into doubles, so a result does not depend on the order in which rows
reach the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import completed, customer_tier, safe_divide
from shoplake.plans.lake import Lake
from shoplake.schemas import USER_COLUMNS
from shoplake.session import run_timestamp
from shoplake.sources.tables import write_and_read

# Wide enough for any amount the order system emits, with six places.
_EXACT = "decimal(24,6)"


def exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(_EXACT))


def _ts(run_ts) -> Column:
    return F.lit(run_timestamp(run_ts)).cast("timestamp")


def daily_revenue(silver_orders: DataFrame, run_ts=None) -> DataFrame:
    """Completed orders per creation date: counts, money totals, mean and customers."""
    done = silver_orders.where(completed("status"))
    agg = (done.groupBy(F.to_date("created_at").alias("order_date"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                exact_sum("total_amt").alias("_gross"),
                exact_sum("subtotal").alias("_sub"),
                exact_sum("tax_amt").alias("_tax"),
                exact_sum("shipping_cost").alias("_ship"),
                F.count("total_amt").alias("_n_total"),
                F.countDistinct("user_id").alias("unique_customers")))
    return agg.select(
        "order_date", "order_count",
        F.col("_gross").cast("double").alias("gross_revenue"),
        F.col("_sub").cast("double").alias("subtotal_revenue"),
        F.col("_tax").cast("double").alias("total_tax"),
        F.col("_ship").cast("double").alias("total_shipping"),
        (F.col("_gross").cast("double") / F.col("_n_total")).alias("avg_order_value"),
        "unique_customers",
        _ts(run_ts).alias("processed_at"))


def conversion_funnel(sessions: DataFrame, run_ts=None) -> DataFrame:
    """Sessions per date: cart and converted sessions, mean length and events, rates.

    The denominator counts sessions with an id while the numerators count every row,
    so a rate can exceed 1.  A purchase needs no cart event.
    """
    agg = (sessions.groupBy("date_partition")
           .agg(F.count("session_id").alias("total_sessions"),
                F.count_if(F.col("add_to_cart_count") > 0).alias("sessions_with_cart"),
                F.count_if(F.col("converted")).alias("converted_sessions"),
                F.avg("session_duration_min").alias("avg_session_min"),
                F.avg("event_count").alias("avg_events_per_session")))
    return agg.select(
        "date_partition", "total_sessions", "sessions_with_cart", "converted_sessions",
        "avg_session_min", "avg_events_per_session",
        safe_divide("sessions_with_cart", "total_sessions").alias("cart_rate"),
        safe_divide("converted_sessions", "total_sessions").alias("conversion_rate"),
        _ts(run_ts).alias("processed_at"))


def customer_lifetime_value(users: DataFrame, silver_orders: DataFrame, run_ts=None) -> DataFrame:
    """Every silver user with the value of their completed orders and a tier.

    Orders are aggregated per user before the join, so the join sees one row per user
    on both sides whatever the order volume of a single account.
    """
    per_user = (silver_orders.where(completed("status"))
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_orders"),
                     exact_sum("total_amt").alias("_value"),
                     F.count("total_amt").alias("_n_total"),
                     F.min("created_at").alias("first_order_at"),
                     F.max("created_at").alias("last_order_at")))
    joined = users.join(per_user, "user_id", "left")
    value = F.coalesce(F.col("_value").cast("double"), F.lit(0.0))
    return joined.select(
        *USER_COLUMNS, "extracted_at", "ingested_at",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("lifetime_orders"),
        value.alias("lifetime_value"),
        F.try_divide(F.col("_value").cast("double"), F.col("_n_total")).alias("avg_order_value"),
        "first_order_at", "last_order_at",
        customer_tier(value).alias("customer_tier"),
        _ts(run_ts).alias("processed_at"))


# Jobs --------------------------------------------------------------------------------


def _silver_orders(spark, raw_dir, run_ts=None):
    from shoplake.operators.silver import clean_orders
    from shoplake.sources.raw import bronze_orders
    return clean_orders(bronze_orders(spark, raw_dir, run_ts))


def gold_daily_revenue(spark: SparkSession, raw_dir: str, lake=None, run_ts=None) -> DataFrame:
    """Overwrite the gold daily revenue table, partitioned by order date."""
    lake = Lake.of(spark, lake, "gold_daily_revenue")
    df = daily_revenue(_silver_orders(spark, raw_dir, run_ts), run_ts)
    return write_and_read(df, lake.path("gold", "daily_revenue"), partition_by="order_date")


def gold_conversion_funnel(spark: SparkSession, raw_dir: str, lake=None, run_ts=None) -> DataFrame:
    """Overwrite the gold funnel table, partitioned by session date."""
    from shoplake.operators.sessions import _silver_clicks, session_rollup
    lake = Lake.of(spark, lake, "gold_conversion_funnel")
    df = conversion_funnel(session_rollup(_silver_clicks(spark, raw_dir, run_ts)), run_ts)
    return write_and_read(df, lake.path("gold", "conversion_funnel"), partition_by="date_partition")


def gold_customers(spark: SparkSession, raw_dir: str, lake=None, run_ts=None) -> DataFrame:
    """Overwrite the gold customers table."""
    from shoplake.operators.silver import silver_users_from_extracts
    from shoplake.sources.raw import read_raw
    lake = Lake.of(spark, lake, "gold_customers")
    users = silver_users_from_extracts(read_raw(spark, raw_dir, "user_records"))
    df = customer_lifetime_value(users, _silver_orders(spark, raw_dir, run_ts), run_ts)
    return write_and_read(df, lake.path("gold", "customers"))
