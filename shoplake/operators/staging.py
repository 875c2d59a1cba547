"""Staged tables for the SQL models: typed and normalised bronze rows, repeats kept.

Unlike silver, staging does not de-duplicate: every redelivered click and every order
version stays, and the data tests report them.  Money becomes decimal, rounded half
away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import normalize_text, parse_timestamp, valid_email
from shoplake.sources.raw import (
    bronze_clicks,
    bronze_orders,
    product_table_as_of,
    read_raw,
    user_table_as_of,
)


def stage_clickstream(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clicks with id, session and a parsable time; type, page and device normalised."""
    return (bronze
            .withColumn("event_ts", parse_timestamp("timestamp"))
            .where(F.col("event_id").isNotNull() & F.col("session_id").isNotNull()
                   & F.col("timestamp").isNotNull() & F.col("event_ts").isNotNull())
            .select("event_id", "session_id", F.col("user_id").cast("bigint").alias("user_id"),
                    "anonymous_id",
                    normalize_text("event_type").alias("event_type"),
                    normalize_text("page_type").alias("page_type"),
                    "url", "referrer",
                    normalize_text("device").alias("device"),
                    "browser", "os", "event_ts", *keep))


def stage_orders(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders with ids and a positive total; every version kept, money as decimal.

    `keep` names extra bronze columns to carry through, such as the broker time.
    """
    return (bronze
            .where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()
                   & (F.col("total_amt") > 0))
            .select("order_id", "user_id",
                    normalize_text("status").alias("status"),
                    "item_count",
                    F.col("subtotal").cast("decimal(12,2)").alias("subtotal"),
                    F.col("shipping_cost").cast("decimal(10,2)").alias("shipping_cost"),
                    F.col("tax_amt").cast("decimal(10,2)").alias("tax_amt"),
                    F.col("total_amt").cast("decimal(12,2)").alias("total_amt"),
                    normalize_text("payment_method").alias("payment_method"),
                    "carrier", "tracking_number",
                    parse_timestamp("created_at").alias("created_at"),
                    parse_timestamp("updated_at").alias("updated_at"),
                    parse_timestamp("shipped_at").alias("shipped_at"),
                    parse_timestamp("delivered_at").alias("delivered_at"), *keep)
            .withColumn("order_date", F.to_date("created_at")))


def stage_users(bronze_users: DataFrame) -> DataFrame:
    """Users whose stored e-mail has a valid shape, before any trimming."""
    return (bronze_users
            .where(F.col("user_id").isNotNull() & F.coalesce(valid_email("email"), F.lit(False)))
            .select("user_id",
                    normalize_text("email").alias("email"),
                    "username", "first_name", "last_name", "phone", "is_active",
                    normalize_text("segment").alias("segment"),
                    normalize_text("acquisition_channel").alias("acquisition_channel"),
                    F.col("created_at").cast("timestamp").alias("created_at"),
                    F.col("updated_at").cast("timestamp").alias("updated_at")))


def stage_products(bronze_products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Priced products; name renamed, category and subcategory normalised.

    `keep` names extra input columns to carry through, such as the snapshot time.
    """
    return (bronze_products
            .where(F.col("product_id").isNotNull() & (F.col("price") > 0))
            .select("product_id", "sku", F.col("name").alias("product_name"),
                    normalize_text("category").alias("category"),
                    normalize_text("subcategory").alias("subcategory"),
                    "brand",
                    F.col("price").cast("decimal(10,2)").alias("price"),
                    F.col("discount_pct").cast("decimal(5,4)").alias("discount_pct"),
                    F.col("final_price").cast("decimal(10,2)").alias("final_price"),
                    "stock_qty",
                    F.col("rating").cast("decimal(3,1)").alias("rating"),
                    "review_count", "is_active",
                    F.col("created_at").cast("timestamp").alias("created_at"),
                    F.col("updated_at").cast("timestamp").alias("updated_at"), *keep))


# Readers of the staged tables from the raw inputs ------------------------------------


def staged_clicks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_clickstream(bronze_clicks(spark, raw_dir))


def staged_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_orders(bronze_orders(spark, raw_dir))


def staged_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_users(user_table_as_of(read_raw(spark, raw_dir, "user_records")))


def staged_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_products(product_table_as_of(read_raw(spark, raw_dir, "product_records")))
