"""Bronze to silver: de-duplicated, validated and typed clicks, orders and users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import normalize_text, parse_timestamp
from shoplake.plans.lake import Lake
from shoplake.schemas import USER_COLUMNS
from shoplake.sources.raw import bronze_clicks, bronze_orders, read_raw
from shoplake.sources.tables import write_and_read

SILVER_CLICK_COLUMNS = ["msg_offset", "topic_partition", "kafka_timestamp", "event_id",
                        "session_id", "user_id", "anonymous_id", "event_type", "page_type",
                        "url", "referrer", "device", "browser", "os", "ip_address", "timestamp",
                        "properties", "ingested_at", "event_ts", "date_partition"]
SILVER_ORDER_COLUMNS = ["kafka_timestamp", "order_id", "user_id", "status", "items",
                        "item_count", "subtotal", "shipping_cost", "tax_amt", "total_amt",
                        "payment_method", "created_at", "updated_at", "carrier",
                        "tracking_number", "shipped_at", "delivered_at", "ingested_at",
                        "date_partition"]
ORDER_TIMES = ["created_at", "updated_at", "shipped_at", "delivered_at"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in the given order (newest first, say).

    Planned as a window with a group limit of one, so each map task already drops the
    losing copies before the shuffle.  Rows with a NULL key form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key."""
    return df.dropDuplicates(list(keys))


def first_delivery() -> list[Column]:
    """Order in which the first message of an event id is the one to keep."""
    return [F.col("topic_partition").asc(), F.col("msg_offset").asc()]


def newest_version() -> list[Column]:
    """Order in which the first message of an order id is its newest version.

    That is the latest parsed updated_at (a NULL or unparsable time ranks last), then the
    later broker time.
    """
    return [parse_timestamp("updated_at").desc_nulls_last(), F.col("kafka_timestamp").desc_nulls_last()]


def usable_click() -> Column:
    return F.col("event_type").isNotNull() & parse_timestamp("timestamp").isNotNull()


def usable_order() -> Column:
    return F.col("user_id").isNotNull() & (F.col("total_amt") > 0)


def clean_clickstream(bronze: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Silver clicks: the first delivery of each event id, with a parsed event time.

    The survivor of an event id is its lowest (partition, offset).  Events without id,
    type or a parsable time are then dropped.  Device is trimmed and lower-cased,
    browser and OS trimmed; other text stays as sent.
    """
    first = latest_per_key(bronze.where(F.col("event_id").isNotNull()), ["event_id"], first_delivery())
    out = (first.where(usable_click())
           .withColumn("event_ts", parse_timestamp("timestamp"))
           .withColumn("device", normalize_text("device"))
           .withColumn("browser", F.trim("browser"))
           .withColumn("os", F.trim("os"))
           .withColumn("user_id", F.col("user_id").cast("bigint"))
           .withColumn("date_partition", F.to_date("event_ts")))
    return out.select(*SILVER_CLICK_COLUMNS, *(["raw_json"] if keep_raw else []))


def newest_order_versions(bronze: DataFrame) -> DataFrame:
    """The newest version of each order id, before any validation; all bronze columns unchanged."""
    return latest_per_key(bronze.where(F.col("order_id").isNotNull()), ["order_id"], newest_version())


def clean_orders(bronze: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Silver orders: the newest version of each order, if it is valid.

    An invalid newest version (no user, or a total that is not positive) removes the
    order.  Times are parsed (a bad one becomes NULL and the row stays), the status is
    trimmed and lower-cased and the table is partitioned by creation date.
    """
    newest = newest_order_versions(bronze)
    out = newest.where(usable_order())
    for c in ORDER_TIMES:
        out = out.withColumn(c, parse_timestamp(c))
    out = (out.withColumn("status", normalize_text("status"))
              .withColumn("date_partition", F.to_date("created_at")))
    return out.select(*SILVER_ORDER_COLUMNS, *(["raw_json"] if keep_raw else []))


def clean_users(extract: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """One extract of users cleaned for the silver upsert.

    One row per user id; users without id or e-mail are dropped; e-mail, segment and
    channel are trimmed and lower-cased.
    """
    out = (dedup_by_key(extract, ["user_id"])
           .where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
           .withColumn("email", normalize_text("email"))
           .withColumn("segment", normalize_text("segment"))
           .withColumn("acquisition_channel", normalize_text("acquisition_channel")))
    if ingested_at is not None:
        out = out.withColumn("ingested_at", ingested_at)
    return out.select(*USER_COLUMNS, "extracted_at", "ingested_at")


def silver_users_from_extracts(records: DataFrame) -> DataFrame:
    """The silver user table after upserting every extract in order, in one pass.

    Each extract run reads the user table as of that extract, cleans it and upserts it,
    with run time = extract time.  The outcome per user is the latest row that has an
    e-mail; it was last written by the latest run whose view of the user still showed
    that row, that is the last extract before the user's next row (or the last extract
    of all).  This computes that result directly, without replaying the runs.
    """
    # One shuffle by user serves both the de-duplication and the per-user windows.
    rows = (records.where(F.col("user_id").isNotNull()).repartition("user_id")
            .dropDuplicates(["user_id", "extracted_at"]))
    by_user = Window.partitionBy("user_id").orderBy("extracted_at")
    rows = rows.withColumn("_next", F.lead("extracted_at").over(by_user))
    usable = latest_per_key(rows.where(F.col("email").isNotNull()), ["user_id"],
                            [F.col("extracted_at").desc()])
    # The extract runs: one per distinct extract time, a short list, read as a scalar.
    runs = records.select(F.sort_array(F.collect_set("extracted_at"))).scalar()
    usable = usable.withColumn("_runs", runs)
    last_run = F.when(F.col("_next").isNull(), F.array_max("_runs")).otherwise(
        F.array_max(F.filter("_runs", lambda t: t < F.col("_next"))))
    return clean_users(usable.withColumn("ingested_at", last_run).drop("_next", "_runs"))


# Jobs --------------------------------------------------------------------------------


def silver_clickstream(spark: SparkSession, raw_dir: str, lake=None, run_ts=None) -> DataFrame:
    """Clean the bronze clicks and overwrite the silver click table by event date."""
    lake = Lake.of(spark, lake, "silver_clickstream")
    df = clean_clickstream(bronze_clicks(spark, raw_dir, run_ts))
    return write_and_read(df, lake.path("silver", "clickstream"), partition_by="date_partition")


def silver_orders(spark: SparkSession, raw_dir: str, lake=None, run_ts=None) -> DataFrame:
    """Clean the bronze orders and overwrite the silver order table by creation date."""
    lake = Lake.of(spark, lake, "silver_orders")
    df = clean_orders(bronze_orders(spark, raw_dir, run_ts))
    return write_and_read(df, lake.path("silver", "orders"), partition_by="date_partition")


def latest_order_versions(spark: SparkSession, raw_dir: str, run_ts=None) -> DataFrame:
    """The newest bronze version of each order id."""
    return newest_order_versions(bronze_orders(spark, raw_dir, run_ts))


def silver_users(spark: SparkSession, raw_dir: str, lake=None) -> DataFrame:
    """The silver user table after every extract has been cleaned and upserted."""
    lake = Lake.of(spark, lake, "silver_users")
    from shoplake.plans.incremental import upsert_into_table
    df = silver_users_from_extracts(read_raw(spark, raw_dir, "user_records"))
    return upsert_into_table(spark, df, lake.path("silver", "users"), ["user_id"])

