"""The raw inputs of the lake and their bronze form.

Click and order messages arrive as broker envelopes (partition, offset, key, JSON text,
broker time).  Decoding turns them into the bronze tables; the same functions serve the
batch reader here and the streaming reader in :mod:`shoplake.streaming.ingest`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplake.functions import parse_timestamp
from shoplake.schemas import (
    BRONZE_CLICK_COLUMNS,
    BRONZE_ORDER_COLUMNS,
    CLICK_FIELDS,
    CLICK_PAYLOAD,
    ORDER_FIELDS,
    ORDER_PAYLOAD,
    PRODUCT_COLUMNS,
    USER_COLUMNS,
)
from shoplake.session import configure, run_timestamp

RAW_TABLES = ("click_feed", "order_feed", "user_records", "product_records", "landing_files",
              "country_codes")


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table stored as `<raw_dir>/<name>.parquet`."""
    configure(spark)
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def _audit(ts: _dt.datetime | Column | None) -> Column:
    if isinstance(ts, Column):
        return ts
    return F.lit(run_timestamp(ts)).cast("timestamp")


def decode_payload(value: Column, schema: T.StructType) -> Column:
    """A JSON object as a struct; a field whose value has another JSON type is NULL alone.

    Spark's reader turns any value of a text field into text.  Messages that seem to hold a
    number, object, array or boolean there are few; only they are read again with typed values.
    """
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    suspect = value.rlike(rf'"({"|".join(texts)})"\s*:\s*[^"\sn]')
    typed = F.from_json(value, T.StructType([T.StructField(name, T.VariantType()) for name in texts]))
    payload = F.from_json(value, schema)
    strict = F.struct(*[
        F.when(F.schema_of_variant(typed[f.name]) == "STRING", payload[f.name]).alias(f.name) if f.name in texts
        else payload[f.name].alias(f.name) for f in schema])
    return F.when(suspect, strict).otherwise(payload)


def decode_clicks(feed: DataFrame, ingested_at=None) -> DataFrame:
    """Broker click envelopes to the bronze click table.

    A value that is not a JSON object leaves all payload fields NULL but keeps the row;
    a mistyped field is NULL alone.  date_partition is the UTC date of the broker time.
    """
    payload = decode_payload(F.col("value"), CLICK_PAYLOAD)
    out = feed.select(
        F.col("value").alias("raw_json"),
        F.col("msg_offset"),
        F.col("topic_partition"),
        F.col("broker_ts").cast("timestamp").alias("kafka_timestamp"),
        payload.alias("_p"),
    )
    return out.select(
        "raw_json", "msg_offset", "topic_partition", "kafka_timestamp",
        *[F.col(f"_p.{f}").alias(f) for f in CLICK_FIELDS],
        _audit(ingested_at).alias("ingested_at"),
        F.to_date("kafka_timestamp").alias("date_partition"),
    ).select(*BRONZE_CLICK_COLUMNS)


def decode_orders(feed: DataFrame, ingested_at=None) -> DataFrame:
    """Broker order envelopes to the bronze order table.

    Offsets and partitions are not kept; fields outside the wire schema (such as the
    shipping address) survive only in raw_json.  date_partition is the date of the
    payload's creation time, NULL when it does not parse.
    """
    payload = decode_payload(F.col("value"), ORDER_PAYLOAD)
    out = feed.select(
        F.col("value").alias("raw_json"),
        F.col("broker_ts").cast("timestamp").alias("kafka_timestamp"),
        payload.alias("_p"),
    )
    return out.select(
        "raw_json", "kafka_timestamp",
        *[F.col(f"_p.{f}").alias(f) for f in ORDER_FIELDS],
        _audit(ingested_at).alias("ingested_at"),
        F.to_date(parse_timestamp(F.col("_p.created_at"))).alias("date_partition"),
    ).select(*BRONZE_ORDER_COLUMNS)


def bronze_clicks(spark: SparkSession, raw_dir: str, run_ts=None) -> DataFrame:
    return decode_clicks(read_raw(spark, raw_dir, "click_feed"), run_ts)


def bronze_orders(spark: SparkSession, raw_dir: str, run_ts=None) -> DataFrame:
    return decode_orders(read_raw(spark, raw_dir, "order_feed"), run_ts)


def user_table_as_of(records: DataFrame, as_of=None) -> DataFrame:
    """The operational user table as of one extract.

    `records` are delta extracts: each holds the users created or changed since the one
    before.  The table as of extract E holds, per user, the row of the latest extract
    not after E.  Rows repeated within one extract are identical, so any of them wins.
    """
    rows = records
    if as_of is not None:
        rows = rows.where(F.col("extracted_at") <= F.lit(run_timestamp(as_of)).cast("timestamp"))
    w = Window.partitionBy("user_id").orderBy(F.col("extracted_at").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
            .select(*USER_COLUMNS, "extracted_at"))


def product_table_as_of(records: DataFrame, as_of=None) -> DataFrame:
    """The operational product table as of one monthly snapshot (default the latest)."""
    if as_of is None:
        latest = records.select(F.max("extracted_at")).scalar()
    else:
        latest = F.lit(run_timestamp(as_of)).cast("timestamp")
    return records.where(F.col("extracted_at") == latest).select(*PRODUCT_COLUMNS, "extracted_at")


def extract_times(records: DataFrame) -> DataFrame:
    """The distinct extract runs of a table of extracts, oldest first."""
    return records.select("extracted_at").distinct().orderBy("extracted_at")
