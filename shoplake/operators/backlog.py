"""Open orders at the end of each day, counted from the changes between order versions.

An order that enters a status adds one on that day and takes one away on the day it leaves.
Running sums over the days then give the state of every evening without an order ever being
copied to the days that it stays open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import normalize_text, parse_timestamp
from shoplake.operators.silver import latest_per_key

OPEN_STATUSES = ("pending", "confirmed", "shipped")


def order_backlog(bronze_orders: DataFrame) -> DataFrame:
    """Orders and money in each open status at the end of each day on which any order was updated.

    The state of an order is its newest version so far, by update time and then broker time.  A
    version without a user or a positive total takes the order out until a valid one follows.
    """
    versions = (bronze_orders.withColumn("updated_ts", parse_timestamp("updated_at")).where("updated_ts is not null")
                .select("order_id", "updated_ts", "kafka_timestamp", "user_id", "total_amt", "status", F.to_date("updated_ts").alias("day")))
    counts = F.col("user_id").isNotNull() & (F.col("total_amt") > 0) & normalize_text("status").isin(*OPEN_STATUSES)
    evening = latest_per_key(versions.where("order_id is not null"), ["order_id", "day"],
                             [F.col("updated_ts").desc(), F.col("kafka_timestamp").desc_nulls_last()])
    state = F.when(counts, F.struct(normalize_text("status").alias("status"), F.col("total_amt").cast("decimal(24,6)").alias("value")))
    evening = evening.select("order_id", "day", state.alias("new"))
    evening = evening.withColumn("old", F.lag("new").over(Window.partitionBy("order_id").orderBy("day")))
    change = lambda c, sign: F.struct(F.col(f"{c}.status").alias("status"), F.lit(sign).alias("orders"), (F.col(f"{c}.value") * sign).cast("decimal(26,6)").alias("value"))
    changes = (evening.select("day", F.explode(F.array(change("new", 1), change("old", -1))).alias("c")).where("c.status is not null")
               .groupBy("day", "c.status").agg(F.sum("c.orders").alias("orders"), F.sum("c.value").alias("value")))
    days = versions.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, OPEN_STATUSES))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day")
    return (days.join(changes, ["day", "status"], "left")
            .select("day", "status", F.sum("orders").over(so_far).alias("orders"), F.sum("value").over(so_far).cast("double").alias("value"))
            .where("orders > 0"))


def order_backlog_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.sources.raw import bronze_orders
    return order_backlog(bronze_orders(spark, raw_dir))
