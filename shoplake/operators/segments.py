"""Segments of buyers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import completed
from shoplake.plans.lake import Lake
from shoplake.sources.tables import write_and_read

#: Starts of the clustering, of which the tightest result is taken.
STARTS = 6
MEASURES = ("orders", "revenue", "days_since")


def buyer_measures(silver_orders: DataFrame) -> DataFrame:
    """(user_id, orders, revenue, days_since) of every user with a dated completed order."""
    done = silver_orders.where(completed("status") & F.col("created_at").isNotNull())
    buyers = done.groupBy("user_id").agg(F.count("*").alias("orders"), F.sum(F.col("total_amt").cast("decimal(24,6)")).cast("double").alias("revenue"),
                                         F.max(F.to_date("created_at")).alias("last"))
    latest = done.select(F.max(F.to_date("created_at"))).scalar()
    return buyers.select("user_id", "orders", "revenue", F.datediff(latest, "last").alias("days_since"))


def segment_customers(buyers: DataFrame, k: int = 5) -> DataFrame:
    """`buyers` with `segment`, from 1 for the segment with the highest mean revenue.

    Users are clustered by the logarithms of the three measures, each scaled by its spread.  Equal
    users share a segment; with fewer than `k` different ones each is a segment.  `buyers` is read
    several times and should be a stored table.
    """
    scale = buyers.select(*[f(F.log1p(m)).alias(f"{m}_{n}") for m in MEASURES for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    if scale["orders_mean"] is None:
        return buyers.withColumn("segment", F.lit(None).cast("int"))
    place = [(F.log1p(m) - scale[f"{m}_mean"]) / scale[f"{m}_spread"] if scale[f"{m}_spread"] > 1e-12 else F.lit(0.0) for m in MEASURES]
    points = buyers.withColumn("position", F.array(*place))
    places = points.select("position").distinct()
    if places.limit(k + 1).count() <= k:
        found = points.join(places.withColumn("cluster", F.row_number().over(Window.orderBy("position"))), "position")
    else:
        vectors = points.withColumn("features", array_to_vector("position")).persist()
        models = [KMeans(k=k, seed=seed, maxIter=60, tol=1e-5, predictionCol="cluster").fit(vectors) for seed in range(STARTS)]
        found = min(models, key=lambda m: m.summary.trainingCost).transform(vectors)
        vectors.unpersist()
    order = found.groupBy("cluster").agg(F.avg("revenue").alias("mean"))
    order = order.select("cluster", F.row_number().over(Window.orderBy(F.col("mean").desc(), "cluster")).alias("segment"))
    return found.join(order, "cluster").select(*buyers.columns, "segment")


def segment_customers_job(spark: SparkSession, raw_dir: str, k: int = 5, lake=None) -> DataFrame:
    from shoplake.operators.gold import _silver_orders
    buyers = write_and_read(buyer_measures(_silver_orders(spark, raw_dir)), Lake.of(spark, lake, "segments").path("gold", "buyers"))
    return segment_customers(buyers, k)
