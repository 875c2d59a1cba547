"""Whether a variant of the shop makes more visitors buy than the control does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import normalize_text
from shoplake.operators.silver import clean_clickstream

CONTROL = "control"
#: Standard errors on either side of a difference in a 95 % interval.
WIDTH = 1.96


def evaluate_experiment(clicks: DataFrame) -> DataFrame:
    """Visitors, buyers and conversion rate per variant, and the difference to the control.

    `clicks` are silver clicks with `variant`, NULL where a click shows none.  A visitor belongs to
    the variant of their first exposure, whatever they see later, and converts with a purchase
    then or later.  The difference and its interval are NULL for the control or without one.
    """
    visitors = (clicks.where("anonymous_id is not null").groupBy("anonymous_id")
                .agg(F.min(F.when(F.col("variant").isNotNull(), F.struct("event_ts", "event_id", "variant"))).alias("seen"),
                     F.max(F.when(normalize_text("event_type") == "purchase", F.col("event_ts"))).alias("last_purchase"))
                .where("seen is not null"))
    rates = (visitors.groupBy("seen.variant").agg(F.count("*").alias("visitors"), F.count_if(F.col("last_purchase") >= F.col("seen.event_ts")).alias("converted"))
             .withColumn("rate", F.col("converted") / F.col("visitors")))
    # A handful of rows by now: the control's figures are set beside each variant.
    of_control = lambda c: F.max(F.when(F.col("variant") == CONTROL, F.col(c))).over(Window.partitionBy(F.lit(0)))
    rates = rates.withColumns({"r": of_control("rate"), "m": of_control("visitors")})
    difference = F.when(F.col("variant") != CONTROL, F.col("rate") - F.col("r"))
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("visitors") + F.col("r") * (1 - F.col("r")) / F.col("m"))
    return rates.select("variant", "visitors", "converted", "rate", difference.alias("rate_diff"),
                        (difference - WIDTH * error).alias("diff_low"), (difference + WIDTH * error).alias("diff_high"))


def shown_variant(raw_json="raw_json"):
    """The text in the field `experiment` of a click message; NULL if it is missing or no text."""
    value = F.from_json(raw_json, "experiment variant")["experiment"]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def evaluate_experiment_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.sources.raw import bronze_clicks
    clicks = clean_clickstream(bronze_clicks(spark, raw_dir), keep_raw=True)
    return evaluate_experiment(clicks.withColumn("variant", shown_variant()))
