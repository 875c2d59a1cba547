"""How likely each buyer is to order again soon.

A logistic regression learns from earlier dates, at which what buyers did next is already known, how
the pace of their orders, their number and the time since the last one foretell another order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import completed
from shoplake.plans.lake import Lake
from shoplake.session import as_date
from shoplake.sources.tables import write_and_read

CUTOFF = _dt.date(2024, 6, 1)
HORIZON_DAYS = 30
#: Number of earlier dates, one horizon apart, that the model learns from.
EARLIER_DATES = 2


def buyer_histories(silver_orders: DataFrame, dates: list[_dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """(user_id, as_of, measures, ordered_again) of every buyer and date with an order before it.

    `measures` come from completed orders before the date only; `ordered_again` tells whether one
    follows within `horizon` days, the date itself being the first.
    """
    day = F.to_date("created_at")

    def history(date: _dt.date):
        before = F.when(day < F.lit(date), day)
        after = day.between(F.lit(date), F.lit(date + _dt.timedelta(days=horizon - 1)))
        return F.struct(F.lit(date).alias("as_of"), F.count(before).alias("orders"), F.datediff(F.lit(date), F.min(before)).alias("first"),
                        F.datediff(F.lit(date), F.max(before)).alias("last"), F.max(after).alias("ordered_again"))

    buyers = (silver_orders.where(completed("status") & day.isNotNull()).groupBy("user_id")
              .agg(F.array(*map(history, dates)).alias("h")).select("user_id", F.inline("h")).where("orders > 0"))
    pace = F.log(F.col("orders") / (F.col("first") / horizon + 1))
    return buyers.select("user_id", "as_of", F.array(pace, F.sqrt("orders"), F.log(F.col("last") / horizon + 0.2)).alias("measures"), "ordered_again")


def predict_repeat_buyers(histories: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """(user_id, probability, ordered_again) of every buyer as of the cutoff, learned from the earlier dates.

    Where the earlier dates show one outcome only, everyone gets its share, drawn towards a half.
    `histories` is read several times and should be a stored table.
    """
    rows = histories.withColumn("features", array_to_vector("measures")).withColumn("label", F.col("ordered_again").cast("double"))
    known, asked = rows.where(F.col("as_of") < F.lit(as_date(cutoff))), rows.where(F.col("as_of") == F.lit(as_date(cutoff)))
    seen = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("again")).first()
    if 0 < seen["again"] < seen["n"]:
        model = LogisticRegression(regParam=1 / seen["n"], maxIter=50).fit(known)
        return model.transform(asked).select("user_id", vector_to_array("probability")[1].alias("probability"), "ordered_again")
    return asked.select("user_id", F.lit((seen["again"] + 1) / (seen["n"] + 2)).alias("probability"), "ordered_again")


def predict_repeat_buyers_job(spark: SparkSession, raw_dir: str, cutoff=CUTOFF, horizon: int = HORIZON_DAYS, lake=None) -> DataFrame:
    from shoplake.operators.gold import _silver_orders
    cutoff = as_date(cutoff)
    dates = [cutoff - _dt.timedelta(days=horizon * i) for i in range(EARLIER_DATES + 1)]
    histories = buyer_histories(_silver_orders(spark, raw_dir), dates, horizon)
    return predict_repeat_buyers(write_and_read(histories, Lake.of(spark, lake, "repeat_buyers").path("gold", "buyer_histories")), cutoff)
