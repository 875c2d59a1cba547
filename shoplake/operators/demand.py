"""Daily demand per product category for the coming weeks.

Sales are summed to one row per category and day by Spark; each category's series, as long as its
history has days, is then fitted on its own.  The model is a level, a trend and a weekday pattern,
held back by a penalty.  How much history and how strong a penalty suit a category is tried on its
own last weeks before the cutoff.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import as_date

CUTOFF = _dt.date(2024, 6, 3)
HORIZON_DAYS = 28
#: Days of history and penalties that are tried; the endless penalty leaves the plain mean.
HISTORIES = (28, 56, 112)
PENALTIES = (3.0, 30.0, 300.0, np.inf)


def _terms(days: np.ndarray) -> np.ndarray:
    """Trend in months and weekday of each day, counted from the day of the forecast."""
    return np.column_stack([days / 28, (days[:, None] % 7 == np.arange(7)) - 1 / 7])


def _fitted(units: np.ndarray, history: int, penalty: float, horizon: int) -> np.ndarray:
    recent = units[-history:]
    mean = recent.mean()
    if np.isinf(penalty) or len(recent) < 14:
        return np.full(horizon, mean)
    terms = _terms(np.arange(-len(recent), 0))
    centre = terms.mean(axis=0)
    terms = terms - centre
    slope = np.linalg.solve(terms.T @ terms + penalty * np.eye(8) / 7, terms.T @ (recent - mean))
    return np.maximum(mean + (_terms(np.arange(horizon)) - centre) @ slope, 0.0)


def forecast_series(units: np.ndarray, horizon: int = HORIZON_DAYS) -> np.ndarray:
    """Expected units on the next `horizon` days after a series of daily units."""
    tries = [(h, p) for h in HISTORIES for p in PENALTIES]
    starts = [len(units) - back for back in (horizon, horizon * 3 // 2, horizon * 2) if len(units) - back >= 28]
    if not starts:
        return np.full(horizon, units[-28:].sum() / 28)
    errors = [sum(np.abs(_fitted(units[:s], h, p, horizon)[:len(units) - s] - units[s:s + horizon]).sum() for s in starts) for h, p in tries]
    # The better half is averaged, so no lucky choice decides alone.
    best = np.argsort(errors, kind="stable")[:(len(tries) + 1) // 2]
    return np.mean([_fitted(units, *tries[i], horizon) for i in best], axis=0)


def forecast_demand(sales: DataFrame, cutoff=CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast and actual units of every category and day from the cutoff on.

    `sales` has order_date, category and units.  A category needs a row before the cutoff; NULL is
    one of its own.  Forecasts are learned from the days before the cutoff only.
    """
    cutoff = as_date(cutoff)
    daily = (sales.where("order_date is not null").groupBy("category", "order_date")
             .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units")))

    def fit(history: pd.DataFrame) -> pd.DataFrame:
        series = history.set_index(pd.to_datetime(history["order_date"]))["units"]
        every_day = pd.date_range(series.index.min(), cutoff - _dt.timedelta(days=1))
        ahead = forecast_series(series.reindex(every_day, fill_value=0).to_numpy(float), horizon)
        days = [cutoff + _dt.timedelta(days=i) for i in range(horizon)]
        return pd.DataFrame({"category": history["category"].iloc[0], "day": days, "forecast_units": ahead})

    forecasts = daily.where(F.col("order_date") < F.lit(cutoff)).groupBy("category").applyInPandas(
        fit, "category string, day date, forecast_units double")
    sold = daily.select(F.col("category").alias("_category"), F.col("order_date").alias("_day"), "units")
    return (forecasts.join(sold, F.col("category").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day")), "left")
            .select("category", "day", "forecast_units", F.coalesce("units", F.lit(0)).cast("long").alias("actual_units")))


def forecast_demand_job(spark: SparkSession, raw_dir: str, cutoff=CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    from shoplake.operators.commerce import product_sales_daily_job
    return forecast_demand(product_sales_daily_job(spark, raw_dir), cutoff, horizon)
