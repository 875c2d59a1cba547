"""Incremental refresh and the one-plan nightly replay against real night-by-night runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplake.plans import incremental as inc
from shoplake.session import new_folder
from shoplake.sources.raw import read_raw


def _nightly(spark, feed, refresh, first, last):
    path = new_folder(spark, "nightly-test") + "/mart"
    night, out = first, None
    while night <= last:
        t = dt.datetime.combine(night, dt.time())
        out = refresh(spark, feed.where(F.col("broker_ts") < F.lit(t).cast("timestamp")), path)
        night += dt.timedelta(days=1)
    return out


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_revenue_replay_equals_nightly_merges(spark, sf001):
    feed = read_raw(spark, sf001, "order_feed")
    first, last = dt.date(2024, 6, 20), dt.date(2024, 7, 8)
    slow = _nightly(spark, feed, inc.refresh_daily_revenue, first, last)
    fast = inc.replay_nightly_revenue(spark, feed, first, last)
    assert _same(fast, slow, ["order_date", "order_count", "gross_revenue", "avg_order_value",
                              "unique_customers", "cancelled_revenue"])


def test_funnel_replay_equals_nightly_merges(spark, sf001):
    feed = read_raw(spark, sf001, "click_feed")
    first, last = dt.date(2024, 6, 20), dt.date(2024, 7, 8)
    slow = _nightly(spark, feed, inc.refresh_funnel, first, last)
    fast = inc.replay_nightly_funnel(spark, feed, first, last)
    assert _same(fast, slow, ["session_date", "total_sessions", "sessions_with_cart", "converted_sessions",
                              "avg_session_min", "avg_events_per_session", "cart_rate_pct",
                              "conversion_rate_pct"])


def test_incremental_equals_full_when_changes_are_recent(spark, sf001):
    feed = read_raw(spark, sf001, "order_feed")
    path = new_folder(spark, "inc-test") + "/mart"
    inc.refresh_daily_revenue(spark, feed, path)
    again = inc.refresh_daily_revenue(spark, feed, path)
    from shoplake.operators.marts import daily_revenue_all_orders_job
    full = daily_revenue_all_orders_job(spark, sf001)
    assert _same(again, full, ["order_date", "order_count", "gross_revenue", "avg_order_value",
                               "unique_customers", "cancelled_revenue"])


def test_lookback_cutoff_floor_for_empty_table(spark):
    from shoplake.operators.marts import lookback_cutoff
    empty = spark.createDataFrame([], "order_date date")
    assert lookback_cutoff(empty, "order_date").first()[0] == dt.date(2023, 1, 1)
    one = spark.createDataFrame([(dt.date(2024, 6, 30),), (None,)], "order_date date")
    assert lookback_cutoff(one, "order_date").first()[0] == dt.date(2024, 6, 27)
