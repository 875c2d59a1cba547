"""Tables without rows, and messages whose fields have another type than agreed."""

import datetime as dt
import json

import pytest

from shoplake.operators import gold, marts, sessions, silver
from shoplake.plans.incremental import refresh_daily_revenue
from shoplake.schemas import FEED
from shoplake.session import new_folder
from shoplake.sources.raw import decode_clicks, decode_orders
from shoplake.sources.tables import scan_table, write_table

AT = dt.datetime(2024, 3, 1, 12)


def _feed(spark, *values):
    return spark.createDataFrame([(0, i, None, v, AT) for i, v in enumerate(values)], FEED)


def test_partitioned_table_without_rows_keeps_its_columns(spark):
    path = new_folder(spark, "no-rows")
    rows = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1))], "id int, name string, day date")
    write_table(rows.where("id > 1"), path, partition_by="day")
    assert scan_table(spark, path).dtypes == rows.dtypes and scan_table(spark, path).count() == 0
    write_table(rows, path, partition_by="day")
    assert [tuple(r) for r in scan_table(spark, path).collect()] == [(1, "x", dt.date(2024, 1, 1))]
    write_table(rows.where("id > 1"), path, mode="overwrite", partition_by="day")
    assert scan_table(spark, path).count() == 0


@pytest.fixture(scope="module")
def empty_feeds(spark):
    folder = new_folder(spark, "empty-feeds")
    for name in ("click_feed", "order_feed"):
        _feed(spark).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [silver.silver_clickstream, silver.silver_orders, sessions.build_sessions, gold.gold_daily_revenue,
                                 gold.gold_conversion_funnel, marts.daily_revenue_all_orders_job, marts.conversion_funnel_pct_job])
def test_jobs_on_feeds_without_messages(spark, empty_feeds, job):
    assert job(spark, empty_feeds).count() == 0


def test_refresh_after_a_night_without_orders(spark, empty_feeds):
    path = new_folder(spark, "mart")
    assert refresh_daily_revenue(spark, spark.read.parquet(f"{empty_feeds}/order_feed.parquet"), path).count() == 0
    order = {"order_id": "o", "user_id": 1, "total_amt": 5.0, "status": "shipped", "created_at": "2024-03-01T10:00:00"}
    assert refresh_daily_revenue(spark, _feed(spark, json.dumps(order)), path).count() == 1


def test_text_fields_of_another_type_are_null_alone(spark):
    values = [{"event_id": 17, "session_id": {"a": "b"}, "url": "kept", "user_id": 3, "device": True, "properties": {"quantity": 2}},
              {"event_id": "17", "session_id": None, "url": '"os": 5', "user_id": "3", "os": ["x"]},
              {"event_id": "plain", "user_id": 4, "properties": {"os": 7, "query": "q"}}]
    got = decode_clicks(_feed(spark, *map(json.dumps, values))).orderBy("msg_offset").collect()
    assert [(r.event_id, r.session_id, r.url, r.user_id, r.device, r.os, r.properties) for r in got] == [
        (None, None, "kept", 3, None, None, {"quantity": "2"}), ("17", None, '"os": 5', None, None, None, None),
        ("plain", None, None, 4, None, None, {"os": "7", "query": "q"})]
    order = decode_orders(_feed(spark, json.dumps({"order_id": 5, "carrier": 1.5, "status": "new", "items": [{"product_id": 1}], "total_amt": "9"}))).first()
    assert (order.order_id, order.carrier, order.status, order["items"][0].product_id, order.total_amt) == (None, None, "new", 1, None)
