import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake.operators.gold import daily_revenue
from shoplake.operators.silver import clean_clickstream, clean_orders
from shoplake.schemas import FEED
from shoplake.sources.raw import decode_clicks, decode_orders

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _feed(spark, payloads):
    rows = [(0, i, None, p if isinstance(p, str) or p is None else json.dumps(p), T0 + dt.timedelta(minutes=i))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED)


def click(eid, **kw):
    base = {"event_id": eid, "session_id": "s1", "user_id": 1, "event_type": "page_view",
            "device": "desktop", "timestamp": "2024-03-01T10:00:00"}
    base.update(kw)
    return base


def test_decode_keeps_broken_messages_and_nulls_mistyped_fields(spark):
    bronze = decode_clicks(_feed(spark, ["not json", click("e1", user_id="u12"), None]))
    rows = bronze.orderBy("msg_offset").collect()
    assert len(rows) == 3
    assert rows[0]["event_id"] is None and rows[0]["raw_json"] == "not json"
    assert rows[1]["event_id"] == "e1" and rows[1]["user_id"] is None
    assert rows[0]["date_partition"] == dt.date(2024, 3, 1)


def test_click_dedup_keeps_lowest_offset_and_drops_invalid(spark):
    bronze = decode_clicks(_feed(spark, [click("e1"), click("e1"), click("e2", device=" MOBILE "),
                                         click(None), click("e3", event_type=None),
                                         click("e4", timestamp="junk")]))
    silver = clean_clickstream(bronze).orderBy("event_id").collect()
    assert [(r["event_id"], r["msg_offset"], r["device"]) for r in silver] == [("e1", 0, "desktop"), ("e2", 2, "mobile")]


def order(oid, total, status="delivered", updated="2024-03-01T10:00:00", user=1, created="2024-03-01T09:00:00"):
    return {"order_id": oid, "user_id": user, "status": status, "total_amt": total, "subtotal": total,
            "tax_amt": 0.0, "shipping_cost": 0.0, "created_at": created, "updated_at": updated, "items": []}


def test_orders_keep_newest_valid_version(spark):
    early, late = "2024-02-11T08:00:00", "2024-02-14T08:00:00"
    bronze = decode_orders(_feed(spark, [
        order("late-first", 41.5, "shipped", updated=late), order("late-first", 39.0, "pending", updated=early),
        order("same-time", 7.25, "pending", updated=early), order("same-time", 8.75, " Shipped", updated=early),
        order("no-time", 3.0, "pending", updated=None), order("no-time", 4.0, "delivered", updated=early),
        order("turned-bad", 12.0, updated=early), order("turned-bad", -12.0, updated=late),
        order("free", 0.0)]))
    silver = {r["order_id"]: (r["status"], float(r["total_amt"])) for r in clean_orders(bronze).collect()}
    assert silver == {"late-first": ("shipped", 41.5), "same-time": ("shipped", 8.75), "no-time": ("delivered", 4.0)}


def test_daily_revenue_counts_completed_orders_only(spark):
    bronze = decode_orders(_feed(spark, [
        order("p", 17.4, "pending", user=4), order("q", 61.1, "shipped", user=4), order("r", 20.2, "returned", user=5),
        order("s", 8.7, "confirmed", user=6), order("t", 5.5, "delivered", user=6, created="2024-03-02T00:00:00")]))
    rows = {str(r["order_date"]): (r["order_count"], r["gross_revenue"], r["unique_customers"])
            for r in daily_revenue(clean_orders(bronze)).collect()}
    assert rows == {"2024-03-01": (2, 69.8, 2), "2024-03-02": (1, 5.5, 1)}
