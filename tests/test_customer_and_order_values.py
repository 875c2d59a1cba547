"""Results of the customer, session and report operators on rows small enough to check by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.operators import gold, marts, quality, sessions

T = dt.datetime(2024, 6, 1, 10)
DAY = dt.timedelta(days=1)
USERS = "user_id long, email string, username string, first_name string, last_name string, phone string, is_active boolean, segment string, " \
        "acquisition_channel string, created_at timestamp, updated_at timestamp, extracted_at timestamp, ingested_at timestamp"


@pytest.fixture
def orders(spark):
    rows = [("a", 1, "shipped", 600.1, T), ("b", 1, "delivered", 400.2, T + DAY), ("c", 1, "returned", 50.0, T), ("d", 2, "confirmed", 99.99, T),
            ("e", 3, "pending", 10.0, T), ("f", 9, "shipped", 7.0, T)]
    return spark.createDataFrame(rows, "order_id string, user_id long, status string, total_amt double, created_at timestamp")


@pytest.fixture
def users(spark):
    return spark.createDataFrame([(i, f"u{i}@x.org", *[None] * 5, "new", "email", T, T, T, T) for i in (1, 2, 3)], USERS)


def test_sessions_and_their_funnel(spark):
    rows = [("s", 1, "phone", "page_view", "home", T), ("s", 1, "phone", "add_to_cart", "cart", T + dt.timedelta(seconds=90, microseconds=900_000)),
            ("s", 1, "phone", "purchase", "cart", T + dt.timedelta(minutes=3)), ("s", None, "phone", "Purchase", None, T),
            ("t", 2, "phone", "add_to_cart", "cart", T), (None, None, "tablet", "purchase", "home", T)]
    clicks = spark.createDataFrame([(*r[:3], "b", "o", *r[3:]) for r in rows],
                                   "session_id string, user_id long, device string, browser string, os string, event_type string, page_type string, event_ts timestamp")
    found = sessions.session_rollup(clicks)
    got = {(r.session_id, r.user_id): (r.event_count, r.unique_pages, r.pages_visited, r.add_to_cart_count, r.purchase_count, r.session_duration_min, r.converted)
           for r in found.collect()}
    assert got == {("s", 1): (3, 2, ["cart", "home"], 1, 1, 3.0, True), ("s", None): (1, 0, [], 0, 0, 0.0, False),
                   ("t", 2): (1, 1, ["cart"], 1, 0, 0.0, False), (None, None): (1, 1, ["home"], 0, 1, 0.0, True)}
    funnel = gold.conversion_funnel(found).first()
    assert tuple(funnel)[:8] == (T.date(), 3, 2, 2, 0.75, 1.5, pytest.approx(2 / 3), pytest.approx(2 / 3))


def test_activity_and_recency_of_customers(spark, users):
    facts = spark.createDataFrame(
        [("a", 1, True, Decimal("300.10"), T), ("b", 1, True, Decimal("200.05"), T - 40 * DAY), ("c", 1, False, Decimal("9.00"), T), ("d", 2, True, Decimal("100.00"), T - 60 * DAY)],
        "order_id string, user_id long, is_completed boolean, total_amt decimal(12,2), created_at timestamp")
    visits = spark.createDataFrame([("s", 1, T, T + dt.timedelta(minutes=3), 3.0), ("t", 1, T, T + dt.timedelta(minutes=2), 2.0), ("u", None, T, T, 0.0)],
                                   "session_id string, user_id long, session_start timestamp, session_end timestamp, session_duration_min double")
    activity = {r.user_id: (r.total_orders, r.lifetime_value, r.avg_order_value, r.total_sessions, r.avg_session_min) for r in marts.user_activity(users, facts, visits).collect()}
    assert activity == {1: (2, Decimal("500.15"), pytest.approx(250.075), 2, 2.5), 2: (1, Decimal("100.00"), 100.0, 0, None), 3: (0, Decimal("0.00"), 0.0, 0, None)}
    mart = {r.user_id: (r.avg_order_value, r.avg_session_min, r.customer_tier, r.rfm_status)
            for r in marts.customer_dimension(users, facts, visits, as_of="2024-06-30").collect()}
    assert mart == {1: (Decimal("250.08"), Decimal("2.50"), "gold", "active"), 2: (Decimal("100.00"), None, "silver", "at_risk"), 3: (Decimal("0.00"), None, "bronze", "never_purchased")}
    later = marts.customer_dimension(users, facts, visits, as_of="2024-12-31")
    assert {r.user_id: r.rfm_status for r in later.collect()} == {1: "churned", 2: "churned", 3: "never_purchased"}


def test_quality_suites_count_every_fault(spark):
    failing = lambda rows: {(r.check, r.column): r.unexpected for r in rows.collect() if not r.success}
    clicks = spark.createDataFrame([("a", "click", "x", "mobile"), ("a", "jump", None, "watch"), (None, None, "x", None), (None, "click", "x", "mobile")],
                                   "event_id string, event_type string, timestamp string, device string")
    assert failing(quality.check_bronze_clickstream(clicks)) == {
        ("not_null", "event_id"): 2, ("not_null", "event_type"): 1, ("not_null", "timestamp"): 1, ("unique", "event_id"): 2, ("in_set", "event_type"): 1, ("in_set", "device"): 1}
    silver = clicks.selectExpr("event_id", "cast(null as timestamp) event_ts")
    assert failing(quality.check_silver_clickstream(silver)) == {("not_null", "event_id"): 2, ("not_null", "event_ts"): 4, ("not_null", "session_id"): None, ("unique", "event_id"): 2}
    revenue = spark.createDataFrame([(T.date(), -1.0, 1, 5.0, 1), (T.date(), 2.0, -1, 5.0, 1), (None, None, 1, None, 1)],
                                    "order_date date, gross_revenue double, order_count long, avg_order_value double, unique_customers long")
    assert failing(quality.check_gold_revenue(revenue)) == {("not_null", "order_date"): 1, ("unique", "order_date"): 2, ("between", "gross_revenue"): 1, ("between", "order_count"): 1}
    two_keys = quality.table_checks("s", revenue, [quality.unique("order_count"), quality.unique("unique_customers"), quality.not_null("gross_revenue")])
    assert [(r.rows, r.unexpected) for r in two_keys.collect()] == [(3, 2), (3, 3), (3, 1)]
