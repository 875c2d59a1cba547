import datetime as dt
import hashlib
import hmac
import json

import numpy as np
import pytest

from shoplake.operators.experiments import evaluate_experiment, shown_variant
from shoplake.operators.segments import buyer_measures, segment_customers
from shoplake.plans.pseudonyms import pseudonym, without_names

T = dt.datetime(2024, 6, 1, 10)


def test_visitors_belong_to_their_first_variant(spark):
    at = lambda m: T + dt.timedelta(minutes=m)
    rows = [("v1", "e1", "click", at(1), "control"), ("v1", "e2", "Purchase ", at(1), None), ("v2", "e3", "purchase", at(0), None), ("v2", "e4", "click", at(1), "control"),
            ("v3", "e6", "click", at(1), "b"), ("v3", "e5", "click", at(1), "B"), ("v3", "e7", "purchase", at(9), "control"), (None, "e8", "purchase", at(1), "b"), ("v4", "e9", "purchase", at(1), None)]
    clicks = spark.createDataFrame(rows, "anonymous_id string, event_id string, event_type string, event_ts timestamp, variant string")
    got = {r.variant: tuple(r)[1:] for r in evaluate_experiment(clicks).collect()}
    assert got == {"control": (2, 1, 0.5, None, None, None), "B": (1, 1, 1.0, 0.5, pytest.approx(0.5 - 1.96 * 0.125**0.5), pytest.approx(0.5 + 1.96 * 0.125**0.5))}
    alone = evaluate_experiment(clicks.where("variant is null or variant != 'control'")).collect()
    assert {tuple(r) for r in alone} == {("B", 1, 0, 0.0, None, None, None)}  # the purchase is left out here as well
    sent = spark.createDataFrame([('{"experiment": " a "}',), ('{"experiment": 1}',), ("{}",), ("junk",)], "raw_json string")
    assert [r[0] for r in sent.select(shown_variant()).collect()] == [" a ", None, None, None]


def test_segments_find_separate_groups(spark):
    rng = np.random.default_rng(1)
    centres = [(1, 10, 150), (1, 5000, 2), (20, 300, 10), (60, 90000, 1), (4, 40, 60)]
    rows = [(g * 100 + i, max(1, int(o * rng.uniform(0.9, 1.1))), float(r * rng.uniform(0.9, 1.1)), int(d * rng.uniform(0.9, 1.1))) for g, (o, r, d) in enumerate(centres) for i in range(40)]
    buyers = spark.createDataFrame(rows, "user_id long, orders long, revenue double, days_since int")
    found = {r.user_id: r.segment for r in segment_customers(buyers).collect()}
    assert [{found[g * 100 + i] for i in range(40)} for g in range(5)] == [{5}, {2}, {3}, {1}, {4}]
    few = segment_customers(spark.createDataFrame([(1, 1, 5.0, 0), (2, 1, 5.0, 0), (3, 2, 9.0, 0)], buyers.schema))
    assert {r.user_id: r.segment for r in few.collect()} == {1: 2, 2: 2, 3: 1}
    assert segment_customers(buyers.limit(0)).count() == 0


def test_measures_of_buyers(spark):
    orders = spark.createDataFrame([(1, "shipped", T, 2.5), (1, "delivered", T - dt.timedelta(days=3), 1.0), (2, "confirmed", T - dt.timedelta(days=9), 4.0), (2, "returned", T, 4.0), (3, "shipped", None, 4.0)],
                                   "user_id long, status string, created_at timestamp, total_amt double")
    assert {tuple(r) for r in buyer_measures(orders).collect()} == {(1, 2, 3.5, 0), (2, 1, 4.0, 9)}


def test_copies_name_nobody_but_join_by_person(spark):
    secret = "s" * 70
    rows = spark.createDataFrame([(7, "7", "made-up@example.org", {"query": "a name", "price": "3"}), (None, None, None, None)], "user_id long, anonymous_id string, email string, properties map<string,string>")
    first, second = without_names(rows, secret).collect()
    assert first.asDict() == {"user_key": hmac.new(secret.encode(), b"user:7", hashlib.sha256).hexdigest(), "visitor_key": hmac.new(secret.encode(), b"visitor:7", hashlib.sha256).hexdigest(), "properties": {"price": "3"}}
    assert tuple(second) == (None, None, None)
    keys = rows.select(pseudonym(rows["user_id"], "user", "x"), pseudonym(rows["user_id"], "user", "y")).first()
    assert keys[0] != keys[1] != first.user_key
