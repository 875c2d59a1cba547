"""Predictions of repeat orders and stock kept from the order stream, on made-up orders."""

import datetime as dt
import itertools
import json
import random

import numpy as np
from pyspark.sql import functions as F

from shoplake.operators.repeatbuyers import buyer_histories, predict_repeat_buyers
from shoplake.schemas import FEED
from shoplake.session import new_folder
from shoplake.streaming import stock

CUTOFF = dt.date(2024, 6, 1)
DATES = [CUTOFF - dt.timedelta(days=30 * i) for i in range(3)]
ORDERS = "user_id long, status string, created_at timestamp"


def test_histories_end_before_their_date(spark):
    rows = [(1, "shipped", dt.datetime(2024, 5, 31, 23)), (1, "shipped", dt.datetime(2024, 6, 30, 23)), (2, "delivered", dt.datetime(2024, 5, 2)),
            (2, "confirmed", dt.datetime(2024, 7, 1)), (3, "returned", dt.datetime(2024, 5, 2)), (4, "shipped", dt.datetime(2024, 6, 1)), (5, "shipped", None)]
    got = buyer_histories(spark.createDataFrame(rows, ORDERS), DATES).collect()
    assert {(r.user_id, str(r.as_of), r.ordered_again) for r in got} == {(1, "2024-06-01", True), (2, "2024-06-01", False)}
    assert [round(m, 6) for r in got if r.user_id == 1 for m in r.measures] == [round(float(m), 6) for m in (np.log(30 / 31), 1, np.log(1 / 30 + 0.2))]


def test_prediction_beats_the_share_and_ignores_later_orders(spark):
    rng = np.random.default_rng(3)
    rows = []
    for user in range(1500):
        gaps = rng.exponential(rng.choice([8, 40, 200]), 60)
        rows += [(user, "shipped", dt.datetime(2024, 1, 1) + dt.timedelta(days=float(d))) for d in np.cumsum(gaps) if d < 181]
    orders = spark.createDataFrame(rows, ORDERS)
    found = {r.user_id: r for r in predict_repeat_buyers(buyer_histories(orders, DATES)).collect()}
    again = np.array([r.ordered_again for r in found.values()], float)
    error = np.mean((np.array([r.probability for r in found.values()]) - again) ** 2)
    assert error < 0.8 * np.mean((again - again.mean()) ** 2)
    earlier = predict_repeat_buyers(buyer_histories(orders.where(F.col("created_at") < F.lit(CUTOFF)), DATES)).collect()
    assert len(earlier) == len(found) and all(abs(r.probability - found[r.user_id].probability) < 1e-9 and not r.ordered_again for r in earlier)


def test_prediction_without_known_outcomes(spark):
    orders = spark.createDataFrame([(1, "shipped", dt.datetime(2024, 5, 31))], ORDERS)
    assert [tuple(r) for r in predict_repeat_buyers(buyer_histories(orders, DATES)).collect()] == [(1, 0.5, False)]
    assert predict_repeat_buyers(buyer_histories(orders.limit(0), DATES)).count() == 0


def test_stock_is_the_same_for_any_order_of_messages(spark, monkeypatch):
    monkeypatch.setattr(stock, "TOTAL_EVERY", 3)
    draw = random.Random(5)
    at = lambda hour: (dt.datetime(2024, 6, 1) + dt.timedelta(hours=hour)).isoformat()
    newest, messages = {}, []
    for order, version in itertools.product(range(40), range(3)):
        items = [{"product_id": draw.choice([1, 2, 3, 9, None]), "quantity": draw.choice([1, 2, 5, None])} for _ in range(draw.randint(0, 4))]
        sent = {"order_id": f"o{order}", "user_id": draw.choice([1, 1, 1, None]), "total_amt": draw.choice([5.0, 5.0, 0.0]), "items": items,
                "status": draw.choice(["Shipped ", "confirmed", "cancelled"]), "created_at": at(order - 5), "updated_at": at(50 + version)}
        newest[order] = sent
        messages.append(json.dumps(sent))
    messages += [messages[7], "not json", json.dumps({"user_id": 1})]
    expected = dict.fromkeys((1, 2, 3, 4), 0)
    for sent in newest.values():
        if sent["user_id"] and sent["total_amt"] > 0 and sent["status"] != "cancelled" and sent["created_at"] > at(0):
            for item in sent["items"]:
                if item["product_id"] in expected:
                    expected[item["product_id"]] += item["quantity"] or 0
    snapshot = spark.createDataFrame([(1, 10), (2, 1000), (3, None), (4, 7)], "product_id long, stock_qty int").withColumn(
        "extracted_at", F.lit("2024-06-01 00:00:00").cast("timestamp"))
    folder = new_folder(spark, "stock")
    assert {r.product_id: r.stock_left for r in stock.stock_left(snapshot, f"{folder}/none").collect()} == {1: 10, 2: 1000, 3: None, 4: 7}
    draw.shuffle(messages)
    for wave in range(4):  # each wave but the first is a restart
        part = [(0, i, None, m, dt.datetime(2024, 6, 1)) for i, m in enumerate(messages) if i % 4 == wave]
        spark.createDataFrame(part, FEED).repartition(2).write.mode("append").parquet(f"{folder}/source")
        stock.stream_units_sold(spark, f"{folder}/source", snapshot, f"{folder}/units", f"{folder}/_checkpoint", max_per_trigger=1).awaitTermination()
    got = {r.product_id: tuple(r)[1:] for r in stock.stock_left(snapshot, f"{folder}/units").collect()}
    assert got == {p: (s, expected[p], None if s is None else s - expected[p]) for p, s in ((1, 10), (2, 1000), (3, None), (4, 7))}
