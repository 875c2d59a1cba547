import datetime as dt
import itertools
import json
import random

import pytest
from shoplake.operators.backlog import order_backlog
from shoplake.operators.silver import clean_orders
from shoplake.schemas import FEED
from shoplake.sources.raw import decode_orders


def _orders():
    rng = random.Random(2)
    out = [("big", 1, "shipped", list(range(1, 15)))]
    for i in range(80):
        lines = [rng.choice([1, 1, None, *range(2, 12)]) for _ in range(rng.randint(0, 5))]
        out.append((f"o{i}", rng.randint(1, 12), rng.choice(["shipped", "confirmed", "delivered", "returned"]), lines))
    return [*out, ("none", 3, "shipped", None)]


def _plain_baskets():
    return [(u, {p for p in lines if p}) for _, u, s, lines in _orders() if s != "returned" and lines and any(lines)]


def test_backlog_equals_silver_orders_of_each_evening(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(160):
        updated = start + dt.timedelta(hours=rng.randrange(24 * 12))
        order = {"order_id": rng.choice([None, *map(str, range(30))]), "user_id": rng.choice([None, 1, 2, 3, 4]),
                 "status": rng.choice(["pending", " Confirmed", "shipped", "delivered", "cancelled"]), "total_amt": rng.choice([-1.0, 0.1, 0.2, 30.5]),
                 "updated_at": rng.choice([updated.isoformat(), updated.isoformat(), "junk"])}
        rows.append((0, i, None, json.dumps(order), start + dt.timedelta(days=rng.randrange(20), seconds=i)))
    rows.append((*rows[5][:1], 999, *rows[5][2:]))
    bronze = decode_orders(spark.createDataFrame(rows, FEED)).cache()
    got = {(r.day, r.status): (r.orders, r.value) for r in order_backlog(bronze).collect()}
    days = {dt.date.fromisoformat(u[:10]) for u in (json.loads(r[3])["updated_at"] for r in rows) if u != "junk"}
    want = {}
    for day in days:
        until = bronze.where(f"try_cast(updated_at as timestamp) < timestamp'{day + dt.timedelta(days=1)}'")
        for r in clean_orders(until).where("status in ('pending', 'confirmed', 'shipped')").groupBy("status").agg({"*": "count", "total_amt": "sum"}).collect():
            want[day, r.status] = (r["count(1)"], pytest.approx(r["sum(total_amt)"]))
    assert got == want
