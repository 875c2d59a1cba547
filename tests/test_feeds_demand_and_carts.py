import datetime as dt
import json

import numpy as np
from shoplake.operators.demand import forecast_demand, forecast_series
from shoplake.schemas import FEED

AT = dt.datetime(2024, 3, 1, 23)


def _feed(spark, values):
    return spark.createDataFrame([(0, i, None, v, AT + dt.timedelta(hours=i)) for i, v in enumerate(values)], FEED)


def test_forecast_follows_trend_and_weekdays_but_never_the_future(spark):
    days = np.arange(140)
    units = 40 + days * 0.5 + np.where(days % 7 == 2, 30, 0)
    ahead = forecast_series(units[:112].astype(float))
    assert np.abs(ahead - units[112:]).sum() < 0.5 * np.abs(units[84:112].mean() - units[112:]).sum()
    start, cutoff = dt.date(2024, 1, 1), dt.date(2024, 4, 22)
    rows = [(start + dt.timedelta(days=int(d)), c, int(u)) for d, u in zip(days, units) for c in ("a", None) if c or d % 9 == 0] + [(None, "a", 5), (cutoff, "late", 3)]
    rows += [(start + dt.timedelta(days=100), "short", 2)]
    schema = "order_date date, category string, units long"
    got = {(r.category, r.day): (r.forecast_units, r.actual_units) for r in forecast_demand(spark.createDataFrame(rows, schema), cutoff).collect()}
    assert len(got) == 3 * 28 and all(f >= 0 for f, _ in got.values())
    assert all(got["a", start + dt.timedelta(days=int(d))][1] == int(units[d]) for d in days[112:])
    assert got["short", cutoff] == (2 / 28, 0)
    changed = forecast_demand(spark.createDataFrame([r if r[0] is None or r[0] < cutoff else (*r[:2], 999) for r in rows], schema), cutoff)
    assert {(r.category, r.day): r.forecast_units for r in changed.collect()} == {k: v[0] for k, v in got.items()}
