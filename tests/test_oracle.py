"""Queries against SQL statements of the same result, run in DuckDB over the raw tables."""

import math
import os

import duckdb
import pytest

from shoplake.operators import gold, marts

SQL_DIR = os.path.join(os.path.dirname(gold.__file__))


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ("order_feed", "click_feed", "user_records", "product_records"):
        con.sql(f"create view {t} as select * from read_parquet('{sf_dir}/{t}.parquet')")
    con.sql("set timezone = 'UTC'")
    return con.sql(sql).fetchall()


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("query,sql_file,cols", [
    (marts.daily_revenue_all_orders_job, "daily_revenue_all_orders.sql",
     ["order_date", "order_count", "gross_revenue", "avg_order_value", "unique_customers", "cancelled_revenue"]),
    (marts.conversion_funnel_pct_job, "conversion_funnel_pct.sql",
     ["session_date", "total_sessions", "sessions_with_cart", "converted_sessions", "avg_session_min",
      "avg_events_per_session", "cart_rate_pct", "conversion_rate_pct"]),
])
def test_revenue_matches_sql(spark, sf01, query, sql_file, cols):
    sql = open(os.path.join(SQL_DIR, sql_file)).read()
    expect = {r[0]: r for r in _duck(sf01, sql)}
    got = {r[0]: tuple(r) for r in query(spark, sf01).select(*cols).collect()}
    assert set(got) == set(expect)
    for k, row in got.items():
        assert all(_same(a, b) for a, b in zip(row, expect[k])), (k, row, expect[k])


def test_orphan_orders_match_sql(spark, sf01):
    from collections import Counter
    sql = open(os.path.join(SQL_DIR, "orphan_orders.sql")).read()
    expect = Counter(tuple(r) for r in _duck(sf01, sql))
    got = Counter(tuple(r) for r in marts.orphan_orders_job(spark, sf01).collect())
    assert got == expect
