import pytest

from shoplake.operators import quality


def test_missing_column_fails_without_error(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "zz")], "order_id int, status string")
    rows = {(r["check"], r["column"]): r for r in quality.check_bronze_orders(df).collect()}
    assert rows[("unique", "order_id")]["unexpected"] == 2
    assert rows[("not_null", "user_id")]["unexpected"] is None and not rows[("not_null", "user_id")]["success"]
    assert rows[("in_set", "status")]["unexpected"] == 2
    assert rows[("column_exists", "order_id")]["success"]
    assert all(r["rows"] == 3 for r in rows.values())


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "event_id string, event_ts timestamp, session_id string")
    assert all(r["success"] and r["rows"] == 0 for r in quality.check_silver_clickstream(df).collect())


def test_between_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(1, 0.01, 1), (2, 0.0, 100), (3, None, 101)],
                               "order_id int, total_amt double, item_count int")
    rows = {(r["check"], r["column"]): r["unexpected"] for r in quality.check_silver_orders(df).collect()}
    assert rows[("between", "total_amt")] == 1 and rows[("between", "item_count")] == 1


def test_unknown_layer_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        quality.quality_gate_job(spark, sf001, layer="platinum")


def test_gate_fails_naming_suites(spark, sf001):
    with pytest.raises(quality.QualityGateError, match="bronze_clickstream"):
        quality.quality_gate_job(spark, sf001, layer="bronze", fail=True)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    from shoplake.operators.marts import product_dimension_job
    plan = _plan(product_dimension_job(spark, sf001).select("product_id"))
    assert "ReadSchema" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "review_count" not in scan
