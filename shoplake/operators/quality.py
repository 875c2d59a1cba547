"""Whole-table data-quality checks.

A suite is a list of checks on one or more tables.  Each yields one row
(suite, check, column, rows, unexpected, success).  All checks of a table run in one pass over
it, which Spark combines on the map side before shuffling.  A missing column fails its checks
with unexpected NULL instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import DEVICES, EVENT_TYPES, ORDER_STATUSES

RESULT_COLUMNS = ["suite", "check", "column", "rows", "unexpected", "success"]


@dataclass(frozen=True)
class Check:
    kind: str                 # column_exists, not_null, unique, in_set or between
    column: str
    values: tuple = ()
    min: object = None
    max: object = None


def column_exists(c): return Check("column_exists", c)
def not_null(c): return Check("not_null", c)
def unique(c): return Check("unique", c)
def in_set(c, values): return Check("in_set", c, tuple(values))
def between(c, min=None, max=None): return Check("between", c, (), min, max)


def _fails(check: Check) -> Column:
    """Whether a row breaks the check."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "in_set":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.kind == "between":
        bad = F.lit(False)
        if check.min is not None:
            bad = bad | (c < F.lit(check.min))
        if check.max is not None:
            bad = bad | (c > F.lit(check.max))
        return c.isNotNull() & bad
    raise ValueError(check.kind)


def table_checks(suite: str, df: DataFrame, checks: Sequence[Check], label: str | None = None) -> DataFrame:
    """Run the checks of one table; `label` prefixes column names (``table.column``).

    The table is read once, whatever the number of checks: its rows are grouped by the values
    of the unique columns, and the counts of all other checks travel with those groups.
    """
    present = set(df.columns)
    unique_columns = list(dict.fromkeys(ch.column for ch in checks if ch.kind == "unique" and ch.column in present))
    counted = {i: _fails(ch) for i, ch in enumerate(checks)
               if ch.column in present and ch.kind not in ("column_exists", "unique")}
    # Group 0 holds every row's counts; a further unique column adds a copy of its values only.
    keys = [F.struct(F.lit(k).alias("key"), F.col(c).cast("string").alias("value")) for k, c in enumerate(unique_columns)]
    keys = keys or [F.struct(F.lit(0).alias("key"), F.lit(None).cast("string").alias("value"))]
    rows = df.select(F.explode(F.array(*keys)).alias("k"), *[f.cast("int").alias(f"c{i}") for i, f in counted.items()])
    groups = rows.groupBy("k.key", "k.value").agg(F.count("*").alias("n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in counted])
    of_key = lambda k, c: F.coalesce(F.sum(F.when(F.col("key") == k, F.col(c))), F.lit(0)).cast("bigint")
    repeated = lambda k: F.coalesce(F.sum(F.when((F.col("key") == k) & F.col("value").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
    found = []
    for i, ch in enumerate(checks):
        value = (F.lit(None) if ch.column not in present else F.lit(0) if ch.kind == "column_exists"
                 else repeated(unique_columns.index(ch.column)) if ch.kind == "unique" else of_key(0, f"c{i}"))
        found.append(value.cast("bigint").alias(f"c{i}"))
    stats = groups.agg(of_key(0, "n").alias("rows"), *found)
    rows = [F.struct(F.lit(suite).alias("suite"), F.lit(ch.kind).alias("check"),
                     F.lit(f"{label}.{ch.column}" if label else ch.column).alias("column"),
                     F.col("rows").alias("rows"), F.col(f"c{i}").alias("unexpected"))
            for i, ch in enumerate(checks)]
    out = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("success", F.coalesce(F.col("unexpected") == 0, F.lit(False)))


def run_suite(suite: str, parts: Sequence[tuple[str | None, DataFrame, Sequence[Check]]]) -> DataFrame:
    """A suite over one or more tables; the result keeps the order of the checks."""
    out = None
    for label, df, checks in parts:
        part = table_checks(suite, df, checks, label)
        out = part if out is None else out.unionByName(part)
    return out.select(*RESULT_COLUMNS)


# The suites ---------------------------------------------------------------------------

BRONZE_CLICKSTREAM = [column_exists("event_id"), not_null("event_id"),
                      column_exists("event_type"), not_null("event_type"),
                      column_exists("timestamp"), not_null("timestamp"),
                      unique("event_id"), in_set("event_type", EVENT_TYPES), in_set("device", DEVICES)]
BRONZE_ORDERS = [column_exists("order_id"), not_null("order_id"), unique("order_id"),
                 not_null("user_id"), between("total_amt", min=0), in_set("status", ORDER_STATUSES)]
SILVER_ORDERS = [not_null("order_id"), not_null("user_id"), not_null("created_at"),
                 not_null("status"), unique("order_id"), between("total_amt", min=0.01),
                 between("item_count", min=1, max=100)]
SILVER_CLICKSTREAM = [not_null("event_id"), not_null("event_ts"), not_null("session_id"),
                      unique("event_id")]
GOLD_REVENUE = [not_null("order_date"), unique("order_date"), between("gross_revenue", min=0),
                between("order_count", min=0), between("avg_order_value", min=0),
                between("unique_customers", min=0)]


def _key_checks(key: str) -> list[Check]:
    return [not_null(key), unique(key)]


def check_bronze_clickstream(bronze_clicks: DataFrame) -> DataFrame:
    return run_suite("bronze_clickstream", [(None, bronze_clicks, BRONZE_CLICKSTREAM)])


def check_bronze_orders(bronze_orders: DataFrame) -> DataFrame:
    return run_suite("bronze_orders", [(None, bronze_orders, BRONZE_ORDERS)])


def check_silver_orders(silver_orders: DataFrame) -> DataFrame:
    return run_suite("silver_orders", [(None, silver_orders, SILVER_ORDERS)])


def check_silver_clickstream(silver_clicks: DataFrame) -> DataFrame:
    return run_suite("silver_clickstream", [(None, silver_clicks, SILVER_CLICKSTREAM)])


def check_gold_revenue(gold_revenue: DataFrame) -> DataFrame:
    return run_suite("gold_daily_revenue", [(None, gold_revenue, GOLD_REVENUE)])


def check_sources(clicks: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Keys of the four bronze tables, order user and total, user e-mail."""
    return run_suite("sources", [
        ("clickstream", clicks, _key_checks("event_id")),
        ("orders", orders, _key_checks("order_id") + [not_null("user_id"), not_null("total_amt")]),
        ("users", users, _key_checks("user_id") + [not_null("email")]),
        ("products", products, _key_checks("product_id")),
    ])


def check_models(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys and required measures of the staged tables and marts, known order status."""
    return run_suite("models", [
        ("stage_orders", tables["stage_orders"],
         _key_checks("order_id") + [not_null("user_id"), not_null("total_amt"),
                                    in_set("status", ORDER_STATUSES)]),
        ("stage_users", tables["stage_users"], _key_checks("user_id") + _key_checks("email")),
        ("stage_products", tables["stage_products"], _key_checks("product_id") + [not_null("price")]),
        ("daily_revenue_all_orders", tables["daily_revenue_all_orders"],
         _key_checks("order_date") + [not_null("gross_revenue")]),
        ("conversion_funnel_pct", tables["conversion_funnel_pct"], _key_checks("session_date")),
        ("customer_dimension", tables["customer_dimension"], _key_checks("user_id")),
        ("product_dimension", tables["product_dimension"], _key_checks("product_id")),
    ])


LAYERS = {
    "bronze": ["bronze_clickstream", "bronze_orders"],
    "silver": ["silver_clickstream", "silver_orders"],
    "gold": ["gold_daily_revenue"],
}
LAYERS["all"] = LAYERS["bronze"] + LAYERS["silver"] + LAYERS["gold"]


class QualityGateError(RuntimeError):
    pass


def gate_outcome(results: Sequence[DataFrame]) -> DataFrame:
    """One row per suite: checks, failed checks and success."""
    out = None
    for r in results:
        out = r if out is None else out.unionByName(r)
    return (out.groupBy("suite")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_if(~F.col("success")).alias("failed_checks"))
            .withColumn("success", F.col("failed_checks") == 0))


def quality_gate(spark: SparkSession, suites: dict[str, DataFrame], layer: str, fail: bool = True) -> DataFrame:
    """Run every suite of a layer, then fail naming the failed suites.

    `suites` maps suite names to their check results (lazy DataFrames).  The outcome
    per suite is computed once and returned; with `fail` the job raises afterwards.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(LAYERS)}")
    outcome = gate_outcome([suites[name] for name in LAYERS[layer]])
    rows = outcome.collect()
    outcome = spark.createDataFrame(rows, outcome.schema)
    failed = sorted(r["suite"] for r in rows if not r["success"])
    if fail and failed:
        raise QualityGateError("quality suites failed: " + ", ".join(failed))
    return outcome


# Jobs --------------------------------------------------------------------------------


def _bronze_users(spark, raw_dir):
    from shoplake.sources.raw import read_raw, user_table_as_of
    return user_table_as_of(read_raw(spark, raw_dir, "user_records"))


def _bronze_products(spark, raw_dir):
    from shoplake.sources.raw import product_table_as_of, read_raw
    return product_table_as_of(read_raw(spark, raw_dir, "product_records"))


def _suites(spark, raw_dir) -> dict[str, DataFrame]:
    from shoplake.operators.gold import daily_revenue
    from shoplake.operators.silver import clean_clickstream, clean_orders
    from shoplake.sources.raw import bronze_clicks, bronze_orders
    clicks, orders = bronze_clicks(spark, raw_dir), bronze_orders(spark, raw_dir)
    silver_orders = clean_orders(orders)
    return {
        "bronze_clickstream": check_bronze_clickstream(clicks),
        "bronze_orders": check_bronze_orders(orders),
        "silver_clickstream": check_silver_clickstream(clean_clickstream(clicks)),
        "silver_orders": check_silver_orders(silver_orders),
        "gold_daily_revenue": check_gold_revenue(daily_revenue(silver_orders)),
    }


def check_bronze_clickstream_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.sources.raw import bronze_clicks
    return check_bronze_clickstream(bronze_clicks(spark, raw_dir))


def check_bronze_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.sources.raw import bronze_orders
    return check_bronze_orders(bronze_orders(spark, raw_dir))


def check_silver_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.operators.gold import _silver_orders
    return check_silver_orders(_silver_orders(spark, raw_dir))


def check_silver_clickstream_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.operators.sessions import _silver_clicks
    return check_silver_clickstream(_silver_clicks(spark, raw_dir))


def check_gold_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.operators.gold import _silver_orders, daily_revenue
    return check_gold_revenue(daily_revenue(_silver_orders(spark, raw_dir)))


def check_sources_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.sources.raw import bronze_clicks, bronze_orders
    return check_sources(bronze_clicks(spark, raw_dir), bronze_orders(spark, raw_dir),
                         _bronze_users(spark, raw_dir), _bronze_products(spark, raw_dir))


def check_models_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.operators import marts
    from shoplake.operators.staging import staged_orders, staged_products, staged_users
    return check_models({
        "stage_orders": staged_orders(spark, raw_dir),
        "stage_users": staged_users(spark, raw_dir),
        "stage_products": staged_products(spark, raw_dir),
        "daily_revenue_all_orders": marts.daily_revenue_all_orders(marts.facts(spark, raw_dir)),
        "conversion_funnel_pct": marts.conversion_funnel_pct(marts.staged_sessions(spark, raw_dir)),
        "customer_dimension": marts.customer_dimension_job(spark, raw_dir),
        "product_dimension": marts.product_dimension_job(spark, raw_dir),
    })


def quality_gate_job(spark: SparkSession, raw_dir: str, layer: str = "all", fail: bool = False) -> DataFrame:
    """The gate's outcome per suite for a layer; with `fail` the job raises afterwards."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(LAYERS)}")
    return quality_gate(spark, _suites(spark, raw_dir), layer, fail)
