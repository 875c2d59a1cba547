import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shoplake.plans.incremental import upsert_by_key


def test_upsert_twice_equals_once_and_nulls_overwrite(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    once = upsert_by_key(target, source, ["k"])
    twice = upsert_by_key(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, None), (3, "c")]
    assert sorted(tuple(r) for r in upsert_by_key(None, source, ["k"]).collect()) == [(2, None), (3, "c")]


def _snap(spark, rows, at):
    schema = ("product_id long, sku string, product_name string, category string, subcategory string, "
              "brand string, price decimal(10,2), discount_pct decimal(5,4), final_price decimal(10,2), "
              "stock_qty int, rating decimal(3,1), review_count int, is_active boolean, "
              "created_at timestamp, updated_at timestamp")
    full = [(pid, "s", "n", "c", "x", "b", Decimal(price), None, Decimal(price), 1, None, 1, True,
             dt.datetime(2023, 1, 1), upd)
            for pid, price, upd in rows]
    return spark.createDataFrame(full, schema).withColumn("extracted_at", F.lit(at).cast("timestamp"))


def test_silver_users_one_pass_equals_extract_by_extract(spark, sf01):
    from shoplake.operators.silver import clean_users, silver_users_from_extracts
    from shoplake.sources.raw import read_raw, user_table_as_of
    records = read_raw(spark, sf01, "user_records")
    runs = [r[0] for r in records.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    table = None
    for run in runs:
        cleaned = clean_users(user_table_as_of(records, run), F.lit(run).cast("timestamp"))
        table = upsert_by_key(table, cleaned, ["user_id"])
        table = spark.createDataFrame(table.collect(), table.schema)
    rerun = upsert_by_key(table, clean_users(user_table_as_of(records, runs[-1]),
                                             F.lit(runs[-1]).cast("timestamp")), ["user_id"])
    one_pass = silver_users_from_extracts(records)
    cols = one_pass.columns
    assert sorted(one_pass.collect()) == sorted(table.select(*cols).collect()) == sorted(rerun.select(*cols).collect())
