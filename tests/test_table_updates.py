"""Upserts, emptied days, marts as tables and exact rounding, on small made-up rows."""

import datetime as dt

import pytest
from shoplake.operators.silver import silver_users
from shoplake.plans.incremental import refresh_incrementally, upsert_by_key
from shoplake.session import new_folder
from shoplake.sources.files import Drop, ingest_drops

DAY = dt.date(2024, 6, 20)


def test_upsert_columns_and_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(2, "B", None), (3, "C", "z")], "k int, v string, w string")
    rows = lambda df: sorted(tuple(r) for r in df.select("k", "v", "w").collect())
    assert rows(upsert_by_key(target, source, ["k"])) == [(1, "a", "x"), (2, "B", None), (3, "C", "z")]
    assert rows(upsert_by_key(target, source, ["k"], update=["v"])) == [(1, "a", "x"), (2, "B", "y"), (3, "C", "z")]
    with pytest.raises(Exception, match="several source rows"):
        upsert_by_key(target, source.union(source), ["k"]).collect()


def test_a_table_with_only_undated_rows_is_refreshed(spark):
    path = new_folder(spark, "undated")
    fresh = spark.createDataFrame([(None, 1)], "day date, n int")
    refresh_incrementally(spark, fresh, path, "day")
    both = refresh_incrementally(spark, fresh.union(spark.createDataFrame([(DAY, 2)], fresh.schema)), path, "day")
    assert sorted(r["n"] for r in both.collect()) == [1, 2]


def test_dropped_files_of_one_table_share_types(spark, tmp_path):
    files = {"users_1.csv": "id,zip\n1,123\n2,\n", "users_2.csv": "id,zip\n3,A-7\n", "users_3.json": '{"id": 4.5, "zip": null}', "users_4.txt": "x"}
    for name, body in files.items():
        (tmp_path / name).write_text(body)
    root = new_folder(spark, "drops")
    report = ingest_drops(spark, [Drop(str(tmp_path / n), None, "users") for n in files], root, strict=False).collect()
    assert [r["rows_loaded"] for r in report] == [2, 1, 1, None]
    stored = spark.read.parquet(f"{root}/users")
    assert sorted((r["id"], r["zip"]) for r in stored.fillna("-").collect()) == [(1.0, "123"), (2.0, "-"), (3.0, "A-7"), (4.5, "-")]
