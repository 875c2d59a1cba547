import datetime as dt
from decimal import Decimal

import pytest
from shoplake.plans.lake import Lake
from shoplake.plans.productfiles import file_records, merge_product_files
from shoplake.session import new_folder
from shoplake.sources.tables import scan_table

D = [dt.date(2024, 1, i) for i in range(1, 5)]
ROWS = [(1, "a", D[0]), (2, "b", D[0]), (1, "c", D[1]), (3, "d", D[2]), (None, "e", D[0]), (1, "f", None), (3, "g", None), (None, "h", D[3])]


def test_product_files_change_only_their_columns(spark):
    target = spark.createDataFrame([(1, "one", Decimal("1.00"), 5, True), (2, "two", None, None, False), (3, "three", Decimal("3.00"), 7, None)],
                                   "product_id long, name string, price decimal(10,2), stock_qty int, is_active boolean")
    at = lambda day: dt.datetime(2024, 1, day)
    files = [
        ("products_b.csv", 'product_id,price,colour\n1,2.50,red\n4,,blue\n\n3,junk,\n', at(2)),
        ("Products_a.JSON", '[{"product_id": 4, "name": "four", "is_active": true}, {"product_id": 2, "stock_qty": 9.5}]', at(3)),
        ("products_twice.csv", "product_id,name\n1,x\n1,x\n", at(4)), ("products_none.csv", "name\nlost\n", at(4)),
        ("products_broken.json", '{"product_id": ', at(4)), ("products_head.csv", "product_id,name\n", at(5)),
        ("users_1.csv", "product_id,name\n1,wrong table\n", at(6)), ("products_1.txt", "product_id,name\n1,wrong kind\n", at(6)),
        ("products_b.csv", 'product_id,name\n2,"quoted, ""two"""\n', at(7)), ("products_old.json", '{"product_id": 1, "name": "older", "price": 8}', at(1))]
    lake = Lake(new_folder(spark, "products"))
    got = merge_product_files(target, spark.createDataFrame(files, "file_name string, body string, dropped_at timestamp"), lake).collect()
    assert sorted(map(tuple, got)) == [
        (1, "older", Decimal("2.50"), 5, True), (2, 'quoted, "two"', None, None, None), (3, "three", None, 7, None), (4, "four", None, None, True)]
    refused = {r.file_name for r in scan_table(spark, lake.path("checks", "refused_product_files")).collect()}
    assert refused == {"products_twice.csv", "products_none.csv", "products_broken.json"}


def test_records_of_files():
    assert file_records("a.csv", "") == ([], [])
    assert file_records("a.json", '{"a": "", "b": {"c": 1}, "d": 1.5}') == (["a", "b", "d"], [{"a": "", "b": None, "d": "1.5"}])
    assert file_records("a.json", "[1]") is None
