from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import customer_tier, parse_timestamp, round_quotient, valid_email
from shoplake.operators.marts import product_dimension


def test_parse_timestamp_accepts_iso_local_only(spark):
    cases = ["2024-01-01T10:00:00.123456", "2024-01-01 10:00:00", "yesterday", "", "junk",
             "2024-13-45T99:00:00", "31/02/2024 10:00", "2024-02-30T10:00:00", "2024-01-01",
             "2024-01-01T10:00:00Z", "2024-01-01T10:00:00\n"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_timestamp("s").alias("t")).collect()}
    assert str(got["2024-01-01T10:00:00.123456"]) == "2024-01-01 10:00:00.123456"
    assert str(got["2024-01-01 10:00:00"]) == "2024-01-01 10:00:00"
    for bad in cases[2:]:
        assert got[bad] is None, bad


def test_valid_email_shapes(spark):
    # Addresses made up for the test.
    cases = {"User1@Example.com": True, " user1@example.com": False, "user1@example.com\n": False,
             "user1example.com": False, "user1@example.c": False, "çeő@letters.test": False,
             "a.b+c_d%e-f@sub.example.org": True, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r["e"]: r["v"] for r in df.select("e", valid_email("e").alias("v")).collect()}
    assert got == cases


def test_round_quotient_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (-1, 8), (-3, 8), (2, 3), (1, 0), (5, 1)], "n long, d long")
    got = [r[0] for r in df.select(round_quotient("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.38"), Decimal("-0.13"), Decimal("-0.38"),
                   Decimal("0.67"), None, Decimal("5.00")]


def test_customer_tiers_and_bounds(spark):
    # One cent to each side of every bound.
    cases = {1000.01: "platinum", 1000.0: "platinum", 999.99: "gold", 500.0: "gold", 499.99: "silver",
             100.0: "silver", 99.99: "bronze", 0.0: "bronze", -3.0: "bronze", None: "bronze"}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", customer_tier("v").alias("t")).collect()} == cases


def test_product_bands(spark):
    rows = [(1, -1, "4.5"), (2, 0, "3.5"), (3, 9, "2.5"), (4, 10, "2.4"), (5, None, None)]
    df = spark.createDataFrame(rows, "product_id long, stock_qty int, r string").select(
        "product_id", F.lit("s").alias("sku"), F.lit("n").alias("product_name"), F.lit("c").alias("category"),
        F.lit("x").alias("subcategory"), F.lit("b").alias("brand"), F.lit(1).cast("decimal(10,2)").alias("price"),
        F.lit(0).cast("decimal(5,4)").alias("discount_pct"), F.lit(1).cast("decimal(10,2)").alias("final_price"),
        "stock_qty", F.col("r").cast("decimal(3,1)").alias("rating"), F.lit(1).alias("review_count"),
        F.lit(True).alias("is_active"), F.current_timestamp().alias("created_at"),
        F.current_timestamp().alias("updated_at"))
    got = {r["product_id"]: (r["stock_status"], r["rating_band"]) for r in product_dimension(df).collect()}
    assert got == {1: ("low_stock", "excellent"), 2: ("out_of_stock", "good"), 3: ("low_stock", "average"),
                   4: ("in_stock", "poor"), 5: ("in_stock", "poor")}


def test_calendar_parts(spark):
    import datetime as dt
    from shoplake.operators.marts import calendar
    rows = {r["date_day"]: r for r in calendar(spark, "2023-01-01", "2024-12-31").collect()}
    assert len(rows) == 731
    jan1 = rows[dt.date(2023, 1, 1)]
    assert jan1["day_of_week"] == 0 and jan1["week_of_year"] == 52 and jan1["is_weekend"]
    assert jan1["day_name"] == "Sunday   " and jan1["month_name"] == "January  "
    assert rows[dt.date(2024, 2, 29)]["month_end"] == dt.date(2024, 2, 29)
    assert rows[dt.date(2023, 5, 3)]["year_quarter"] == "2023-Q2"
