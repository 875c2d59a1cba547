"""Keyed upserts, insert-if-absent and incremental refresh of the daily marts.

An incremental refresh reads the target's latest date once (a single value), then
recomputes only the days from that date minus a lookback and merges them in by date: each
recomputed day replaces its row, other days, and the row without a date, stay as they were,
and nothing is deleted.  The target is never read and overwritten by the same plan.  A missing or empty target gets a full
build.  Late rows older than the lookback are missed by design; the replay below
measures how many.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.session import new_folder
from shoplake.sources.tables import scan_table, try_scan_table, write_and_read

LOOKBACK_DAYS = 3
#: Cutoff of a target that holds rows without any date.
NO_DATE_CUTOFF = _dt.date(2023, 1, 1)


def _one_row_per_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source as it is; running it fails if a key has several rows."""
    rows = source.groupBy(*keys).agg(F.count("*").alias("_n"), F.first(F.struct(*source.columns)).alias("_row"))
    several = F.raise_error(F.concat(F.lit(f"several source rows for one key of {', '.join(keys)}: "), F.to_json(F.struct(*keys))))
    return rows.select(F.when(F.col("_n") == 1, F.col("_row")).otherwise(several).alias("_row")).select("_row.*")


def upsert_by_key(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  update: Sequence[str] | None = None) -> DataFrame:
    """Matched keys take the source row (NULLs included), new keys are added, the
    rest of the target stays.  A missing target is the source.

    With `update`, matched keys take only those columns.  A key with several source
    rows is an error, because either could win.
    """
    source = _one_row_per_key(source, keys)
    if target is None:
        return source
    keys = list(keys)
    keep = target.join(source.select(*keys), keys, "left_anti")
    if update is None:
        return keep.unionByName(source.select(*target.columns))
    changed = target.drop(*update).join(source.select(*keys, *update), keys).select(*target.columns)
    new = source.join(target.select(*keys), keys, "left_anti")
    return keep.unionByName(changed).unionByName(new.select(*target.columns))


def upsert_into_table(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert into the plain table at `path`, creating it if it is missing.

    The merged rows are complete in a copy of their own before the table is replaced.
    """
    merged = upsert_by_key(try_scan_table(spark, path), source, keys)
    staged = write_and_read(merged, new_folder(spark, "upsert"))
    return write_and_read(staged, path)


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds rows of unseen keys; existing rows win and are never updated."""
    fresh = source.dropDuplicates(list(keys))
    if target is None:
        return fresh
    new = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def latest_date(spark: SparkSession, path: str, date_col: str) -> tuple[bool, _dt.date | None]:
    """(has rows, latest non-NULL date) of a table; (False, None) when it is missing."""
    t = try_scan_table(spark, path)
    if t is None:
        return False, None
    row = t.agg(F.count(F.lit(1)).alias("n"), F.max(date_col).alias("m")).first()
    return row["n"] > 0, row["m"]


def refresh_cutoff(spark: SparkSession, path: str, date_col: str, lookback: int = LOOKBACK_DAYS) -> _dt.date | None:
    """First day that a refresh of the mart at `path` recomputes; None for a full build."""
    has_rows, latest = latest_date(spark, path, date_col)
    if not has_rows:
        return None
    return latest - _dt.timedelta(days=lookback) if latest else NO_DATE_CUTOFF


def refresh_incrementally(spark: SparkSession, fresh: DataFrame, path: str, date_col: str,
                          lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Merge the recomputed recent days of `fresh` into the mart at `path` by date.

    A mart has one row a day, so it is small and written whole, in one piece and complete
    before it replaces the old one.
    """
    cutoff = refresh_cutoff(spark, path, date_col, lookback)
    if cutoff is None:
        return write_and_read(fresh, path)
    recent = write_and_read(fresh.where(F.col(date_col) >= F.lit(cutoff)), new_folder(spark, "recent-days"))
    stored = scan_table(spark, path).select(*fresh.columns)
    merged = stored.join(recent.select(date_col), date_col, "left_anti").select(*fresh.columns).unionByName(recent)
    return write_and_read(write_and_read(merged, new_folder(spark, "merged-mart")), path)


# Incremental marts ----------------------------------------------------------------------


def refresh_daily_revenue(spark: SparkSession, order_feed: DataFrame, path: str,
                          lookback: int = LOOKBACK_DAYS, run_ts=None) -> DataFrame:
    """Incremental refresh of the all-orders revenue mart from the order messages."""
    from shoplake.operators.marts import daily_revenue_all_orders, order_fulfillment
    from shoplake.operators.staging import stage_orders
    from shoplake.sources.raw import decode_orders
    cutoff = refresh_cutoff(spark, path, "order_date", lookback)
    if cutoff is not None:
        # Only messages that may hold an order of the recomputed days are decoded.
        created = F.regexp_extract_all("value", F.lit(r'"created_at"\s*:\s*"\s*(\d{4}-\d{2}-\d{2})'), F.lit(1))
        order_feed = order_feed.where(F.exists(created, lambda day: day >= F.lit(str(cutoff))))
    fresh = daily_revenue_all_orders(order_fulfillment(stage_orders(decode_orders(order_feed))), run_ts)
    return refresh_incrementally(spark, fresh, path, "order_date", lookback)


def refresh_funnel(spark: SparkSession, click_feed: DataFrame, path: str,
                   lookback: int = LOOKBACK_DAYS, run_ts=None) -> DataFrame:
    """Incremental refresh of the funnel mart; sessions are formed before the date cut."""
    from shoplake.operators.marts import conversion_funnel_pct
    from shoplake.operators.sessions import session_events
    from shoplake.operators.staging import stage_clickstream
    from shoplake.sources.raw import decode_clicks
    fresh = conversion_funnel_pct(session_events(stage_clickstream(decode_clicks(click_feed))), run_ts)
    return refresh_incrementally(spark, fresh, path, "session_date", lookback)


# Replay of nightly runs -----------------------------------------------------------------


def _first_run(ts_col: str, first_night: _dt.datetime, nights: int):
    """Index (from 1) of the first nightly run that sees a message, NULL if none does."""
    secs = F.unix_seconds(F.col(ts_col)) - int(first_night.replace(tzinfo=_dt.timezone.utc).timestamp())
    idx = F.when(secs < 0, F.lit(1)).otherwise(F.floor(secs / 86400).cast("int") + 2)
    return F.when(idx <= nights, idx)


def _run_of_each_date(seen: DataFrame, date_col: str, nights: int, lookback: int) -> DataFrame:
    """For every date, the last run whose cutoff was on or before it.

    The target's latest date after run r is the latest date seen by run r; the cutoff
    of run r is that of run r - 1 minus the lookback (no cutoff on a full build).
    Cutoffs never decrease, so a running maximum over runs and dates sorted together
    gives each date its run.  Both inputs hold one row per night or per day.
    """
    spark = seen.sparkSession
    per_run = seen.groupBy("_run").agg(F.max(date_col).alias("_max"))
    runs = spark.range(1, nights + 1).select(F.col("id").cast("int").alias("_run"))
    runs = runs.join(per_run, "_run", "left")
    upto = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("_latest", F.max("_max").over(upto))
    runs = runs.withColumn("_prev_latest", F.lag("_latest").over(Window.orderBy("_run")))
    runs = runs.withColumn("_cutoff", F.date_sub("_prev_latest", lookback))
    full = runs.where(F.col("_cutoff").isNull()).agg(F.max("_run").alias("_last_full"))
    events = (runs.where(F.col("_cutoff").isNotNull())
              .select(F.col("_cutoff").alias("_at"), F.lit(0).alias("_kind"), "_run"))
    dates = (seen.where(F.col(date_col).isNotNull()).select(F.col(date_col).alias("_at")).distinct()
             .select("_at", F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("_run")))
    order = Window.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.unionByName(dates).withColumn("_r", F.max("_run").over(order))
    last_full = full.scalar()
    per_date = (merged.where(F.col("_kind") == 1)
                .select(F.col("_at").alias(date_col),
                        F.greatest(F.coalesce("_r", F.lit(0)), last_full).alias("_run_for_date")))
    return per_date, last_full


def replay_nightly_revenue(spark: SparkSession, order_feed: DataFrame, first_night, last_night,
                           lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The revenue mart after nightly incremental runs, against the full result.

    Runs happen at midnight UTC from `first_night` to `last_night`; each sees the
    messages that reached the broker before it.  Computed in one plan: every order row
    is counted for its date when the run that last recomputed that date could see it.
    """
    from shoplake.operators.marts import daily_revenue_all_orders, order_fulfillment
    from shoplake.operators.staging import stage_orders
    from shoplake.sources.raw import decode_orders
    first = _dt.datetime.combine(_dt.date.fromisoformat(str(first_night)), _dt.time())
    nights = (_dt.date.fromisoformat(str(last_night)) - first.date()).days + 1
    rows = order_fulfillment(stage_orders(decode_orders(order_feed), keep=("kafka_timestamp",)),
                             keep=("kafka_timestamp",))
    rows = rows.withColumn("_run", _first_run("kafka_timestamp", first, nights))
    seen = rows.where(F.col("_run").isNotNull())
    per_date, last_full = _run_of_each_date(seen, "order_date", nights, lookback)
    dated = seen.join(per_date, "order_date", "inner").where(F.col("_run") <= F.col("_run_for_date"))
    undated = seen.where(F.col("order_date").isNull() & (F.col("_run") <= last_full)).withColumn(
        "_run_for_date", last_full)
    counted = dated.unionByName(undated)
    mart = daily_revenue_all_orders(counted).drop("updated_at")
    run_time = counted.groupBy(F.col("order_date").alias("_d")).agg(F.max("_run_for_date").alias("_r"))
    mart = mart.join(run_time, mart["order_date"].eqNullSafe(run_time["_d"]), "left").drop("_d")
    mart = mart.withColumn("updated_at", (F.lit(first).cast("timestamp")
                                          + F.make_interval(days=F.col("_r") - 1))).drop("_r")
    full = daily_revenue_all_orders(rows).select(F.col("order_date").alias("_d"),
                                                 F.col("gross_revenue").alias("full_revenue"))
    out = mart.join(full, mart["order_date"].eqNullSafe(full["_d"]), "left").drop("_d")
    return out.withColumn("missed", ~F.col("full_revenue").eqNullSafe(F.col("gross_revenue")))


# Jobs --------------------------------------------------------------------------------

FIRST_NIGHT = "2024-01-02"
LAST_NIGHT = "2024-07-08"


def replay_nightly_revenue_job(spark: SparkSession, raw_dir: str, first_night=FIRST_NIGHT,
                               last_night=LAST_NIGHT) -> DataFrame:
    from shoplake.sources.raw import read_raw
    return replay_nightly_revenue(spark, read_raw(spark, raw_dir, "order_feed"), first_night, last_night)


def replay_nightly_funnel(spark: SparkSession, click_feed: DataFrame, first_night, last_night,
                          lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The funnel mart after nightly incremental runs, against the full result.

    Each run forms sessions from the clicks it sees.  A session's state as of a run is
    the running aggregate of its events by the run that first sees them, one row per
    session and run in which it changed; a date's row is built from the states valid
    at the last run that recomputed that date.  One plan, whatever the number of runs.
    """
    from shoplake.operators.marts import conversion_funnel_pct
    from shoplake.operators.sessions import STAGED_SESSION_GRAIN, session_events
    from shoplake.operators.staging import stage_clickstream
    from shoplake.sources.raw import decode_clicks
    first = _dt.datetime.combine(_dt.date.fromisoformat(str(first_night)), _dt.time())
    nights = (_dt.date.fromisoformat(str(last_night)) - first.date()).days + 1
    key = list(STAGED_SESSION_GRAIN)
    rows = stage_clickstream(decode_clicks(click_feed), keep=("kafka_timestamp",))
    rows = rows.withColumn("_run", _first_run("kafka_timestamp", first, nights))
    seen = rows.where(F.col("_run").isNotNull())
    parts = (seen.groupBy(*key, "_run")
             .agg(F.min("event_ts").alias("_min"), F.max("event_ts").alias("_max"),
                  F.count(F.lit(1)).alias("_n"),
                  F.count_if(F.col("event_type") == "add_to_cart").alias("_cart"),
                  F.count_if(F.col("event_type") == "purchase").alias("_buy")))
    by_key = Window.partitionBy(*key).orderBy("_run")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = parts.select(
        *key, "_run",
        F.min("_min").over(upto).alias("session_start"), F.max("_max").over(upto).alias("session_end"),
        F.sum("_n").over(upto).alias("event_count"),
        F.sum("_cart").over(upto).alias("add_to_cart_events"),
        F.sum("_buy").over(upto).alias("purchase_events"),
        F.lead("_run").over(by_key).alias("_next"))
    states = (states.withColumn("session_date", F.to_date("session_start"))
              .withColumn("converted", F.col("purchase_events") > 0))
    per_date, _ = _run_of_each_date(states, "session_date", nights, lookback)
    chosen = (states.join(per_date, "session_date")
              .where((F.col("_run") <= F.col("_run_for_date"))
                     & (F.col("_next").isNull() | (F.col("_next") > F.col("_run_for_date")))))
    mart = conversion_funnel_pct(chosen).drop("updated_at")
    mart = mart.join(per_date, "session_date", "left").withColumn(
        "updated_at", F.lit(first).cast("timestamp") + F.make_interval(days=F.col("_run_for_date") - 1)
    ).drop("_run_for_date")
    full = conversion_funnel_pct(session_events(rows)).select(
        "session_date", F.col("total_sessions").alias("full_total_sessions"),
        F.col("sessions_with_cart").alias("_full_cart"), F.col("converted_sessions").alias("_full_conv"))
    out = mart.join(full, "session_date", "left")
    missed = ~(F.col("total_sessions").eqNullSafe(F.col("full_total_sessions"))
               & F.col("sessions_with_cart").eqNullSafe(F.col("_full_cart"))
               & F.col("converted_sessions").eqNullSafe(F.col("_full_conv")))
    return out.withColumn("missed", missed).drop("_full_cart", "_full_conv")


def replay_nightly_funnel_job(spark: SparkSession, raw_dir: str, first_night=FIRST_NIGHT,
                              last_night=LAST_NIGHT) -> DataFrame:
    from shoplake.sources.raw import read_raw
    return replay_nightly_funnel(spark, read_raw(spark, raw_dir, "click_feed"), first_night, last_night)
