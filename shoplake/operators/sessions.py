"""Sessions, event gaps and gap-based activity sessions.

A single session id can hold a large share of all clicks (a crawler, say).  Ordered
windows over a session would put all of its events into one task, so the gap logic
partitions by (session id, hour of the event) instead and stitches the hours together
through one small summary row per session-hour: the previous event of the first event
in an hour is the last event of the session's previous non-empty hour.  The result is
exact; no task ever holds more than one hour of one session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import (
    elapsed_minutes_exact,
    elapsed_minutes_whole_seconds,
)
from shoplake.plans.lake import Lake
from shoplake.sources.tables import write_and_read

SESSION_GRAIN = ("session_id", "user_id", "device", "browser", "os")
STAGED_SESSION_GRAIN = ("session_id", "user_id", "device", "browser")
SESSION_TIMEOUT_MIN = 30
_BUCKET = "_bucket"


def _with_previous(events: DataFrame, key: str, ts: str, tie: str) -> DataFrame:
    """Adds `_prev_ts`: the time of the preceding event of the same key in (ts, tie) order."""
    e = events.withColumn(_BUCKET, F.date_trunc("hour", F.col(ts)))
    local = Window.partitionBy(key, _BUCKET).orderBy(F.col(ts), F.col(tie))
    e = e.withColumn("_local_prev", F.lag(ts).over(local))
    hours = (e.groupBy(key, _BUCKET).agg(F.max(ts).alias("_last"))
             .withColumn("_hour_prev", F.lag("_last").over(Window.partitionBy(key).orderBy(_BUCKET)))
             .drop("_last"))
    return (e.join(hours, [key, _BUCKET], "left")
             .withColumn("_prev_ts", F.coalesce("_local_prev", "_hour_prev"))
             .drop("_local_prev", "_hour_prev"))


def event_gaps(silver: DataFrame) -> DataFrame:
    """Previous event time within the session and the minutes since it.

    Order is (event_ts, event_id); the gap is taken in whole seconds.  Events without a
    session id get NULL in both and skip the window entirely.
    """
    keyed = silver.where(F.col("session_id").isNotNull()).select("event_id", "session_id", "event_ts")
    withp = _with_previous(keyed, "session_id", "event_ts", "event_id").select(
        "event_id", "session_id", "event_ts", F.col("_prev_ts").alias("prev_event_ts"))
    withp = withp.withColumn("time_since_prev_min",
                             elapsed_minutes_whole_seconds("prev_event_ts", "event_ts"))
    loose = silver.where(F.col("session_id").isNull()).select(
        "event_id", "session_id", "event_ts",
        F.lit(None).cast("timestamp").alias("prev_event_ts"),
        F.lit(None).cast("double").alias("time_since_prev_min"))
    return withp.unionByName(loose)


def gap_session_numbers(events: DataFrame, key: str = "session_id", ts: str = "event_ts",
                        tie: str = "event_id", timeout_min: int = SESSION_TIMEOUT_MIN) -> DataFrame:
    """Adds `activity_no`: the number of the activity session of each event within its key.

    A new activity session starts at the first event of a key and after every gap
    strictly longer than the timeout; a gap of exactly the timeout does not split.
    """
    timeout_us = timeout_min * 60 * 1_000_000
    e = _with_previous(events, key, ts, tie)
    e = e.withColumn("_start", (F.col("_prev_ts").isNull()
                                | ((F.unix_micros(ts) - F.unix_micros("_prev_ts")) > timeout_us)).cast("long"))
    local = (Window.partitionBy(key, _BUCKET).orderBy(F.col(ts), F.col(tie))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("_local_no", F.sum("_start").over(local))
    before = (Window.partitionBy(key).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    hours = (e.groupBy(key, _BUCKET).agg(F.sum("_start").alias("_starts"))
             .withColumn("_offset", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
             .drop("_starts"))
    return (e.join(hours, [key, _BUCKET], "left")
             .withColumn("activity_no", F.col("_offset") + F.col("_local_no"))
             .drop("_offset", "_local_no", "_start", "_prev_ts", _BUCKET))


def sessionize_by_gap(silver: DataFrame, key: str = "session_id",
                      timeout_min: int = SESSION_TIMEOUT_MIN) -> DataFrame:
    """Activity sessions per key: split wherever consecutive events are more than the
    timeout apart.  One row per activity session."""
    keyed = silver.where(F.col(key).isNotNull()).select(key, "event_id", "event_ts")
    numbered = gap_session_numbers(keyed, key, "event_ts", "event_id", timeout_min)
    return (numbered.groupBy(key, "activity_no")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("event_count"))
            .withColumn("session_duration_min", elapsed_minutes_exact("session_start", "session_end"))
            .select(key, "session_start", "session_end", "event_count", "session_duration_min"))


def session_rollup(silver: DataFrame, grain: Sequence[str] = SESSION_GRAIN) -> DataFrame:
    """Silver clicks to sessions at the given grain (NULL is a value of its own).

    Counts of cart adds and purchases match the event type exactly; visited pages are
    the sorted distinct page types.  Duration is taken between whole seconds.
    """
    return (silver.groupBy(*grain)
            .agg(F.min("event_ts").alias("session_start"),
                 F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.array_sort(F.collect_set("page_type")).alias("pages_visited"),
                 F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_count"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchase_count"))
            .select(*grain, "session_start", "session_end", "event_count",
                    F.size("pages_visited").cast("bigint").alias("unique_pages"),
                    "add_to_cart_count", "purchase_count", "pages_visited",
                    F.to_date("session_start").alias("date_partition"),
                    elapsed_minutes_whole_seconds("session_start", "session_end").alias("session_duration_min"),
                    (F.col("purchase_count") > 0).alias("converted")))


def session_events(staged: DataFrame, grain: Sequence[str] = STAGED_SESSION_GRAIN) -> DataFrame:
    """Staged clicks to sessions for the SQL models; repeats count, durations keep
    microseconds and the date is that of the first event."""
    return (staged.groupBy(*grain)
            .agg(F.min("event_ts").alias("session_start"),
                 F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.size(F.collect_set("page_type")).cast("bigint").alias("unique_page_types"),
                 F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchase_events"),
                 F.count_if(F.col("event_type") == "search").alias("search_events"))
            .select(*grain, "session_start", "session_end", "event_count", "unique_page_types",
                    "add_to_cart_events", "purchase_events", "search_events",
                    elapsed_minutes_exact("session_start", "session_end").alias("session_duration_min"),
                    F.to_date("session_start").alias("session_date"),
                    (F.col("purchase_events") > 0).alias("converted")))


# Jobs --------------------------------------------------------------------------------


def _silver_clicks(spark, raw_dir, run_ts=None):
    from shoplake.operators.silver import clean_clickstream
    from shoplake.sources.raw import bronze_clicks
    return clean_clickstream(bronze_clicks(spark, raw_dir, run_ts))


def build_sessions(spark: SparkSession, raw_dir: str, lake=None, run_ts=None) -> DataFrame:
    """Roll the silver clicks up into sessions; overwrite the sessions table by date."""
    lake = Lake.of(spark, lake, "build_sessions")
    df = session_rollup(_silver_clicks(spark, raw_dir, run_ts))
    return write_and_read(df, lake.path("silver", "sessions"), partition_by="date_partition")


def event_gaps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Previous event and gap for every silver click."""
    return event_gaps(_silver_clicks(spark, raw_dir))


def sessionize_by_gap_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-based activity sessions of the silver clicks, 30-minute timeout."""
    return sessionize_by_gap(_silver_clicks(spark, raw_dir))
