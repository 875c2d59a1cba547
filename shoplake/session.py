"""Session settings, run timestamps and the shared work folder.

Jobs write their tables below the folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage;
in local mode a private temporary folder is taken when it is unset.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lake tables, checkpoints and lineage cuts."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="shoplake-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_timestamp(run_ts: _dt.datetime | str | None = None) -> _dt.datetime:
    """The run's clock: an explicit UTC time, or now, to microseconds."""
    if run_ts is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return run_ts


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
