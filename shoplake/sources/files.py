"""Dropped files: CSV with a header or whole-file JSON, appended to bronze tables.

The reader is chosen by the file's suffix, ignoring case.  Any other suffix, or a
missing file, is an error for that file and writes nothing.  Each load adds the file's
base name and the load time and appends; loading the same file twice appends twice.
The number of appended records is observed during the write, not by a second pass.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import run_timestamp
from shoplake.sources.tables import scan_table, table_exists, try_scan_table, write_table

READERS = {".csv": "csv", ".json": "json"}


class RejectedFile(ValueError):
    pass


def scan_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """A CSV file with a header row; all columns are strings when inference is off."""
    return spark.read.csv(path, header=True, inferSchema=infer_schema)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """A whole-file JSON document: one object, or an array of objects."""
    return spark.read.json(path, multiLine=True)


def reader_for(path: str) -> str:
    suffix = os.path.splitext(path)[1].lower()
    if suffix not in READERS:
        raise RejectedFile(f"unsupported file type {suffix or '(none)'}: {os.path.basename(path)}")
    return READERS[suffix]


def read_file(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """The records of one dropped file, by the reader that its suffix names."""
    kind = reader_for(path)
    if not table_exists(spark, path):
        raise RejectedFile(f"missing file: {os.path.basename(path)}")
    df = scan_csv(spark, path, infer_schema) if kind == "csv" else scan_json(spark, path)
    if "_corrupt_record" in df.columns:
        raise RejectedFile(f"not a JSON document: {os.path.basename(path)}")
    return df


def common_types(*frames: DataFrame) -> dict[str, str]:
    """One type per column that holds the values of all frames: numbers widen, the rest is text."""
    types: dict[str, str] = {}
    for name, kind in (pair for frame in frames for pair in frame.dtypes):
        old = types.get(name, kind)
        numbers = {old, kind} <= {"int", "bigint", "double"}
        types[name] = kind if old in (kind, "void") else old if kind == "void" else (
            "double" if "double" in (old, kind) else "bigint") if numbers else "string"
    return {name: "string" if kind == "void" else kind for name, kind in types.items()}


def ingest_file(spark: SparkSession, path: str, table_path: str, run_ts=None,
                infer_schema: bool = True, types: dict[str, str] | None = None) -> int:
    """Append one dropped file to a bronze table; returns the number of records.

    Columns take the types of the table where it has them, else those in `types`; a value
    that does not fit is an error.
    """
    df = read_file(spark, path, infer_schema)
    stored = try_scan_table(spark, table_path)
    known = (types or {}) | (dict(stored.dtypes) if stored is not None else {})
    df = df.select(*(F.col(f"`{c}`").cast(known.get(c, t) if known.get(c, t) != "void" else "string").alias(c) for c, t in df.dtypes))
    df = (df.withColumn("source_file", F.lit(os.path.basename(path)))
            .withColumn("ingested_at", F.lit(run_timestamp(run_ts)).cast("timestamp")))
    seen = Observation(f"load_{abs(hash((path, table_path))) % 10**9}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), table_path, mode="append")
    return int(seen.get.get("rows", 0) or 0)


@dataclass
class Drop:
    path: str
    dropped_at: object
    target: str


LOAD_REPORT = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("dropped_at", T.TimestampType()),
    T.StructField("target", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("rows_loaded", T.LongType())])


def target_of(file_name: str) -> str:
    """The bronze table a file belongs to: the text before its first underscore."""
    return os.path.basename(file_name).split("_", 1)[0]


def ingest_drops(spark: SparkSession, drops: Iterable[Drop], bronze_root: str, run_ts=None,
                 infer_schema: bool = True, strict: bool = True) -> DataFrame:
    """Load each drop in turn into `<bronze_root>/<target>`; one report row per drop.

    With `strict`, the batch raises after all drops, naming every rejected file.
    """
    report, rejected, drops = [], [], list(drops)
    frames: dict[str, list[DataFrame]] = {}
    for d in drops:
        with contextlib.suppress(RejectedFile):  # reported below
            frames.setdefault(d.target, []).append(read_file(spark, d.path, infer_schema))
    types = {target: common_types(*found) for target, found in frames.items()}
    for d in drops:
        try:
            n = ingest_file(spark, d.path, f"{bronze_root}/{d.target}", run_ts, infer_schema, types.get(d.target))
            report.append((os.path.basename(d.path), d.dropped_at, d.target, True, n))
        except RejectedFile as err:
            rejected.append(str(err))
            report.append((os.path.basename(d.path), d.dropped_at, d.target, False, None))
    out = spark.createDataFrame(report, LOAD_REPORT)
    if strict and rejected:
        raise RejectedFile("rejected files: " + "; ".join(rejected))
    return out


# The country lookup --------------------------------------------------------------------

COUNTRY_SCHEMA = T.StructType([T.StructField("country_code", T.StringType()),
                               T.StructField("country_name", T.StringType()),
                               T.StructField("region", T.StringType())])


def load_lookup(spark: SparkSession, csv_path: str, table_path: str,
                schema: T.StructType = COUNTRY_SCHEMA) -> DataFrame:
    """Load a seed CSV with a header as a typed table, replacing an earlier load."""
    df = spark.read.schema(schema).csv(csv_path, header=True)
    write_table(df, table_path, mode="overwrite")
    return scan_table(spark, table_path).select(*schema.fieldNames())
