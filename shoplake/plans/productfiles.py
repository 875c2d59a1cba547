"""Partial updates of the product table from dropped files.

Files are applied in the order in which they were dropped, and each changes only the columns that
it brings.  As no file deletes a product, the outcome is, per product and column, the value of
the last file that has both.  That is one grouped pass over all files instead of one merge a file.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.lake import Lake
from shoplake.sources.tables import write_and_read

PRODUCT_FILES = r"(?i)^products_.*\.(csv|json)\z"


def _text(value) -> str | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def file_records(name: str, body: str) -> tuple[list[str], list[dict]] | None:
    """(columns, records as text) of a CSV file with a header or of a JSON document; None if it can't be read."""
    if name.lower().endswith(".csv"):
        rows = [r for r in csv.reader(io.StringIO(body)) if r]
        header = rows[0] if rows else []
        return header, [{c: v or None for c, v in zip(header, r)} for r in rows[1:]]
    try:
        found = json.loads(body)
    except ValueError:
        return None
    found = found if isinstance(found, list) else [found]
    if not all(isinstance(r, dict) for r in found):
        return None
    return list(dict.fromkeys(c for r in found for c in r)), [{c: _text(v) for c, v in r.items()} for r in found]


def parse_files(files: DataFrame) -> DataFrame:
    """A row per record of each file: file_name, dropped_at, columns, record; a file that can't be read has one row of NULLs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (name, body) in enumerate(zip(batch.column("file_name").to_pylist(), batch.column("body").to_pylist())):
                columns, records = file_records(name, body) or (None, [None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(records), pa.string()), pa.array([batch.column("dropped_at")[i].as_py()] * len(records), batch.column("dropped_at").type),
                     pa.array([columns] * len(records), pa.list_(pa.string())),
                     pa.array([None if r is None else list(r.items()) for r in records], pa.map_(pa.string(), pa.string()))],
                    ["file_name", "dropped_at", "columns", "record"])

    return files.select("file_name", "dropped_at", "body").mapInArrow(
        run, "file_name string, dropped_at timestamp, columns array<string>, record map<string,string>")


def merge_product_files(target: DataFrame, files: DataFrame, lake: Lake) -> DataFrame:
    """`target` (keyed by product_id) after all product files among `files` (file_name, body, dropped_at).

    Values take the types of the target; empty ones and those that don't fit are NULL, and columns
    that the target lacks are ignored.  A file that can't be read, or that has a NULL or repeated
    product_id, changes nothing and is listed in the table `refused_product_files`.
    """
    records = parse_files(files.where(F.col("file_name").rlike(PRODUCT_FILES)))
    typed = [F.try_element_at("record", F.lit(f.name)).try_cast(f.dataType).alias(f.name) for f in target.schema]
    records = write_and_read(records.select("file_name", "dropped_at", "columns", *typed), lake.path("checks", "product_file_records"))
    file = ["dropped_at", "file_name"]
    refused = (records.groupBy(*file, "product_id").count().where("product_id is null or count > 1")
               .select(*file).distinct())
    refused = write_and_read(refused, lake.path("checks", "refused_product_files"))
    accepted = records.join(refused, file, "left_anti")
    others = [c for c in target.columns if c != "product_id"]
    latest = accepted.groupBy("product_id").agg(*[
        F.max(F.when(F.array_contains("columns", c), F.struct(*file, F.col(c).alias("value")))).alias(f"_{c}") for c in others])
    merged = target.join(latest, "product_id", "full")
    merged = merged.select("product_id", *[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) for c in others])
    return merged.select(*target.columns)


def merge_product_files_job(spark: SparkSession, raw_dir: str, lake=None) -> DataFrame:
    """The latest product snapshot with all dropped product files merged into it."""
    from shoplake.sources.raw import product_table_as_of, read_raw
    lake = Lake.of(spark, lake, "product_files")
    merged = merge_product_files(product_table_as_of(read_raw(spark, raw_dir, "product_records")),
                                 read_raw(spark, raw_dir, "landing_files"), lake)
    return write_and_read(merged, lake.path("bronze", "products"))
