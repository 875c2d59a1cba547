"""Operational databases over JDBC: parallel range reads and keyed upserts.

Reads split a numeric key into ranges so that every executor opens its own
connection; an optional predicate is pushed into the database.  Upserts write the rows
in parallel to a staging table and then apply one MERGE in the database, which gives a
single transaction per table: new keys are inserted, existing keys take the new
non-key values, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = 10_000


def scan_jdbc(spark: SparkSession, url: str, table: str, where: str | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table; with a partition column the key range is read in parallel."""
    source = f"(SELECT * FROM {table} WHERE {where}) src" if where else table
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", source)
              .option("fetchsize", FETCH_SIZE))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower is None or upper is None:
            bounds = (spark.read.format("jdbc").option("url", url)
                      .option("dbtable", f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi "
                                         f"FROM {source}) b").load().first())
            lower, upper = bounds[0], bounds[1]
        if lower is not None and upper is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(lower)).option("upperBound", int(upper) + 1)
                      .option("numPartitions", num_partitions))
    return reader.load()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """The SQL MERGE that upserts a staging table into its target by key."""
    on = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in keys)
    sets = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in columns if c not in keys)
    cols = ", ".join(_quote(c) for c in columns)
    vals = ", ".join(f"s.{_quote(c)}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def export_jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str],
                       properties: dict | None = None) -> None:
    """Upsert a DataFrame into a keyed table in one database transaction."""
    staging = f"{table}_staging"
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging).mode("overwrite")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    jvm = df.sparkSession.sparkContext._jvm
    login = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        login.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(table, staging, df.columns, keys))
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def ingest_jdbc_snapshot(spark: SparkSession, url: str, tables: Sequence[str], bronze_root: str,
                         run_ts=None, partition_columns: dict | None = None,
                         where: dict | None = None) -> dict[str, DataFrame]:
    """Extract each operational table in full into `<bronze_root>/<table>`, replacing it.

    Tables with an entry in `partition_columns` are read in parallel key ranges;
    predicates in `where` run in the database.
    """
    from shoplake.plans.serving import extract_snapshot
    out = {}
    for table in tables:
        col = (partition_columns or {}).get(table)
        src = scan_jdbc(spark, url, table, (where or {}).get(table), partition_column=col)
        out[table] = extract_snapshot(src, f"{bronze_root}/{table}", run_ts)
    return out
