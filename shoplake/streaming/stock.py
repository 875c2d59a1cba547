"""Stock left per product between two extracts, kept current from the order stream.

Stream state holds the newest version of each order, so a version that changes or cancels an order
gives back what the one before had taken.  The stream only emits changes of units per product.  Each
micro-batch stores its changes in a folder of its own, which a replayed batch replaces.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplake.functions import completed, normalize_text, parse_timestamp
from shoplake.operators.silver import usable_order
from shoplake.sources.raw import decode_orders
from shoplake.sources.tables import try_scan_table, write_table
from shoplake.streaming.ingest import stream_source

#: Every so many batches the changes since the last total are added up, so readers open few folders.
TOTAL_EVERY = 100


def order_versions(bronze_orders: DataFrame, since: int) -> DataFrame:
    """(order_id, updated, sent, lines) of each message; `lines` is a JSON list of [product, quantity].

    Only versions that take stock have lines: valid, completed and created after `since`, in
    microseconds.  A missing time ranks before all others.
    """
    taken = F.transform(F.filter("items", lambda i: i["product_id"].isNotNull() & i["quantity"].isNotNull()),
                        lambda i: F.array(i["product_id"], i["quantity"].cast("long")))
    counts = usable_order() & completed(normalize_text("status")) & (F.unix_micros(parse_timestamp("created_at")) > since)
    rank = lambda time: F.coalesce(F.unix_micros(time), F.lit(-2**63))
    return bronze_orders.where("order_id is not null").select(
        "order_id", rank(parse_timestamp("updated_at")).alias("updated"), rank(F.col("kafka_timestamp")).alias("sent"),
        F.coalesce(F.when(counts, F.to_json(taken)), F.lit("[]")).alias("lines"))


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Units per product that the newest version of one order takes beyond the version held so far."""
    held = tuple(state.get) if state.exists else None
    versions = [v for rows in batches for v in zip(rows["updated"].tolist(), rows["sent"].tolist(), rows["lines"])]
    newest = max(versions if held is None else [held, *versions])
    if newest == held:
        return
    state.update(newest)
    units = Counter()
    for version, sign in ((newest, 1), (held, -1)):
        for product, quantity in json.loads(version[2]) if version else ():
            units[product] += sign * quantity
    units = {product: n for product, n in units.items() if n}
    yield pd.DataFrame({"product_id": list(units), "units": list(units.values())}, dtype="int64")


def add_units(changes: DataFrame, batch_id: int, path: str) -> None:
    """Store the changes of one micro-batch; every `TOTAL_EVERY`th batch stores the total so far."""
    before = try_scan_table(changes.sparkSession, path) if batch_id and batch_id % TOTAL_EVERY == 0 else None
    if before is not None:
        before = before.where(F.col("batch").between(batch_id - TOTAL_EVERY, batch_id - 1))
        changes = changes.unionByName(before.select("product_id", "units"))
    write_table(changes.groupBy("product_id").agg(F.sum("units").alias("units")), f"{path}/batch={batch_id}", mode="overwrite")


def stream_units_sold(spark: SparkSession, source: str, snapshot: DataFrame, path: str, checkpoint: str,
                      max_per_trigger: int | None = None, available_now: bool = True,
                      fmt: str = "files", kafka_options: dict | None = None) -> StreamingQuery:
    """Keep the units sold per product since a product extract current; read them with `stock_left`.

    A new extract needs a new `path` and `checkpoint`.  With very many orders between two extracts,
    let the session keep stream state in RocksDB instead of memory.
    """
    since = snapshot.select(F.coalesce(F.max(F.unix_micros("extracted_at")), F.lit(0))).first()[0]
    feed = stream_source(spark, source, fmt=fmt, max_per_trigger=max_per_trigger, kafka_options=kafka_options)
    changes = order_versions(decode_orders(feed, F.current_timestamp()), since).groupBy("order_id").applyInPandasWithState(
        _changes, "product_id long, units long", "updated long, sent long, lines string", "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, n: add_units(df, n, path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stock_left(snapshot: DataFrame, path: str) -> DataFrame:
    """Each product of the extract with its stock then, the units sold since and what is left.

    Oversold products have a negative rest; an unknown stock leaves an unknown rest.
    """
    products = snapshot.select("product_id", "stock_qty")
    changes = try_scan_table(snapshot.sparkSession, path)
    if changes is None:
        sold = products.select("product_id", F.lit(0).cast("long").alias("units")).limit(0)
    else:
        last_total = changes.select(F.max(F.col("batch") - F.col("batch") % TOTAL_EVERY)).scalar()
        sold = changes.where(F.col("batch") >= last_total).groupBy("product_id").agg(F.sum("units").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("long")
    return products.join(sold, "product_id", "left").select(
        "product_id", "stock_qty", units.alias("units_sold"), (F.col("stock_qty") - units).alias("stock_left"))
