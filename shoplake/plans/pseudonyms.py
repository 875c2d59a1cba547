"""A copy of users, orders and clicks for analysts that names nobody but joins by person.

Ids are replaced by keyed digests (HMAC-SHA256), computed in Spark expressions.  The secret is in
no table, but Spark's event log and plans hold what is derived from it, so keep them as private.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.lake import Lake
from shoplake.sources.tables import write_and_read

SECRET_KEY = "spark.shoplake.pseudonym.secret"
#: What would name a person, directly or through a parcel, an address on the network or a page.
PERSONAL = ["email", "username", "first_name", "last_name", "phone", "tracking_number", "ip_address", "url", "referrer"]
HARMLESS_PROPERTIES = ["product_id", "quantity", "price", "results_count"]
CLICK_COLUMNS = ["event_id", "session_id", "user_key", "visitor_key", "event_ts", "event_type", "page_type", "device", "browser", "os", "properties"]


def pseudonym(value: Column, kind: str, secret: str) -> Column:
    """HMAC-SHA256 of `kind:value` under the secret, in hexadecimal; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def without_names(table: DataFrame, secret: str) -> DataFrame:
    """The table, row for row, with user_key and visitor_key for its ids and without personal columns."""
    out = table.drop(*PERSONAL)
    for column, name, kind in (("user_id", "user_key", "user"), ("anonymous_id", "visitor_key", "visitor")):
        if column in table.columns:
            out = out.withColumn(column, pseudonym(F.col(column), kind, secret)).withColumnRenamed(column, name)
    if "properties" in table.columns:
        out = out.withColumn("properties", F.map_filter("properties", lambda k, v: k.isin(HARMLESS_PROPERTIES)))
    return out


def pseudonymize_lake(users: DataFrame, orders: DataFrame, clicks: DataFrame, lake: Lake, secret: str) -> DataFrame:
    """Write the three copies into the layer `shared` and return that of the clicks."""
    write_and_read(without_names(users, secret), lake.path("shared", "users"))
    write_and_read(without_names(orders, secret), lake.path("shared", "orders"), partition_by="date_partition")
    return write_and_read(without_names(clicks, secret).select(*CLICK_COLUMNS), lake.path("shared", "clicks"))


def pseudonymize_lake_job(spark: SparkSession, raw_dir: str, secret: str | None = None, lake=None) -> DataFrame:
    """Copies of the silver tables.  Without a secret in the call or the session, a new one is drawn and forgotten."""
    from shoplake.operators.gold import _silver_orders
    from shoplake.operators.sessions import _silver_clicks
    from shoplake.operators.silver import silver_users_from_extracts
    from shoplake.sources.raw import read_raw
    secret = secret or spark.conf.get(SECRET_KEY, None) or secrets.token_hex(32)
    users = silver_users_from_extracts(read_raw(spark, raw_dir, "user_records"))
    return pseudonymize_lake(users, _silver_orders(spark, raw_dir), _silver_clicks(spark, raw_dir), Lake.of(spark, lake, "pseudonyms"), secret)
