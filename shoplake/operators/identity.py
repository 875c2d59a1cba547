"""Which visitor ids and user ids belong to one person.

Ids that occur together on a click are linked, and a person is everything that a chain of links
connects.  Chains are resolved by turning the links into stars around the smallest id of each
person, with large and small star steps in turn.  Work and shuffles follow the number of links,
never the size of a person, and an id with very many links is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.session import checkpoint_root

#: An id's links are dealt over so many parts, of which only those that hold links exist.
SPREAD = 1024


def _with_lowest(links: DataFrame) -> DataFrame:
    """`links` (a, b) with `low`, the smallest of a and all b that it is linked to."""
    dealt = links.withColumn("_part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    parts = dealt.groupBy("a", "_part").agg(F.min("b").alias("_low"))
    low = F.least("a", F.min("_low").over(Window.partitionBy("a")))
    return dealt.join(parts.select("a", "_part", low.alias("low")), ["a", "_part"]).select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of the links (a, b); the component is its smallest node.

    Nodes are of any type with an order.  Links may repeat, point either way or join a node to
    itself; rows with a NULL end are ignored.  Every round is stored in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where("a is not null and b is not null").select("a", "b")
    alone = ends.where("a = b").select("a", "b")
    links = ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        # Large star: neighbours above a node move to its smallest neighbour.
        both = links.union(links.select("b", "a"))
        links = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: what lies below a node moves there too, and so does the node.
        below = _with_lowest(links)
        links = (below.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(below.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if before == state:
            break
    roots = links.select("b").union(alone.select("b")).distinct().join(links.select(F.col("a").alias("b")), "b", "left_anti")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def resolve_visitors(clicks: DataFrame) -> DataFrame:
    """One row per anonymous_id and user_id of the clicks: the person it belongs to and its clicks.

    A person is named after their smallest user_id or, without one, their lowest anonymous_id.
    """
    # User ids come first in this order, numerically, then visitor ids by code point.
    user = F.when(F.col("user_id").isNotNull(), F.struct(F.lit(0).alias("kind"), F.col("user_id").alias("number"), F.lit("").alias("text")))
    visitor = F.when(F.col("anonymous_id").isNotNull(),
                     F.struct(F.lit(1).alias("kind"), F.lit(0).cast("long").alias("number"), F.col("anonymous_id").alias("text")))
    pairs = (clicks.groupBy("user_id", "anonymous_id").agg(F.count("*").alias("clicks"))
             .select(user.alias("a"), visitor.alias("b"), "clicks").checkpoint())
    ids = (pairs.select("a", "clicks").union(pairs.select("b", "clicks")).where("a is not null")
           .groupBy(F.col("a").alias("node")).agg(F.sum("clicks").alias("clicks")))
    found = ids.join(connected_components(pairs), "node", "left").withColumn("person", F.coalesce("component", "node"))
    name = lambda c, kinds: F.when(F.col(f"{c}.kind") == 0, F.concat(F.lit(kinds[0]), F.col(f"{c}.number").cast("string"))).otherwise(
        F.concat(F.lit(kinds[1]), F.col(f"{c}.text")))
    return found.select(F.when(F.col("node.kind") == 0, "user").otherwise("anonymous").alias("id_type"),
                        name("node", ("", "")).alias("id_value"), name("person", ("user:", "anonymous:")).alias("person_id"), "clicks")


def resolve_visitors_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons behind the ids of the silver clicks."""
    from shoplake.operators.sessions import _silver_clicks
    checkpoint_root(spark)
    return resolve_visitors(_silver_clicks(spark, raw_dir))
