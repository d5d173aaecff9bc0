"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _times_odd(number: Column) -> Column:
    """A long times an odd constant, modulo 2 ** 64: one-to-one."""
    product = number.cast("decimal(19,0)") * F.lit(712490437012965313).cast("decimal(18,0)")
    return (F.pmod(product, F.lit(Decimal(2**64))) - F.lit(Decimal(2**63))).cast("long")


def _scattered(node: Column) -> Column:
    """A one-to-one scramble of a long, so that label order is unrelated to
    the order of ids and chains of ever smaller labels stay short."""
    first = _times_odd(node)
    return _times_odd(first.bitwiseXOR(F.shiftrightunsigned(first, 32)))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (``node``, ``component``) per node of the undirected links;
    ``component`` is an arbitrary long shared by exactly the connected nodes.

    Every round maps each node to its smallest neighbour and keeps the links
    between different images, so the graph shrinks geometrically.  Each
    round's tables are written to the shared checkpoint folder.  A node with
    very many links is only ever the key of a partial minimum or of a join
    between two written tables, which adaptive execution splits.

    Links with a null end and links from a node to itself are ignored; an
    empty link table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    ends = materialize(links.filter(a.isNotNull() & b.isNotNull() & (a != b)).select(a, b).distinct())
    edges = ends.select(_scattered(a).alias("_u"), _scattered(b).alias("_v"))
    labels = ends.select(F.explode(F.array(a, b)).alias("node")).distinct().withColumn("_l", _scattered(F.col("node")))
    while not edges.isEmpty():
        u, v = F.col("_u"), F.col("_v")
        both = edges.select(F.explode(F.array(F.struct(u, v), F.struct(v.alias("_u"), u.alias("_v")))).alias("e")).select("e.*")
        hook = materialize(both.groupBy("_u").agg(F.min("_v").alias("_m")).select("_u", F.least("_u", "_m").alias("_m")))
        to_v = hook.select(F.col("_u").alias("_v"), F.col("_m").alias("_n"))
        edges = materialize(
            edges.join(hook, "_u").join(to_v, "_v").filter(F.col("_m") != F.col("_n"))
            .select(F.least("_m", "_n").alias("_u"), F.greatest("_m", "_n").alias("_v")).distinct()
        )
        labels = labels.join(hook.withColumnRenamed("_u", "_l"), "_l", "left").select(
            "node", F.coalesce("_m", "_l").alias("_l")
        )
    return labels.select("node", F.col("_l").alias("component"))


def smallest_member(nodes: DataFrame, links: DataFrame, left: str, right: str) -> DataFrame:
    """(``node``, ``component_id``) for every row of ``nodes``, whose columns
    are ``node`` and ``first``: the smallest ``first`` among all nodes that
    the links connect with it, its own if it has no links."""
    member = materialize(nodes.join(components(links, left, right), "node", "left"))
    smallest = member.filter("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    return materialize(member.join(materialize(smallest), "component", "left").select(
        "node", F.coalesce("smallest", "first").alias("component_id")))
