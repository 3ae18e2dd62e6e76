"""Connected components of a table of links, by joins only.

Alternates two contractions until the links no longer change: every node
hands its larger neighbours to its smallest one, then every node hands its
smaller neighbours to its smallest one.  Each step is an aggregation and an
equi-join, so no component has to fit in one task; what is left are stars
around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.operators.ordered import fixed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)`` that is not the smallest of its component.

    Links may repeat, run either way, or join a node with itself.  A node
    without a row is its own component or the smallest node of one.
    """
    links = fixed(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct())
    before = _state(links)
    while before[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outer = (both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        smallest = outer.groupBy("hi").agg(F.min("lo").alias("m"))
        inner = outer.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = fixed(inner.where("hi <> lo").union(smallest).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
