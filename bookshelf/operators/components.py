"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.session import new_work_dir


def _stored(links: DataFrame) -> DataFrame:
    """The links written to the shared work folder, so that later rounds don't repeat this one."""
    path = new_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _nearest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest node linked to ``node``."""
    return links.join(links.groupBy("node").agg(F.min("to").alias("low")), "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link, ``component`` being the smallest node reachable.

    Links are undirected; repeated ones, ones from a node to itself and ones with a null end
    change nothing. Each round links the larger neighbours of every node to its smallest one, then
    every node's smaller neighbours to the smallest of them, until all nodes of a component hang
    on its smallest node. A chain of n nodes takes about log n rounds, and there is no limit on
    them. A node with very many links is never gathered in one task: rounds use minimums and joins.
    """
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where(F.col("x") != F.col("y"))
    links = _stored(ends.select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("to")).distinct())
    mark = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if found == mark:
            return links.withColumnRenamed("to", "component").unionByName(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        mark = found
        both = _nearest(links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to"))))
        up = both.where(F.col("to") > F.col("node")) \
            .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()
        down = _nearest(up)
        links = _stored(down.select("node", F.col("low").alias("to")).unionByName(
            down.where(F.col("to") > F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to")))
            .distinct())
