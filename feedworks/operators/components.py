"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.summaries import join_groups
from feedworks.session import drop_scratch, materialize, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has two columns of one orderable type; direction, repeats and loops
    don't matter.  Nodes that only have null partners or none are left out.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours.  Paths shrink
    to stars in a number of rounds that grows with the logarithm of their
    length.  Smallest neighbours are found by partial aggregation, and the joins
    are many-to-one, so Spark can split a node with very many edges.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    given = materialize(pairs, "edges")
    path, state = write_scratch(_downward(given), "edges"), None
    while True:
        down = spark.read.parquet(path)
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = join_groups(both.where("v > u"), least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = _downward(larger)
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        smaller = join_groups(up, least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = write_scratch(_downward(smaller.unionByName(least.withColumnRenamed("m", "v"))), "edges")
        drop_scratch(spark, path)  # no plan reads the round before any more
        path, before = after, state
        down = spark.read.parquet(path)
        state = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(down.withColumnRenamed("u", "node"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))


def _downward(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller; loops dropped."""
    return pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
