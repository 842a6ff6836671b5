"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every linked node and the smallest node it can reach.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest neighbour.  Paths shorten by a constant factor a round, so a chain of
    a thousand links takes about ten rounds; rounds go on until nothing changes.
    Links are kept as pairs, never gathered per node, so a hub with millions of
    links is spread over tasks.  Rows with a null end are ignored; a link of a node
    to itself makes it a component of its own.
    """
    shared_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL") \
        .distinct().checkpoint()
    loops = ends.where("u = v").select("u")
    pairs = ends.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v"), F.col("u")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (pairs.select(F.col("v").alias("u"), F.col("u").alias("w")).join(smallest, "u")
                  .select(F.col("w").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        pairs = (larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select("v").union(loops).distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.join(pairs.select(F.col("u").alias("node")), "node", "left_anti")))
