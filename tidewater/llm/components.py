"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def _stars(pairs: DataFrame) -> bool:
    """Whether every node is either a component's smallest or linked to it alone."""
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("low"), F.lit(0).alias("high")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("low"), F.lit(1).alias("high"))))
                        .alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("low").alias("low"), F.max("high").alias("high"))
    return nodes.where("low > 1 or low = 1 and high = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node that it reaches.

    `links` has the columns a and b, in either direction; links of a node to itself and links with
    a null end count for nothing. Each round points every node of a neighbourhood at the smallest
    one, first among larger neighbours and then among smaller ones, until nothing changes. The
    rounds grow with the logarithm of the longest path. Neighbourhoods are only ever reduced to
    their smallest node, never gathered, and each round is written to the shared work folder.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while not _stars(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        pairs = stored(smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                        F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                                      .alias("link")).select("link.*").where("a != b").distinct(), "links")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
