"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.session import shared_dir


def are_stars(links: DataFrame) -> bool:
    """Whether every node of `links` (distinct, a > b) has a single link, but for
    those that others link to and that link to none."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return not nodes.agg(F.bool_or(F.expr("up > 0 and links > 1"))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (a, b) with its component, the least node in it.

    Two steps alternate until every component is a star around its least node:
    every node passes its least neighbour to its larger neighbours, then to its
    smaller ones.  Paths shrink to half their length or less each time, so a few
    rounds do for any graph, and none for edges that are stars already.
    Each round is an aggregation and a join on nodes, and is kept in the shared
    checkpoint folder.  Rounds join by sorting, as each broadcast would take
    memory of the driver.  Null nodes and self-loops are left out.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a is not null and b is not null and a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least")).hint("merge")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least")).hint("merge")
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = smaller.where("a <> b").distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
