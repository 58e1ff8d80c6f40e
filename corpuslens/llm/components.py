"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) that isn't the least of its component, with the least: node, root.

    First every node ties its smaller neighbours to the least of them, again and again, until each
    has one smaller neighbour: a forest over the same components. Then nodes look up the parent of
    their parent until all point to roots. No node's neighbours are ever gathered in one row, and
    each step is written to the shared folder, which cuts lineage.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = stored(links.where("node <> root").distinct(), "links")
    by_node = Window.partitionBy("node").orderBy("root")
    while True:
        least = links.withColumn("least", F.first("root").over(by_node))
        tied = F.when(F.col("root") == F.col("least"), F.struct("node", "root")).otherwise(
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")))
        ties = least.select(tied.alias("tie"), (F.col("root") != F.col("least")).cast("int").alias("new"))
        links = stored(ties.groupBy("tie.node", "tie.root").agg(F.max("new").alias("new")), "links")
        if not links.agg(F.max("new")).first()[0]:
            break
        links = links.drop("new")
    links = links.drop("new")
    while True:
        above = links.select(F.col("node").alias("root"), F.col("root").alias("above"))
        links = stored(links.join(above, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
        if not links.agg(F.max("moved")).first()[0]:
            return links.drop("moved")
        links = links.drop("moved")


def star_components(links: DataFrame) -> DataFrame:
    """Components of links (member, hub) where a hub may have any number of members: node, root.

    Every member but a hub follows the least of its few hubs, and only links between hubs remain to be
    resolved. Roots are hubs and name their component; a root isn't always listed as a node.
    """
    follows = stored(links.groupBy("member").agg(F.min("hub").alias("first")), "follows")
    hubs = stored(links.select(F.col("hub").alias("member")).distinct(), "hubs")
    between = (links.join(follows, "member").where("hub <> first").select(F.col("hub").alias("a"), F.col("first").alias("b"))
               .union(follows.join(hubs, "member", "left_semi")).distinct())
    roots = connected_components(between)
    followers = stored(follows.join(hubs, "member", "left_anti"), "followers")
    return stored(followers.join(roots.withColumnRenamed("node", "first"), "first", "left")
                  .select(F.col("member").alias("node"), F.coalesce("root", "first").alias("root")).union(roots), "roots")
