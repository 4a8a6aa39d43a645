"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsgrid.operators.geo import write_and_read

# A longer reach takes fewer rounds, each of which is a few more queries to plan and to remember.
REACH = 3


def connected_groups(links: DataFrame) -> DataFrame:
    """Connected groups of an undirected link table (a, b), as rows (node, root).

    Every round points each node at the one that comes first in a fresh random order among all within REACH links (or
    itself), follows the pointers two steps and keeps the links that still join two nodes, so a group shrinks by a constant
    share per round however long its chains are. ``root`` is the smallest node of the group; nodes without links have no row.
    """
    edges = write_and_read(links.where("a != b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    for salt in count():
        if edges.isEmpty():
            break
        ranked = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(salt)).alias("order"), F.col(c).alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("other")).select("a", F.least(F.col("other"), ranked("a")).alias("first"))
        for _ in range(REACH - 1):
            first = both.join(first.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("first").alias("first"))
        step = write_and_read(_jumped(first.select(F.col("a").alias("node"), F.col("first.node").alias("next"))), "group_step")
        steps.append(step)
        at = lambda c: step.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next"))
        edges = write_and_read(edges.join(at("a"), "a").join(at("b"), "b").where("a_next != b_next")
                               .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b"))
                               .distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    groups = steps[0].select("node", F.col("next").alias("root"))
    for step in steps[1:]:
        groups = groups.join(step.select(F.col("node").alias("root"), "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("node").alias("least"))
    return write_and_read(groups.join(smallest, "root").select("node", F.col("least").alias("root")), "groups")


def _jumped(pointers: DataFrame) -> DataFrame:
    """Pointers (node, next) that go two steps at once."""
    return pointers.join(pointers.select(F.col("node").alias("next"), F.col("next").alias("after")), "next").select(
        "node", F.col("after").alias("next"))
