"""Merkle manifest of a dataset: proves for every document that it is still what was recorded.

Each document is a leaf of the tree of its source; every three neighbouring nodes have a parent. The roots of all
sources, in order, are the leaves of one more tree, whose root stands for the dataset.

The nodes of a tree are kept as an append log in the order in which they are completed (postorder): a node follows its
last descendant. Builders each take an aligned range of leaves and write its whole subtree as one piece; builders of the
next tier go on from their roots. Where a node is in the log follows from its level, its place and the number of leaves,
so the siblings that a proof needs are found by position, without pointers.

Digests are SHA-256 over the lower-case hex text of their inputs. Rows with the same source and doc_id are told apart
by the order of their digests. Nulls have a digest of their own, a null source sorts first, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsgrid.operators.geo import write_and_read

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
# A builder covers this many levels, so up to 3 ** 9 = 19,683 leaves.
BUILDER_LEVELS = 9
LOG = "tree string, n long, tier int, block long, first long, digests binary"
STEP = "struct<before: string, after: string>"
DATASET = ""  # the tree over the roots of all sources


def leaf_digest() -> Column:
    """The digest of a row: each field as its UTF-8 length, a colon and its text, or a dash for null."""
    sized = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[sized(F.col(c)) for c in FIELDS]), 256))


def height(n: int) -> int:
    """Levels above the leaves in a tree of ``n`` leaves."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN_OUT), levels + 1
    return levels


def position(level: int, places: np.ndarray, n: int) -> np.ndarray:
    """Where the nodes at ``places`` of a level stand in the log of a tree of ``n`` leaves.

    Up to and including such a node, the log holds every node of its level and below over the leaves up to its last one,
    and of the higher levels those that end before that leaf.
    """
    end = np.minimum((places + 1) * FAN_OUT ** level, n)
    before = sum(-(-end // FAN_OUT ** k) for k in range(level + 1))
    return before + sum((end - 1) // FAN_OUT ** k for k in range(level + 1, height(n) + 1)) - 1


def placed(rows: DataFrame) -> DataFrame:
    """Number the leaves of every tree by ``key``: rows (tree, key, digest) get ``copy``, ``place`` and ``n``.

    ``copy`` counts rows with the same tree and key. Rows are sorted in ranges, numbered within their range and then
    moved up by the leaves of earlier ranges, so a tree of any size is spread over many tasks.
    """
    key = rows.schema["key"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, inner, copy = TaskContext.get().partitionId(), None, -1, 0
        for batch in batches:
            inners, copies = [], []
            for tree, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                inner = inner + 1 if last and last[0] == tree else 0
                copy = copy + 1 if last == (tree, value) else 0
                last = (tree, value)
                inners.append(inner)
                copies.append(copy)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(copies, pa.int64()), pa.array(inners, pa.int64()), pa.array([part] * len(inners), pa.int32())],
                names=["tree", "key", "digest", "copy", "inner", "part"])

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col("tree"), F.col("key").asc_nulls_first()]
    inside = write_and_read(rows.select("tree", "key", "digest").repartitionByRange(tasks, *sort).sortWithinPartitions(*sort, "digest")
                            .mapInArrow(number, f"tree string, key {key}, digest binary, copy long, inner long, part int"), "leaves")
    in_tree = Window.partitionBy("tree")
    ahead = inside.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size")).select(
        "tree", "part", (F.sum("size").over(in_tree.orderBy("part")) - F.col("size")).alias("ahead"), F.sum("size").over(in_tree).alias("n"))
    return inside.join(ahead, ["tree", "part"]).select("tree", "key", "copy", "digest", (F.col("inner") + F.col("ahead")).alias("place"), "n")


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(digests), FAN_OUT)]


def append_trees(leaves: DataFrame, path: str, builder_levels: int = BUILDER_LEVELS) -> DataFrame:
    """Write the log of every tree over ``leaves`` (see ``placed``) to ``path``; returns the roots (tree, root)."""
    spark, width = leaves.sparkSession, FAN_OUT ** builder_levels

    def build(tier: int):
        def subtree(nodes: pd.DataFrame) -> pd.DataFrame:
            nodes = nodes.sort_values("place")
            tree, n, block = nodes["tree"].iloc[0], int(nodes["n"].iloc[0]), int(nodes["block"].iloc[0])
            digests, base = [d.hex() for d in nodes["digest"]], tier * builder_levels
            top, at, held = min(base + builder_levels, height(n)), int(nodes["place"].iloc[0]), []
            for level in range(base, top + 1):
                if level > base:
                    digests, at = _parents(digests), at // FAN_OUT
                if level > base or not tier:  # the nodes that a later tier starts from are in the log already
                    held += zip(position(level, at + np.arange(len(digests)), n).tolist(), digests)
            held.sort()
            places = np.array([p for p, _ in held])
            pieces = np.split(np.arange(len(held)), np.flatnonzero(np.diff(places) != 1) + 1)
            return pd.DataFrame([(tree, n, tier, block, places[p[0]], bytes.fromhex("".join(held[i][1] for i in p))) for p in pieces],
                                columns=["tree", "n", "tier", "block", "first", "digests"])
        return subtree

    nodes = leaves.select("tree", "n", "place", "digest")
    tiers = max(1, -(-height(int(leaves.agg(F.max("n")).first()[0] or 1)) // builder_levels))
    for tier in range(tiers):
        nodes.withColumn("block", F.floor(F.col("place") / width)).groupBy("tree", "block").applyInPandas(
            build(tier), LOG).write.mode("append").parquet(path)
        # A builder's last node is its root.
        nodes = spark.read.schema(LOG).parquet(path).where(F.col("tier") == tier).groupBy("tree", "n", F.col("block").alias("place")).agg(
            F.max_by(F.expr("substring(digests, -32)"), "first").alias("digest"))
        if tier + 1 < tiers:
            nodes = nodes.where(F.col("n") > width ** (tier + 1))
    log = spark.read.schema(LOG).parquet(path)
    return log.groupBy("tree").agg(F.max_by(F.expr("substring(digests, -32)"), "first").alias("root"))


def sibling_paths(nodes: DataFrame, log: DataFrame, builder_levels: int = BUILDER_LEVELS, tier: int = 0) -> DataFrame:
    """``nodes`` (tree, n, place and others) with ``path``: the siblings on each level up to the root of their tree.

    A step of a path holds the digests to the left and those to the right of the node, each as one text.
    """
    width, spark = FAN_OUT ** builder_levels, nodes.sparkSession
    pieces = log.where(F.col("tier") == tier).select("tree", "block", "first", "digests", "n")
    if tier:  # what the builders started from was written by the tier below
        below = log.where(F.col("tier") == tier - 1).groupBy("tree", "n", "block").agg(F.max(F.struct("first", "digests")).alias("last"))
        pieces = pieces.unionByName(below.select(
            "tree", F.floor(F.col("block") / width).alias("block"), "n",
            (F.col("last.first") + F.octet_length("last.digests") / 32 - 1).cast("long").alias("first"),
            F.expr("substring(last.digests, -32)").alias("digests")))
    roots = pieces.groupBy("tree", "block", "n").agg(F.lit(0).alias("x")).select("tree", "n", F.col("block").alias("place")).where(
        F.col("n") > width ** (tier + 1))
    if roots.isEmpty():
        rest = spark.createDataFrame([], f"tree string, place long, path array<{STEP}>")
    else:
        rest = write_and_read(sibling_paths(roots, log, builder_levels, tier + 1), "paths")
    above = pieces.groupBy("tree", "block").agg(F.collect_list(F.struct("first", "digests")).alias("pieces")).join(
        rest.select("tree", F.col("place").alias("block"), F.col("path").alias("above")), ["tree", "block"], "left").select(
        F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), "pieces", "above")
    columns = nodes.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + f", path array<{STEP}>"

    def find(nodes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(nodes):
            return pd.DataFrame(columns=[*columns, "path"])
        n, block, base = int(nodes["n"].iloc[0]), int(nodes["block"].iloc[0]), tier * builder_levels
        text, starts, size = [], [], 0
        for piece in sorted(stored["pieces"].iloc[0], key=lambda p: p["first"]):
            text.append(bytes(piece["digests"]).hex())
            starts.append((piece["first"], size))
            size += len(text[-1]) // 64
        text, (firsts, offsets) = "".join(text), np.array(starts).T
        levels = []
        for level in range(base, min(base + builder_levels, height(n))):
            first = block * width // FAN_OUT ** (level - base)
            last = min(-(-n // FAN_OUT ** level), (block + 1) * width // FAN_OUT ** (level - base))
            at = position(level, np.arange(first, last), n)
            piece = np.searchsorted(firsts, at, "right") - 1
            index = (at - firsts[piece] + offsets[piece]).tolist()
            digests = [text[64 * i:64 * i + 64] for i in index]
            levels.append([{"before": "".join(digests[i - i % FAN_OUT:i]), "after": "".join(digests[i + 1:i - i % FAN_OUT + FAN_OUT])}
                           for i in range(len(digests))])
        rest = stored["above"].iloc[0]
        rest = [] if rest is None else list(rest)
        inner = (nodes["place"] - block * width).tolist()
        return nodes[columns].assign(path=[[steps[i // FAN_OUT ** up] for up, steps in enumerate(levels)] + rest for i in inner])

    blocks = nodes.withColumn("block", F.floor(F.col("place") / width))
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("of_tree", "of_block")).applyInPandas(find, schema)


def _leaves(docs: DataFrame) -> DataFrame:
    """Rows (tree, key, digest) of documents; the tree of a null source comes before all others."""
    tree = F.coalesce(F.concat(F.lit("source "), "source"), F.lit("no source"))
    return docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf_digest().alias("digest"))


def write_manifest(docs: DataFrame, path: str, builder_levels: int = BUILDER_LEVELS) -> None:
    """Record ``docs`` (doc_id, source, lang, n_chars, text) below ``path``, which must not exist yet."""
    spark = docs.sparkSession
    placed(_leaves(docs)).write.parquet(f"{path}/leaves")
    roots = append_trees(spark.read.parquet(f"{path}/leaves"), f"{path}/log", builder_levels)
    placed(roots.select(F.lit(DATASET).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))).write.parquet(f"{path}/sources")
    append_trees(spark.read.parquet(f"{path}/sources"), f"{path}/source_log", builder_levels)


def check_documents(docs: DataFrame, path: str, builder_levels: int = BUILDER_LEVELS) -> DataFrame:
    """Prove each recorded document with its present text: one row per leaf of the manifest at ``path``.

    leaf, subroot (of its source) and root are as recorded; ``proof`` holds the siblings from the leaf to the root, left
    to right on each level; ``folded_root`` is what the document as it is in ``docs`` and these siblings give, null when
    it is missing; ``verified`` tells whether that is the root. An empty manifest gives no rows.
    """
    spark = docs.sparkSession
    read = lambda name: spark.read.parquet(f"{path}/{name}")
    text = lambda c: F.lower(F.hex(c))
    present = placed(_leaves(docs)).select(F.col("tree").alias("t"), F.col("key").alias("k"), F.col("copy").alias("c"), F.col("digest").alias("seen"))
    same = F.col("tree").eqNullSafe(F.col("t")) & F.col("key").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c"))
    rows = read("leaves").join(present, same, "left").select("tree", "n", "place", F.col("key").alias("doc_id"), "digest", "seen")
    log, source_log = (spark.read.schema(LOG).parquet(f"{path}/{name}") for name in ("log", "source_log"))
    root = source_log.agg(F.lower(F.hex(F.max_by(F.expr("substring(digests, -32)"), "first")))).first()[0]
    sources = sibling_paths(read("sources"), source_log, builder_levels).select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above"))
    proved = sibling_paths(rows, log, builder_levels).join(sources, "tree").withColumn("path", F.concat("path", "above"))
    folded = F.aggregate("path", text("seen"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    split = lambda c: F.transform(F.sequence(F.lit(1), F.length(c) - 63, F.lit(64)), lambda i: F.substring(c, i, 64))
    siblings = F.flatten(F.transform("path", lambda step: F.when(F.concat(step["before"], step["after"]) == "", F.array().cast("array<string>"))
                                     .otherwise(split(F.concat(step["before"], step["after"])))))
    return proved.select("doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), F.lit(root).cast("string").alias("root"),
                         siblings.alias("proof"), folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
