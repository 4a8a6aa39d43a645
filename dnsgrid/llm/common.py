"""Steps shared by the corpus operators: batched Python and link search in buckets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.operators.geo import write_and_read
from dnsgrid.operators.groups import connected_groups
from dnsgrid.sources.tables import read_table

# Rows handed to vectorised code at once; bounds its arrays when a batch holds many long texts.
SLICE_ROWS = 256
SLICE_CHARS = 4_000_000
# Up to so many members outside its largest group, a bucket has all of them compared at once.
SMALL_BUCKET = 16


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", list(columns) or None)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_rows(df: DataFrame, work: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Run ``work(*columns) -> rows`` over slices of Arrow batches.

    ``work`` gets one list per column of ``df``; the items of an array column are numpy arrays. A slice holds at most
    SLICE_ROWS rows and, unless a single value is longer, about SLICE_CHARS characters.
    """
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for part in slices(batch):
                rows = work(*map(items, part.columns))
                types = types or arrow_schema
                columns = list(zip(*rows)) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, types)], schema=types)

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    return df.mapInArrow(run, schema)


def items(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.fill_null(pc.list_value_length(column), 0))
    return np.split(values, ends[:-1])


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice stays small in rows and in bytes."""
    rows = max(1, min(SLICE_ROWS, int(SLICE_CHARS * batch.num_rows / max(1, batch.nbytes))))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def linked_in_buckets(buckets: DataFrame, confirm: Callable[[DataFrame], DataFrame], traits: DataFrame | None = None,
                      possible: Callable[[Column, Column], Column] = lambda a, b: F.lit(True),
                      split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None) -> DataFrame:
    """Connected groups among nodes that share buckets, as rows (node, root).

    ``buckets`` has rows (key, node) of integers. ``confirm`` gets new pairs (a, b), a < b, and returns those that are true
    links. First every bucket's members are compared with its most central one, the node whose buckets are the fullest:
    for edited copies of one text that is the original, which is nearer to all copies than they are to each other. In a
    bucket that is still in several groups, only members outside the largest group are compared with the others: all of
    them when they are few, else random ones, four times as many in every further round. A bucket is finished when its
    members have met in one group or every pair between groups has been tested.

    ``traits`` has a row (node, traits) for every node, with a few numbers that tell most unlike nodes apart. Pairs for which
    ``possible`` is false of their traits can't be links and are dropped at once, before ``confirm`` fetches anything.

    ``split`` replaces the buckets that are still in several groups after the first comparison by smaller ones. It gets rows
    (lead, node) of their members and the node that these were compared with, and returns new buckets and pairs (a, b): all
    links that are left must be among the pairs or share a new bucket.
    """
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = write_and_read(buckets.join(sizes, "key"), "buckets")
    central = shared.groupBy("node").agg(F.sum("n").alias("central"))
    central = central.join(traits, "node") if traits else central.withColumn("traits", F.lit(0))
    rows = write_and_read(shared.join(central, "node").select("key", "node", "central", "traits"), "buckets")
    most = lambda *names: F.max(F.struct("central", *names, "traits")).alias("lead")
    leaders = rows.groupBy("key").agg(most("node")).select("key", "lead.node", F.lit(None).cast("long").alias("root"), "lead.traits")
    tested = write_and_read(_pairs(rows.withColumn("root", F.lit(0)), leaders, possible), "pairs")
    groups = connected_groups(confirm(tested))
    if split:
        left = _open_buckets(rows, groups)
        led = left.join(leaders.select("key", F.col("node").alias("lead")), "key").select("lead", "node").distinct()
        keys, pairs = split(write_and_read(led, "led"))
        pairs = write_and_read(_between_groups(pairs, groups).select("a", "b").distinct(), "pairs")
        tested = tested.unionByName(pairs)
        groups = _merged(groups, write_and_read(confirm(pairs), "confirmed"))
        rows = keys.join(left.select("node", "central", "traits").dropDuplicates(["node"]), "node")
    for salt in count():
        rows = _open_buckets(rows, groups)
        if rows.isEmpty():
            return groups
        largest = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
            F.max(F.struct("n", "root"))["root"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("n"))
        outside = write_and_read(rows.join(largest, "key").where("root != main").withColumn(
            "few", F.col("all") - F.col("n") <= SMALL_BUCKET * 8 ** salt), "outside")
        slot = F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(4 ** salt)).alias("slot")
        leaders = outside.where("few").select("key", "node", "root", "traits").unionByName(
            outside.where("not few").groupBy("key", slot).agg(most("node", "root")).select("key", "lead.node", "lead.root", "lead.traits"))
        pairs = write_and_read(_pairs(rows, leaders, possible).join(tested, ["a", "b"], "left_anti"), "pairs")
        tested = tested.unionByName(pairs)
        groups = _merged(groups, write_and_read(confirm(pairs), "confirmed"))
        rows = rows.join(outside.where("not few").select("key").distinct(), "key", "left_semi").drop("root")


def _pairs(rows: DataFrame, leaders: DataFrame, possible: Callable[[Column, Column], Column]) -> DataFrame:
    """Distinct possible pairs (a, b), a < b, of each leader and the members of its bucket that are in other groups."""
    lead = leaders.select("key", F.col("node").alias("lead"), F.col("root").alias("lead_root"), F.col("traits").alias("lead_traits"))
    both = rows.join(lead, "key").where("node != lead and (lead_root is null or root != lead_root)").where(
        possible(F.col("traits"), F.col("lead_traits")))
    return both.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose nodes are in different groups, with these as ``a_root`` and ``b_root``."""
    root = lambda c: groups.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    return pairs.join(root("a"), "a", "left").join(root("b"), "b", "left").select(
        "a", "b", F.coalesce("a_root", "a").alias("a_root"), F.coalesce("b_root", "b").alias("b_root")).where("a_root != b_root")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after further links between their nodes or new ones."""
    joined = connected_groups(_between_groups(links, groups).select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    moved = groups.join(joined.select(F.col("node").alias("root"), F.col("root").alias("into")), "root", "left").select(
        "node", F.coalesce("into", "root").alias("root"))
    return write_and_read(moved.unionByName(joined.join(groups, "node", "left_anti")), "groups")


def _open_buckets(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets whose members are in more than one group, with these as ``root``."""
    rows = write_and_read(rows.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "buckets")
    keys = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    return write_and_read(rows.join(keys, "key", "left_semi"), "open_buckets")
