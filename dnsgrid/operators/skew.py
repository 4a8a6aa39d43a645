"""Per-key histograms over skewed keys.

A few answer addresses and countries carry a large share of all rows.  Plain
``groupBy().count()`` already combines map-side, so the shuffle carries one
row per key and map task.  Where a single (key, item) group would still
concentrate work, the hot key is *salted*: its rows are spread over many
partial groups by a hash of the row's content, counted, and the partial
counts merged in one or more stages.  The salt is a pure function of the row,
so a retried task puts every row in the same group again and the result never
depends on the salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsgrid.operators.reports import keep_listed, listed_addresses


def row_salt(columns: list[str], buckets: int) -> Column:
    """Stable salt in [0, buckets) from a hash of the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets))


def key_item_counts(df: DataFrame, key: str, item: str) -> DataFrame:
    """Rows per (key, item) pair."""
    return df.groupBy(key, item).agg(F.count(F.lit(1)).alias("cnt"))


def hottest_key(df: DataFrame, key: str) -> str | None:
    """The key value with the most rows (ties to the smaller value).

    Only one value reaches the driver.
    """
    row = (df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
             .orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last()).limit(1).collect())
    return row[0][key] if row else None


def salted_counts(df: DataFrame, key: str, item: str, hot: str | None,
                  levels: tuple[int, ...] = (100,), salt_columns: list[str] | None = None) -> DataFrame:
    """(key, item) counts with the hot key salted and de-salted in stages.

    ``levels`` lists the number of partial groups at each stage, e.g.
    ``(100,)`` counts in 100 groups and merges once, ``(100, 9, 1)`` counts
    in 100 groups, merges into 9, then into 1.  Rows of other keys use salt 0.
    """
    salt_columns = salt_columns or df.columns
    is_hot = F.col(key) == F.lit(hot) if hot is not None else F.lit(False)
    salted = df.withColumn("_salt", F.when(is_hot, row_salt(salt_columns, levels[0])).otherwise(F.lit(0)))
    partial = salted.groupBy(key, item, "_salt").agg(F.count(F.lit(1)).alias("cnt"))
    for groups in levels[1:]:
        if groups <= 1:
            break
        partial = (partial.withColumn("_salt", F.pmod(F.col("_salt"), F.lit(groups)))
                          .groupBy(key, item, "_salt").agg(F.sum("cnt").alias("cnt")))
    return partial.groupBy(key, item).agg(F.sum("cnt").cast("long").alias("cnt"))


def target_client_histogram(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per listed target address, rows per client."""
    rows = keep_listed(df.select("target_ip", "client_ip"), "target_ip", listed_addresses(watchlist, "target"))
    return key_item_counts(rows, "target_ip", "client_ip")


def listed_target_rows(df: DataFrame, watchlist: DataFrame, columns: list[str]) -> DataFrame:
    """Rows answered with a listed target, restricted to ``columns``."""
    return keep_listed(df.select(*columns), "target_ip", listed_addresses(watchlist, "target"))


def salted_target_client_histogram(df: DataFrame, watchlist: DataFrame, hot: str | None = None,
                                   levels: tuple[int, ...] = (100,)) -> DataFrame:
    """The per-target client histogram, the hot target spread over salted groups.

    ``hot`` defaults to the listed target with the most rows, found by a
    first pass that reads only the target column (map-side partial counts,
    one value to the driver) before the salted pass.  The salt comes from all
    columns of ``df``; ``time`` beside the two counted ones spreads rows well.
    """
    rows = listed_target_rows(df, watchlist, df.columns)
    if hot is None:
        hot = hottest_key(rows.select("target_ip"), "target_ip")
    return salted_counts(rows, "target_ip", "client_ip", hot, levels).select("target_ip", "client_ip", "cnt")


def subnet_of(client: Column) -> Column:
    """The first three '.'-separated parts of a client text (all of it if fewer)."""
    return F.substring_index(client, ".", 3)


def export_line_targets(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Raw export lines to (target_ip, client_ip, line) by position, no quoting.

    Lines with fewer than four ','-separated fields are skipped.
    """
    f = F.split(F.col(line_col), ",", -1)
    return (lines.select(F.get(f, 3).alias("target_ip"), F.get(f, 0).alias("client_ip"),
                         F.col(line_col).alias("line"), F.size(f).alias("_n"))
                 .where(F.col("_n") >= 4).drop("_n"))


def target_subnet_histogram(lines: DataFrame, watchlist: DataFrame, line_col: str = "value") -> DataFrame:
    """Per listed target, export lines per client /24 subnet."""
    rows = keep_listed(export_line_targets(lines, line_col), "target_ip", listed_addresses(watchlist, "target"))
    return key_item_counts(rows.select("target_ip", subnet_of(F.col("client_ip")).alias("subnet")),
                           "target_ip", "subnet")


def salted_target_subnet_histogram(lines: DataFrame, watchlist: DataFrame, hot: str | None = None,
                                   levels: tuple[int, ...] = (99, 9, 1),
                                   line_col: str = "value") -> DataFrame:
    """The per-target subnet histogram with the hot target de-salted in stages."""
    rows = keep_listed(export_line_targets(lines, line_col), "target_ip", listed_addresses(watchlist, "target"))
    rows = rows.select("target_ip", subnet_of(F.col("client_ip")).alias("subnet"), "line")
    if hot is None:
        hot = hottest_key(rows.select("target_ip"), "target_ip")
    return salted_counts(rows, "target_ip", "subnet", hot, levels, salt_columns=["line"]).select(
        "target_ip", "subnet", "cnt")


def route_hot_keys(df: DataFrame, key: str, hot: tuple[str, ...]) -> tuple[DataFrame, Column]:
    """Send each hot key to a partition of its own and all others to one more.

    Returns the routed frame and the partition-number expression.  Partition
    ids are assigned directly (no hashing), so hot keys never collide.
    """
    route = F.lit(len(hot))
    for i, value in reversed(list(enumerate(hot))):
        route = F.when(F.col(key) == F.lit(value), F.lit(i)).otherwise(route)
    return df.repartitionById(len(hot) + 1, route), route


def country_counts_hot_routing(dwd: DataFrame, hot: tuple[str, ...] = ("中国", "日本")) -> DataFrame:
    """Rows per client country, counted after routing hot countries apart.

    Map tasks first reduce their rows to one partial count per country, so
    the routing moves partial counts, not rows: a hot country's partition
    receives at most one row per map task.  The final sum is computed inside
    the routed partitions (no further exchange).
    """
    partial = (dwd.select("country", F.spark_partition_id().alias("_src"))
                  .groupBy("_src", "country").agg(F.count(F.lit(1)).alias("_n")))
    routed, route = route_hot_keys(partial, "country", hot)
    return (routed.groupBy(route.alias("_route"), "country")
                  .agg(F.sum("_n").cast("long").alias("cnt"))
                  .select("country", "cnt"))
