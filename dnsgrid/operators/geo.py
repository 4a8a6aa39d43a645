"""Address-to-location lookup as a distributed interval join.

Spark plans a bare ``start <= ip AND ip <= end`` condition as a nested-loop
join.  Here every interval is listed under each address block (``bucket_bits``) it
touches, so the join gets an equality key on the block and the interval test
becomes a residual filter: a hash join whose probe checks only the intervals
of one block.

Strategy, decided per call from a counted (not estimated) index size:

* index rows <= ``broadcast_rows``: broadcast the index and stream the log
  through a broadcast hash join, no shuffle of the log at all;
* larger: resolve the distinct addresses first (partial aggregation shrinks
  the log to one row per address), join those to the index with a shuffle,
  and store the result.  When the resolved addresses fit the broadcast limit
  (counted), they are broadcast back onto the log, which is then scanned
  twice but never shuffled; otherwise the log is joined on the address with
  a shuffle, and adaptive skew-join splitting covers a hot client.

The index must hold disjoint intervals (see ``dnsgrid.sources.ranges``), so a
row matches at most one interval and the left join never duplicates rows.

Block width trades index size against probe length: a wide interval is
listed once per block it touches (at most 65,536 times at /16), and a block
crowded with small intervals makes each probe test all of them.  Fewer
``bucket_bits`` give finer blocks: shorter probes, more index rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsgrid.functions.addresses import ipv4_to_long
from dnsgrid.operators.records import normalize_log
from dnsgrid.session import new_run_dir, shuffles_removed
from dnsgrid.schemas import DWD_COLUMNS, DWD_FULL_COLUMNS, GEO_FIELDS, TARGET_GEO_FIELDS

# Largest interval index (after /16 expansion) that is broadcast; at roughly
# 100 bytes a row this keeps the broadcast relation near 200 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BUCKET_BITS = 16
# Block widths tried by ``choose_bucket_bits``, coarsest first.
CANDIDATE_BUCKET_BITS = (16, 14, 12, 10, 8)
# The chosen width may list intervals at most this many times on average.
MAX_EXPANSION = 4


def choose_bucket_bits(ranges: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> int:
    """The finest block width whose index stays small.

    One aggregate sizes the index at every candidate width; the finest width
    listing intervals at most ``MAX_EXPANSION`` times on average (and within
    ``broadcast_rows`` when the coarsest width is) wins.  Finer blocks hold
    fewer intervals, so each probe tests fewer candidates.
    """
    sizes = ranges.agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.shiftright("end_num", b) - F.shiftright("start_num", b) + 1).alias(f"b{b}")
        for b in CANDIDATE_BUCKET_BITS]).first()
    if not sizes or not sizes["n"]:
        return DEFAULT_BUCKET_BITS
    coarse = sizes[f"b{CANDIDATE_BUCKET_BITS[0]}"]
    chosen = CANDIDATE_BUCKET_BITS[0]
    for b in CANDIDATE_BUCKET_BITS[1:]:
        rows = sizes[f"b{b}"]
        if rows <= MAX_EXPANSION * sizes["n"] and (rows <= broadcast_rows or coarse > broadcast_rows):
            chosen = b
    return chosen


@dataclass
class RangeIndex:
    """Disjoint intervals listed per address block, with a counted size."""

    rows: DataFrame          # _rb, _rs, _re, attribute columns
    row_count: int
    attributes: list[str]
    bucket_bits: int
    broadcast_rows: int

    @property
    def broadcastable(self) -> bool:
        return self.row_count <= self.broadcast_rows


def build_range_index(ranges: DataFrame, attributes: list[str] | None = None,
                      bucket_bits: int | None = None,
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = True) -> RangeIndex:
    """List each interval under every address block it overlaps.

    ``bucket_bits`` defaults to ``choose_bucket_bits``.  ``materialize``
    writes the index as a parquet table under the session's
    checkpoint directory and reads it back, so counting it and joining it
    (often twice, for client and target) do not recompute the range-file
    parsing, and the lineage is cut.
    """
    attributes = attributes or list(GEO_FIELDS)
    if materialize:
        ranges = write_and_read(ranges.select("start_num", "end_num", *attributes), "ranges")
    if bucket_bits is None:
        bucket_bits = choose_bucket_bits(ranges, broadcast_rows)
    rows = ranges.select(
        F.explode(F.sequence(F.shiftright("start_num", bucket_bits),
                             F.shiftright("end_num", bucket_bits))).alias("_rb"),
        F.col("start_num").alias("_rs"), F.col("end_num").alias("_re"), *attributes)
    if materialize:
        rows = write_and_read(rows, "range_index")
    return RangeIndex(rows, rows.count(), attributes, bucket_bits, broadcast_rows)


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as parquet in a fresh scratch folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a known schema saves a job that reads it from the files


def lookup_address(df: DataFrame, ip_col: str, index: RangeIndex,
                   names: list[str] | None = None) -> DataFrame:
    """Add the attributes of the interval holding ``ip_col`` (null if none).

    ``ip_col`` must be a dotted quad to match; any other text (IPv6, host
    names, junk, padding) gets null attributes and the row is kept.
    """
    names = names or index.attributes
    renamed = [F.col(a).alias(n) for a, n in zip(index.attributes, names)]
    ip_name, bucket_name = f"_ip_{ip_col}", f"_bk_{ip_col}"
    # Keys are never null (negative ones match no interval): the optimizer then infers
    # no null-check filters from the join keys, which it would push below
    # this projection with the address parsing copied into them.
    no_match = F.lit(-1).cast("long")
    if not index.broadcastable:  # rows without an IPv4 address are shuffled too, so they get many keys, not one
        no_match = F.shiftleft(-1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << 16)), index.bucket_bits)
    keyed = df.withColumn(ip_name, F.coalesce(ipv4_to_long(ip_col), no_match)).withColumn(
        bucket_name, F.shiftright(F.col(ip_name), index.bucket_bits))
    idx = index.rows.select("_rb", "_rs", "_re", *renamed)

    if index.broadcastable or df.isStreaming:  # a stream cannot be scanned twice, so it joins the index itself
        cond = ((keyed[bucket_name] == idx["_rb"]) & (idx["_rs"] <= keyed[ip_name])
                & (keyed[ip_name] <= idx["_re"]))
        joined = keyed.join(F.broadcast(idx) if index.broadcastable else idx, cond, "left")
    else:
        addresses = keyed.select(ip_name, bucket_name).where(F.col(ip_name) >= 0).distinct()
        cond = ((addresses[bucket_name] == idx["_rb"]) & (idx["_rs"] <= addresses[ip_name])
                & (addresses[ip_name] <= idx["_re"]))
        located = write_and_read(addresses.join(idx, cond, "inner").select(ip_name, *names),
                                 "located_addresses")
        if located.count() <= index.broadcast_rows:
            located = F.broadcast(located)
        joined = keyed.join(located, ip_name, "left")
    return joined.select(*df.columns, *names)


def enrich_client_geo(ods: DataFrame, index: RangeIndex) -> DataFrame:
    """ODS rows to detail (DWD) rows: client location added, text normalized.

    One output row per input row; rows whose client has no interval keep null
    location columns.
    """
    located = lookup_address(ods, "client_ip", index, list(GEO_FIELDS))
    return normalize_log(located).select(*DWD_COLUMNS)


def enrich_both_geo(ods: DataFrame, index: RangeIndex) -> DataFrame:
    """ODS rows to full detail rows: client and target locations (``t_``)."""
    client = lookup_address(ods, "client_ip", index, list(GEO_FIELDS))
    both = lookup_address(client, "target_ip", index, list(TARGET_GEO_FIELDS))
    return normalize_log(both).select(*DWD_FULL_COLUMNS)
