"""IP geolocation range file to a non-overlapping numeric interval table.

The range file has one ``start|end|country|flag|province|city|operator`` entry
per line, addresses dotted.  Lookups must return the entry with the smallest
end at or above an address, and only when its own start is not above the
address.  Making the intervals disjoint encodes that rule in the data, so a
plain interval join answers it:

* entries are ordered by end address, then by their member text (the six
  used fields joined with '-') as UTF-8 bytes;
* each start is raised to one above the previous entry's end when lower;
* entries left empty (start above end) are dropped.

Because entries are ordered by end, "the largest end before an entry" is the
end of its predecessor.  The predecessor is found inside /16 buckets of the
end address plus a table of per-bucket maxima, which has at most 65,536 rows
however large the file is; no step sorts the whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsgrid.functions.addresses import ipv4_to_long
from dnsgrid.schemas import GEO_FIELDS

# Per-bucket maxima: at most one row per /16 of the IPv4 space.
_BUCKET_SHIFT = 16


def parse_range_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid entries of the range file, duplicates collapsed.

    A line is an entry when it has exactly seven '|'-separated fields, both
    addresses are dotted quads and start <= end.  Entries with equal member
    text count once.
    """
    f = F.split(F.col(line_col), r"\|", -1)
    parsed = lines.select(
        F.size(f).alias("_n"),
        ipv4_to_long(F.get(f, 0)).alias("start_num"),
        ipv4_to_long(F.get(f, 1)).alias("end_num"),
        F.get(f, 2).alias("country"), F.get(f, 4).alias("province"),
        F.get(f, 5).alias("city"), F.get(f, 6).alias("operator"),
        F.concat_ws("-", *[F.get(f, i) for i in (0, 1, 2, 4, 5, 6)]).alias("member"),
    ).where((F.col("_n") == 7) & (F.col("start_num") <= F.col("end_num")))
    # Equal members carry equal address text; keep the smallest row per member.
    return (parsed.groupBy("member")
                  .agg(F.min(F.struct("start_num", "end_num", *GEO_FIELDS)).alias("e"))
                  .select("member", "e.*"))


def disjoint_ranges(entries: DataFrame) -> DataFrame:
    """Trim overlapping entries so each address maps to at most one row."""
    bucketed = entries.withColumn("_b", F.shiftright("end_num", _BUCKET_SHIFT))
    in_bucket = Window.partitionBy("_b").orderBy("end_num", "member")
    with_prev = bucketed.withColumn("_prev", F.lag("end_num").over(in_bucket))
    bucket_max = bucketed.groupBy("_b").agg(F.max("end_num").alias("_bmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select("_b", F.max("_bmax").over(earlier).alias("_carry"))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    start = F.when(prev.isNotNull() & (F.col("start_num") <= prev), prev + 1).otherwise(F.col("start_num"))
    return (with_prev.join(F.broadcast(carried), "_b", "left")
                     .select(start.alias("start_num"), "end_num", *GEO_FIELDS)
                     .where(F.col("start_num") <= F.col("end_num")))


def load_ip_ranges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Range-file lines to ``start_num, end_num, country, province, city, operator``."""
    return disjoint_ranges(parse_range_lines(lines, line_col))
