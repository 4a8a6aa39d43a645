"""Locations that change over time: which entry holds an address at the time of a request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsgrid.functions.addresses import ipv4_to_long
from dnsgrid.functions.records import event_time
from dnsgrid.operators.geo import RangeIndex, build_range_index, lookup_address
from dnsgrid.operators.records import normalize_log
from dnsgrid.schemas import DWD_COLUMNS, GEO_FIELDS


def address_history(clients: DataFrame, ranges: RangeIndex, changes: DataFrame) -> DataFrame:
    """Where each IPv4 address of ``clients`` (client_ip) was and when: (ip, valid_from, valid_to, four location columns).

    ``ranges`` holds from the beginning (null ``valid_from``). ``changes`` has rows (start_num, end_num, valid_from,
    prefix, block_id, location); from ``valid_from`` on, one replaces whatever held its addresses before, until the next.
    Of changes at the same time the longest prefix wins, then the smallest block_id. The periods of an address follow
    each other without gaps, so a request finds exactly one.
    """
    addresses = clients.select("client_ip").distinct().withColumn("ip", ipv4_to_long("client_ip")).where("ip is not null")
    first = lookup_address(addresses, "client_ip", ranges).select("ip", *GEO_FIELDS).dropDuplicates(["ip"])
    index = build_range_index(changes, ["valid_from", "prefix", "block_id", *GEO_FIELDS])
    idx = F.broadcast(index.rows) if index.broadcastable else index.rows
    known = first.select("ip")
    later = known.join(idx, (F.shiftright("ip", index.bucket_bits) == F.col("_rb")) & F.col("ip").between(F.col("_rs"), F.col("_re")))
    best = F.max_by(F.struct(*GEO_FIELDS), F.struct("prefix", -F.col("block_id")))
    winners = later.groupBy("ip", "valid_from").agg(best.alias("at")).select("ip", "valid_from", "at.*")
    periods = first.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(winners)
    following = F.lead("valid_from").over(Window.partitionBy("ip").orderBy(F.col("valid_from").asc_nulls_first()))
    return periods.select("ip", "valid_from", following.alias("valid_to"), *GEO_FIELDS)


def locate_at_request_time(ods: DataFrame, history: DataFrame, broadcast_rows: int) -> DataFrame:
    """Detail rows with the location valid when each request was made, and ``located_from``, the start of its period.

    Without a valid time or a dotted-quad client all five are null. ``history`` (see ``address_history``, stored) is
    broadcast when it has at most ``broadcast_rows`` rows.
    """
    small = history.count() <= broadcast_rows
    no_match = -1 - F.pmod(F.xxhash64(*ods.columns), F.lit(1 << 16))  # many keys, so that such rows share no task
    keyed = ods.withColumn("_at", event_time("time")).withColumn(
        "_ip", F.when(F.col("_at").isNotNull(), F.coalesce(ipv4_to_long("client_ip"), no_match)).otherwise(no_match))
    during = ((F.col("_ip") == F.col("ip")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_at")))
              & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
    located = keyed.join(F.broadcast(history) if small else history, during, "left").withColumnRenamed("valid_from", "located_from")
    return normalize_log(located).select(*DWD_COLUMNS, "located_from")
