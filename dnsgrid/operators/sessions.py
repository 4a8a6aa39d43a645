"""Sessions: requests of one client separated by pauses.

Requests are first counted per client, domain and time slot as long as the largest allowed pause. Requests of one slot
always belong together, so only slots have to be put in order, and a client that sends a third of all requests has no
more of them than any other. Counts of slots from several inputs add up, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIVITY = "client_ip string, slot long, domain string, first timestamp, last timestamp, requests long"
SESSIONS = "client_ip string, session_start timestamp, session_end timestamp, requests long, domains long"


def activity(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Requests per client, lower-case domain and slot, from rows (client_ip, domain, event_time)."""
    slot = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    return records.groupBy("client_ip", slot, F.lower("domain").alias("domain")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("requests"))


def merge_activity(parts: DataFrame) -> DataFrame:
    """One row per client, slot and domain from several results of ``activity``."""
    return parts.groupBy("client_ip", "slot", "domain").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))


def _seconds_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000


def with_sessions(counts: DataFrame, gap_seconds: int) -> DataFrame:
    """``activity`` rows with ``session_start`` and ``session_end``; a pause of more than ``gap_seconds`` ends a session."""
    slots = counts.groupBy("client_ip", "slot").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    in_order = Window.partitionBy("client_ip").orderBy("slot")
    before = F.lag("to").over(in_order)
    new = before.isNull() | (_seconds_between(before, F.col("from")) > gap_seconds)
    started = slots.withColumn("opens", F.when(new, F.col("from"))).withColumn(
        "session_start", F.max("opens").over(in_order))
    ends = started.withColumn("session_end", F.max("to").over(Window.partitionBy("client_ip", "session_start")))
    return counts.join(ends.select("client_ip", "slot", "session_start", "session_end"), ["client_ip", "slot"])


def summarize_sessions(assigned: DataFrame) -> DataFrame:
    """One row per session of ``with_sessions``: its span, requests and distinct domains."""
    return assigned.groupBy("client_ip", "session_start", "session_end").agg(
        F.sum("requests").alias("requests"), F.count_distinct("domain").alias("domains"))
