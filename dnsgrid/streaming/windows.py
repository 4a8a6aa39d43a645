"""Sliding event-time windows over the pipe-separated message stream.

Events are counted per (window, client) in 2-minute windows starting every
30 seconds (aligned to the epoch), so each event falls in four windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsgrid.operators.records import filter_domain_suffix, parse_delimited_log, with_event_time
from dnsgrid.schemas import PIPE_TOPIC

WINDOW = "2 minutes"
SLIDE = "30 seconds"


def pipe_records(messages: DataFrame, topic: str = PIPE_TOPIC, keep: list[str] | None = None) -> DataFrame:
    """Nine-field records of the pipe-separated topic."""
    return parse_delimited_log(messages.where(F.col("topic") == topic), "|", keep=keep)


def timed_com_events(messages: DataFrame, suffix: str = "com") -> DataFrame:
    """(client_ip, event_time) of pipe records whose domain ends with ``suffix``
    and whose time is a valid 14-digit UTC timestamp."""
    rows = filter_domain_suffix(pipe_records(messages), suffix)
    return with_event_time(rows.select("client_ip", "time")).where(
        F.col("event_time").isNotNull()).select("client_ip", "event_time")


def window_counts(events: DataFrame, size: str = WINDOW, slide: str = SLIDE,
                  lateness: str | None = None) -> DataFrame:
    """Events per (sliding window, client).

    ``lateness`` declares a watermark: in append mode each window is emitted
    once the watermark passes its end and rows later than that are dropped;
    in complete or update mode it only bounds state cleanup (complete mode
    keeps everything).
    """
    if lateness:
        events = events.withWatermark("event_time", lateness)
    counted = events.groupBy(F.window("event_time", size, slide).alias("w"), "client_ip").agg(
        F.count(F.lit(1)).alias("cnt"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "client_ip", "cnt")


def busiest_first() -> list[Column]:
    """Order of reported windows; ties go to the earlier window, then to the smaller address."""
    return [F.col("cnt").desc(), F.col("window_start").asc(), F.col("client_ip").asc()]


def top_windows(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n (window, client) rows with the most events over all windows."""
    return counts.orderBy(*busiest_first()).limit(n)
