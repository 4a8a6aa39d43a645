"""Operators that watch DNS traffic: bursts, tunnels, new names, answer history and reach.

Counts that grow over time are kept as summaries that can be merged: a stored summary plus the summary of new rows
equals the summary of all rows, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsgrid.functions.records import event_time
from dnsgrid.operators.groups import connected_groups
from dnsgrid.operators.records import filter_resolved
from dnsgrid.schemas import DATE_PARTS


def timed_records(records: DataFrame, bound_seconds: int | None = None) -> DataFrame:
    """Records with their ``event_time``; those without a valid one go.

    With ``bound_seconds``, only records received 0 to so many seconds after their event time stay.
    """
    timed = records.withColumn("event_time", event_time("time")).where("event_time is not null")
    if bound_seconds is None:
        return timed
    lag = F.unix_micros("kafka_ts") - F.unix_micros("event_time")
    return timed.where(lag.between(0, bound_seconds * 1_000_000))


def punctual_events(records: DataFrame, bound_seconds: int = 10) -> DataFrame:
    """(client_ip, event_time) of records received 0 to ``bound_seconds`` after their event time."""
    return timed_records(records, bound_seconds).select("client_ip", "event_time")


def tunnel_suspects(log: DataFrame, min_length: int = 100, suffixes: tuple[str, ...] = ("com.cn",)) -> DataFrame:
    """Long names per client and parent domain: (client_ip, parent, cnt, names, payload_chars).

    The parent is the last two labels of a name, or three when the last two are one of ``suffixes``. ``payload_chars``
    counts the characters before the parent once per distinct name. Letter case and trailing dots make no difference.
    """
    name = F.regexp_replace(F.lower("domain"), r"\.+\z", "")
    named = log.select("client_ip", name.alias("name")).where(F.length("name") >= min_length)
    labels = F.when(F.substring_index("name", ".", -2).isin(list(suffixes)), 3).otherwise(2)
    parent = F.when(labels == 3, F.substring_index("name", ".", -3)).otherwise(F.substring_index("name", ".", -2))
    below = named.where(F.size(F.split("name", r"\.")) > labels).withColumn("parent", parent)
    distinct = below.groupBy("client_ip", "parent", "name").agg(F.count(F.lit(1)).alias("cnt"))
    return distinct.groupBy("client_ip", "parent").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("names"),
        F.sum(F.length("name") - F.length("parent") - 1).alias("payload_chars"))


def domain_mentions(records: DataFrame) -> DataFrame:
    """Summary per lower-case domain: first offset, the client of that message, and number of records."""
    return records.where("domain != ''").groupBy(F.lower("domain").alias("domain")).agg(
        F.min("msg_offset").alias("first_offset"), F.min_by("client_ip", "msg_offset").alias("first_client"),
        F.count(F.lit(1)).alias("cnt"))


def merge_mentions(summaries: DataFrame) -> DataFrame:
    """One summary per domain from several of ``domain_mentions``."""
    return summaries.groupBy("domain").agg(
        F.min("first_offset").alias("first_offset"), F.min_by("first_client", "first_offset").alias("first_client"),
        F.sum("cnt").alias("cnt"))


def unseen_domains(mentions: DataFrame, log: DataFrame) -> DataFrame:
    """The mentioned domains that no row of ``log`` has, in any letter case."""
    known = log.select(F.lower("domain").alias("domain")).distinct()
    return mentions.join(known, "domain", "left_anti")


def answer_history(records: DataFrame) -> DataFrame:
    """Summary per (domain, target_ip): when the answer was first and last seen, and how often.

    Records without a domain, an answer address or a valid event time are left out.
    """
    timed = filter_resolved(records).where("domain != ''").select(
        F.lower("domain").alias("domain"), "target_ip", event_time("time").alias("seen")).where("seen is not null")
    return timed.groupBy("domain", "target_ip").agg(
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"), F.count(F.lit(1)).alias("cnt"))


def merge_history(summaries: DataFrame) -> DataFrame:
    """One row per (domain, target_ip) from several summaries of ``answer_history``."""
    return summaries.groupBy("domain", "target_ip").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("cnt").alias("cnt"))


def client_sketches(log: DataFrame) -> DataFrame:
    """A distinct-count sketch of the clients of each lower-case domain and day."""
    # Sketches skip empty values, but an empty client text is a client too.
    client = F.concat(F.lit("="), "client_ip")
    return log.where("domain is not null").groupBy(F.lower("domain").alias("domain"), *DATE_PARTS).agg(
        F.hll_sketch_agg(client).alias("clients"))


def client_reach(sketches: DataFrame) -> DataFrame:
    """Estimated clients per domain and day, and per domain over all days (null day) from the same sketches."""
    estimate: Column = F.hll_sketch_estimate("clients").alias("clients")
    overall = sketches.groupBy("domain").agg(F.hll_union_agg("clients").alias("clients"))
    return sketches.select("domain", *DATE_PARTS, estimate).unionByName(
        overall.select("domain", *[F.lit(None).cast("string").alias(c) for c in DATE_PARTS], estimate))


# Accuracy of the stored delay summaries: the rank of an estimated percentile is off by about 0.1%.
DELAY_SKETCH_SIZE = 4000


def delay_sketches(records: DataFrame) -> DataFrame:
    """Summary of the receive delays (whole milliseconds) per topic and hour of receipt."""
    micros = F.unix_micros("kafka_ts") - F.unix_micros("event_time")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600)
    return timed_records(records).select("topic", hour.alias("hour_start"), F.floor(micros / 1000).alias("delay")).groupBy(
        "topic", "hour_start").agg(F.count(F.lit(1)).alias("cnt"),
                                   F.kll_sketch_agg_bigint("delay", F.lit(DELAY_SKETCH_SIZE)).alias("delays"))


def delay_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimated percentiles of the delay per topic and hour, and per topic over all hours (null hour)."""
    overall = sketches.groupBy("topic").agg(
        F.lit(None).cast("timestamp").alias("hour_start"), F.sum("cnt").alias("cnt"),
        F.kll_merge_agg_bigint("delays", F.lit(DELAY_SKETCH_SIZE)).alias("delays"))
    return sketches.unionByName(overall).select("topic", "hour_start", "cnt", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(p / 100)).alias(f"p{p}") for p in (50, 95, 99)])


def regular_callers(log: DataFrame, min_requests: int = 10) -> DataFrame:
    """How evenly each client's requests for one domain are spaced: (client_ip, domain, requests, mean_gap, spread).

    ``spread`` is the deviation of the gaps between requests divided by their mean; 0 is perfectly regular. Requests in
    the same second count once; pairs with fewer than ``min_requests`` different seconds are left out. Gaps are summed
    within each day and the days then joined end to end, so that no pair's whole history is sorted in one task.
    """
    times = log.where("domain != ''").select("client_ip", F.lower("domain").alias("domain"), F.unix_seconds(event_time("time")).alias("at"))
    times = times.where("at is not null").distinct().withColumn("date", F.floor(F.col("at") / 86400))
    pair = ["client_ip", "domain"]
    square = lambda gap: (gap * gap).cast("decimal(38,0)")
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*pair, "date").orderBy("at"))
    days = times.withColumn("gap", gap).groupBy(*pair, "date").agg(
        F.min("at").alias("from"), F.max("at").alias("to"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(square(F.col("gap"))), F.lit(0)).alias("squares"))
    night = F.col("from") - F.lag("to").over(Window.partitionBy(*pair).orderBy("date"))
    whole = days.withColumn("night", F.coalesce(square(night), F.lit(0))).groupBy(*pair).agg(
        F.sum("n").alias("requests"), (F.max("to") - F.min("from")).alias("span"),
        (F.sum("squares") + F.sum("night")).alias("squares")).where((F.col("requests") >= min_requests) & (F.col("requests") > 1))
    gaps, span = F.col("requests") - 1, F.col("span")
    # Whole numbers up to the root keep the spread of perfectly regular requests at exactly 0.
    return whole.select(*pair, "requests", (span / gaps).alias("mean_gap"),
                        (F.sqrt((gaps * F.col("squares") - square(span)).cast("double")) / span).alias("spread"))


def domain_groups(history: DataFrame, max_domains: int | None = None) -> DataFrame:
    """Domains connected through shared answers: (domain, group_name, group_size, answers).

    ``history`` has one row per (domain, target_ip). An answer address ties its domains to the smallest of them, so an
    address with many domains gives one link per domain. One with more than ``max_domains`` links nothing.
    """
    hubs = history.groupBy("target_ip").agg(F.min("domain").alias("b"), F.count(F.lit(1)).alias("n"))
    if max_domains is not None:
        hubs = hubs.where(F.col("n") <= max_domains)
    groups = connected_groups(history.join(hubs, "target_ip").select(F.col("domain").alias("a"), "b"))
    named = history.groupBy("domain").agg(F.count(F.lit(1)).alias("answers")).join(
        groups.withColumnRenamed("node", "domain"), "domain", "left").select(
        "domain", F.coalesce("root", "domain").alias("group_name"), "answers")
    sizes = named.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_name").select("domain", "group_name", "group_size", "answers")


def hourly_requests(log: DataFrame) -> DataFrame:
    """(dns_ip, hour, cnt): requests per resolver and hour, hours counted from 1970 in UTC; rows without a valid time go."""
    hour = F.floor(F.unix_seconds(event_time("time")) / 3600).alias("hour")
    return log.where("dns_ip is not null").select("dns_ip", hour).where("hour is not null").groupBy("dns_ip", "hour").agg(
        F.count(F.lit(1)).alias("cnt"))


def hour_baseline(hourly: DataFrame, days: int = 7) -> DataFrame:
    """(dns_ip, hour_start, cnt, usual): every resolver's requests in every hour of the days that have any.

    ``usual`` is the median at the same hour of the ``days`` (an odd number) such days before, null when there are fewer.
    """
    log_days = hourly.agg(F.collect_set(F.floor(F.col("hour") / 24)))
    every = hourly.select("dns_ip").distinct().select("dns_ip", F.explode(log_days.scalar()).alias("day")).select(
        "dns_ip", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour"))
    filled = every.join(hourly, ["dns_ip", "hour"], "left").select("dns_ip", "hour", F.coalesce("cnt", F.lit(0)).alias("cnt"))
    before = Window.partitionBy("dns_ip", F.pmod("hour", F.lit(24))).orderBy("hour").rowsBetween(-days, -1)
    counts = F.sort_array(F.collect_list("cnt").over(before))
    return filled.select("dns_ip", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "cnt",
                         F.when(F.size(counts) == days, F.get(counts, F.lit(days // 2))).alias("usual"))
