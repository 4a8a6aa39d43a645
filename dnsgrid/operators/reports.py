"""Counting reports over raw (ODS) or detail (DWD) log rows.

Every report is a count.  "Top n" orders by count descending and breaks ties
at the cut by the grouping keys ascending, nulls last, so results repeat from
run to run.  ``orderBy(...).limit(n)`` plans as a per-partition top-k
(TakeOrderedAndProject); grouped top-k filters on a rank and plans as a
window-group limit, so neither sorts the whole input in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsgrid.functions.records import event_time, hour_of_day, strip_whitespace
from dnsgrid.operators.records import filter_day, filter_unresolved
from dnsgrid.schemas import DATE_PARTS, GEO_FIELDS, ODS_COLUMNS

# Watch lists larger than this are joined with a shuffle instead of broadcast.
LIST_BROADCAST_ROWS = 1_000_000


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def count_by(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per key combination; nulls form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_counts(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The n key combinations with the most rows, ties to the smaller keys."""
    return count_by(df, keys).orderBy(F.col("cnt").desc(), *_asc(keys)).limit(n)


def listed_addresses(watchlist: DataFrame, kind: str) -> DataFrame:
    """Distinct trimmed addresses of one kind ('client' or 'target')."""
    return (watchlist.where(F.col("kind") == kind)
                     .select(strip_whitespace("address").alias("address")).distinct())


def keep_listed(df: DataFrame, col: str, listed: DataFrame,
                broadcast_rows: int = LIST_BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``col`` equals a listed address exactly (a semi join).

    The list is broadcast only after counting it against ``broadcast_rows``.
    """
    keys = listed.select(F.col("address").alias(col))
    if keys.count() <= broadcast_rows:
        keys = F.broadcast(keys)
    return df.join(keys, col, "left_semi")


def keep_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose ``col`` is one of a short literal list of addresses."""
    return df.where(F.col(col).isin([v.strip() for v in values]))


def top_clients(df: DataFrame, n: int = 10) -> DataFrame:
    """Busiest client_ip values, compared as exact text."""
    return top_counts(df, ["client_ip"], n)


def watchlist_target_counts(df: DataFrame, watchlist: DataFrame, n: int = 10) -> DataFrame:
    """Rows per listed target address, the n busiest."""
    listed = keep_listed(df.select("target_ip"), "target_ip", listed_addresses(watchlist, "target"))
    return top_counts(listed, ["target_ip"], n)


def top_domains_in_country(dwd: DataFrame, country: str = "中国", n: int = 20) -> DataFrame:
    """Most requested domains among clients located in ``country``."""
    return top_counts(dwd.where(F.col("country") == country), ["domain"], n)


def top_domains_in_country_day(dwd: DataFrame, day: str = "29", country: str = "中国",
                               n: int = 20) -> DataFrame:
    """As ``top_domains_in_country`` for one day of the month, all months and years."""
    return top_domains_in_country(filter_day(dwd, day=day), country, n)


def top_client_locations(dwd: DataFrame, n: int = 20) -> DataFrame:
    """Busiest (country, province, city, operator); unmatched clients form the null group."""
    return top_counts(dwd, list(GEO_FIELDS), n)


def top_pairs_by_hour(df: DataFrame, n: int = 10) -> DataFrame:
    """Busiest (client, target, hour of day) triples pooled over all days."""
    return top_counts(df.select("client_ip", "target_ip", hour_of_day("time").alias("h")),
                      ["client_ip", "target_ip", "h"], n)


def country_hour_profile(dwd: DataFrame) -> DataFrame:
    """Rows per (client country, hour of day), every group, ordered for reading."""
    counted = count_by(dwd.select("country", hour_of_day("time").alias("h")), ["country", "h"])
    return counted.orderBy(F.col("country").asc_nulls_last(), F.col("cnt").desc(),
                           F.col("h").asc_nulls_last())


def top_target_regions(dwd_full: DataFrame, n: int = 40) -> DataFrame:
    """Busiest (target country, target province) pairs."""
    return top_counts(dwd_full, ["t_country", "t_province"], n)


def sampled_key_frequency(df: DataFrame, key: str = "target_ip", fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """Unscaled counts per key in a Bernoulli row sample, rarest first.

    Each row enters independently with probability ``fraction``; the sample is
    a deterministic function of the seed and the input partitioning, so a
    retried task draws the same rows.
    """
    sampled = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    return count_by(sampled, [key]).orderBy(F.col("cnt").asc(), F.col(key).asc_nulls_last())


def count_unresolved(ods: DataFrame) -> DataFrame:
    """Number of rows whose answer address is present but under 7 characters."""
    return filter_unresolved(ods.select("target_ip")).agg(F.count(F.lit(1)).alias("cnt"))


def country_counts(dwd: DataFrame) -> DataFrame:
    """Rows per client country, null country included."""
    return count_by(dwd.select("country"), ["country"])


def top_client_traffic(dwd: DataFrame, n: int = 10, counts_from: DataFrame | None = None) -> DataFrame:
    """Every row of the n busiest clients.

    The n clients are chosen on ``counts_from`` (default ``dwd``; the raw
    table gives the same counts without the location join).  Only n keys
    are broadcast, a size fixed by the parameter.
    """
    top = top_clients(counts_from if counts_from is not None else dwd, n).select("client_ip")
    return dwd.join(F.broadcast(top), "client_ip", "left_semi")


def ranked_top_domains(df: DataFrame, k: int, rank_name: str = "cnt_rank") -> DataFrame:
    """Per client: counts per domain, the k best by count then domain, ranked 1..k."""
    counted = count_by(df.select("client_ip", "domain"), ["client_ip", "domain"])
    order = Window.partitionBy("client_ip").orderBy(F.col("cnt").desc(), F.col("domain").asc_nulls_last())
    return (counted.withColumn(rank_name, F.row_number().over(order).cast("long"))
                   .where(F.col(rank_name) <= k))


def top_domains_per_top_client(df: DataFrame, clients: int = 10, k: int = 10) -> DataFrame:
    """For each of the busiest clients, its k most requested domains with ranks."""
    top = top_clients(df, clients).select("client_ip")
    rows = df.select("client_ip", "domain").join(F.broadcast(top), "client_ip", "left_semi")
    return ranked_top_domains(rows, k).select("client_ip", "domain", "cnt", "cnt_rank")


def top_domains_per_listed_client(df: DataFrame, watchlist: DataFrame, k: int = 10) -> DataFrame:
    """For each listed client seen in the logs, its k top domains as one ordered list."""
    rows = keep_listed(df.select("client_ip", "domain"), "client_ip", listed_addresses(watchlist, "client"))
    ranked = ranked_top_domains(rows, k, "_rank")
    return (ranked.groupBy("client_ip")
                  .agg(F.array_sort(F.collect_list(F.struct("_rank", "domain", "cnt"))).alias("_d"))
                  .select("client_ip", F.transform("_d", lambda e: F.struct(
                      e["domain"].alias("domain"), e["cnt"].alias("cnt"))).alias("domains")))


def ranked_domains_per_country(dwd: DataFrame, k: int = 20, limit: int = 100) -> DataFrame:
    """Domains ranked within each client country, tied counts sharing a rank."""
    counted = count_by(dwd.select("country", "domain"), ["country", "domain"])
    order = Window.partitionBy("country").orderBy(F.col("cnt").desc())
    ranked = counted.withColumn("rk", F.rank().over(order).cast("long")).where(F.col("rk") <= k)
    return ranked.orderBy(F.col("country").asc_nulls_first(), F.col("rk").asc(),
                          F.col("domain").asc_nulls_last()).limit(limit)


def nx_domains_by_country(answers: DataFrame, k: int = 20) -> DataFrame:
    """Domains ranked within each client country by answers that the name does not exist; ties share ranks.

    ``answers`` holds such answers only (see ``filter_nx``), with ``country`` and ``domain``.
    """
    counted = count_by(answers.select("country", F.lower("domain").alias("domain")), ["country", "domain"])
    order = Window.partitionBy("country").orderBy(F.col("cnt").desc())
    return counted.withColumn("rk", F.rank().over(order).cast("long")).where(F.col("rk") <= k)


def filter_nx(df: DataFrame) -> DataFrame:
    """Rows answered with "no such name": response code 3, or NX in any letter case."""
    return df.where((F.col("rcode") == "3") | (F.upper("rcode") == "NX"))


def day_edge_records(ods: DataFrame, year: str, month: str, day: str, n: int = 20,
                     latest: bool = False) -> DataFrame:
    """The n earliest (or latest) rows of one day by time text.

    Ties at the cut are broken by the other columns in table order.
    """
    first = F.col("time").desc() if latest else F.col("time").asc()
    others = _asc([c for c in ODS_COLUMNS if c != "time"])
    return filter_day(ods, year, month, day).orderBy(first, *others).limit(n)


def day_slice(ods: DataFrame, year: str, month: str, day: str, n: int = 100) -> DataFrame:
    """The first n rows of one day by all columns (all of them when the day has fewer)."""
    return filter_day(ods, year, month, day).orderBy(*_asc(ODS_COLUMNS)).limit(n)


def resolver_site_load(ods: DataFrame, hosts: DataFrame) -> DataFrame:
    """Rows and non-zero response codes per resolver, labelled with its site.

    The log is first reduced to one row per resolver address (map-side
    partial counts), so the join with the inventory touches only a handful
    of rows.  An address listed more than once takes its smallest site;
    resolvers missing from the inventory keep a null site.
    """
    per_resolver = ods.groupBy("dns_ip").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("rcode") != "0", F.lit(1))).alias("errors"))
    sites = (hosts.select(strip_whitespace("address").alias("dns_ip"), "site")
                  .groupBy("dns_ip").agg(F.min("site").alias("site")))
    return (per_resolver.join(sites, "dns_ip", "left")
                        .select("site", "dns_ip", "cnt", "errors"))


def country_error_counts(dwd: DataFrame) -> DataFrame:
    """Rows and non-zero response codes per client country, null country included."""
    return dwd.groupBy("country").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("rcode") != "0", F.lit(1))).alias("errors"))


# Delay classes for the broker-receive lag of a record, in microseconds:
# (label, lower bound inclusive).  Below the first bound a record is "early".
LAG_CLASSES = [("early", None), ("on_time", 0), ("delayed", 2_000_000), ("late", 30_000_000),
               ("very_late", 7_200_000_000)]


def message_lag_profile(records: DataFrame) -> DataFrame:
    """Records per topic and delay class of receive time minus event time.

    ``records`` carries ``topic``, ``kafka_ts`` and the record's ``time``
    text; a time that is not a valid 14-digit UTC timestamp falls in class
    "invalid".  The profile shows how late data arrives, the basis for a
    stream's lateness bound.
    """
    timed = records.select("topic", (F.unix_micros("kafka_ts") - F.unix_micros(event_time("time"))).alias("lag"))
    lag = F.col("lag")
    label = F.when(lag.isNull(), F.lit("invalid"))
    for name, lower in reversed(LAG_CLASSES):
        label = label.when(F.lit(True) if lower is None else lag >= lower, F.lit(name))
    return count_by(timed.select("topic", label.alias("lag_class")), ["topic", "lag_class"])


def daily_top(df: DataFrame, report: str, keys: list[str], n: int) -> DataFrame:
    """The n key combinations with the most rows of each day, as rows (day, report, rk, item, cnt).

    Ranks have no gaps or ties: equal counts go by the keys, nulls last.
    """
    place = F.row_number().over(Window.partitionBy(*DATE_PARTS).orderBy(F.col("cnt").desc(), *_asc(keys)))
    ranked = count_by(df, [*DATE_PARTS, *keys]).withColumn("rk", place).where(F.col("rk") <= n)
    return ranked.select(*DATE_PARTS, F.lit(report).alias("report"), F.col("rk").cast("long").alias("rk"),
                         F.array(*keys).alias("item"), "cnt")


# Domains that a summary keeps apart; with so many, a count is off by at most about 0.02% of all rows summarised.
TRACKED_DOMAINS = 10_000


def domain_summaries(detail: DataFrame) -> DataFrame:
    """A summary of the most requested domains per (country, log_date); rows without a domain or a valid date are left out."""
    whole = F.concat("year", "month", "day", F.lit("000000"))
    dated = detail.where("domain is not null").select("country", "domain", event_time(whole).cast("date").alias("log_date"))
    return dated.where("log_date is not null").groupBy("country", "log_date").agg(
        F.expr(f"approx_top_k_accumulate(domain, {TRACKED_DOMAINS})").alias("domains"))


def top_domains_in_spans(summaries: DataFrame, n: int = 20, days: int = 7) -> DataFrame:
    """The n most requested domains per country in the ``days`` days up to each date that has rows."""
    dates = summaries.select("log_date").distinct()
    reached = F.explode(F.sequence("log_date", F.date_add("log_date", days - 1))).alias("log_date")
    spans = summaries.select("country", "domains", reached).join(dates, "log_date", "left_semi").groupBy("log_date", "country").agg(
        F.expr(f"approx_top_k_combine(domains, {TRACKED_DOMAINS})").alias("domains"))
    listed = spans.select("log_date", "country", F.expr(f"inline(approx_top_k_estimate(domains, {TRACKED_DOMAINS}))"))
    place = F.row_number().over(Window.partitionBy("log_date", "country").orderBy(F.col("count").desc(), F.col("item")))
    return listed.withColumn("rk", place).where(F.col("rk") <= n).select(
        "log_date", "country", F.col("item").alias("domain"), F.col("count").alias("cnt"), F.col("rk").cast("long").alias("rk"))
