"""Report jobs over the raw and detail layers.

Reports that need locations take ``detail`` (or ``full_detail``), the folder or catalog name of a stored detail table;
without it they look the addresses of the raw log up themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.operators import reports as rep
from dnsgrid.operators import skew
from dnsgrid.operators.geo import enrich_client_geo, lookup_address
from dnsgrid.operators.records import filter_resolved, parse_topics
from dnsgrid.plans import common
from dnsgrid.schemas import DWD_FULL_SCHEMA, DWD_SCHEMA
from dnsgrid.sinks.batch import write_csv, write_text_lines
from dnsgrid.sources.tables import read_table

# The partition compared by the day-level spot checks when none is given.
DEFAULT_YEAR, DEFAULT_MONTH, DEFAULT_DAY = "2026", "03", "01"


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist", ["kind", "address"])


def top_clients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Busiest clients; counted on the raw table (the lookup keeps row counts)."""
    return rep.top_clients(common.ods(spark, data_dir, ["client_ip"]), n)


def top_domains_in_country(spark: SparkSession, data_dir: str, country: str = "中国",
                           n: int = 20, out: str | None = None, detail: str | None = None) -> DataFrame:
    """Top domains requested by clients in one country, written as text lines."""
    result = common.materialize(rep.top_domains_in_country(common.dwd(spark, data_dir, detail), country, n))
    write_text_lines(result, common.output_dir(spark, out, "top_domains_in_country"), single_file=True)
    return result


def top_domains_in_country_day(spark: SparkSession, data_dir: str, day: str = "29",
                               country: str = "中国", n: int = 20, detail: str | None = None) -> DataFrame:
    """Top domains for one country on one day of the month, over all months."""
    return rep.top_domains_in_country_day(common.dwd(spark, data_dir, detail), day, country, n)


def top_client_locations(spark: SparkSession, data_dir: str, n: int = 20, detail: str | None = None) -> DataFrame:
    """Busiest client locations (country, province, city, carrier)."""
    return rep.top_client_locations(common.dwd(spark, data_dir, detail), n)


def top_pairs_by_hour(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Busiest (client, target, hour) triples; no location needed."""
    return rep.top_pairs_by_hour(common.ods(spark, data_dir, ["client_ip", "target_ip", "time"]), n)


def country_hour_profile(spark: SparkSession, data_dir: str, detail: str | None = None) -> DataFrame:
    """Rows per (client country, hour of day)."""
    return rep.country_hour_profile(common.dwd(spark, data_dir, detail))


def top_client_traffic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """All detail rows of the n busiest clients.

    The clients are chosen on the raw table and the raw rows are cut to them
    before the location join, so only their rows are enriched.
    """
    raw = common.ods(spark, data_dir)
    top = rep.top_clients(common.ods(spark, data_dir, ["client_ip"]), n).select("client_ip")
    rows = raw.join(F.broadcast(top), "client_ip", "left_semi")
    return enrich_client_geo(rows, common.range_index(spark, data_dir))


def top_domains_per_top_client(spark: SparkSession, data_dir: str, clients: int = 10,
                               k: int = 10) -> DataFrame:
    """Each top client's k most requested (lower-case) domains, ranked."""
    return rep.top_domains_per_top_client(
        common.normalized_ods(spark, data_dir, ["client_ip", "domain"]), clients, k)


def top_domains_per_listed_client(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listed client's k most requested domains as one ordered list."""
    return rep.top_domains_per_listed_client(
        common.normalized_ods(spark, data_dir, ["client_ip", "domain"]), _watchlist(spark, data_dir), k)


def ranked_domains_per_country(spark: SparkSession, data_dir: str, k: int = 20,
                               limit: int = 100, detail: str | None = None) -> DataFrame:
    """Domains ranked within each client country, ties sharing ranks."""
    return rep.ranked_domains_per_country(common.dwd(spark, data_dir, detail), k, limit)


def nx_domains_by_country(spark: SparkSession, data_dir: str, k: int = 20, detail: str | None = None) -> DataFrame:
    """Domains answered with "no such name" most often per client country, to spot misconfigured lookups."""
    if detail:
        return rep.nx_domains_by_country(rep.filter_nx(common.stored(spark, detail, DWD_SCHEMA)), k)
    answers = rep.filter_nx(common.ods(spark, data_dir, ["client_ip", "domain", "rcode"]))
    return rep.nx_domains_by_country(lookup_address(answers, "client_ip", common.range_index(spark, data_dir)), k)


def count_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a present but too short answer address."""
    return rep.count_unresolved(common.ods(spark, data_dir, ["target_ip"]))


def day_first_records(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                      month: str = DEFAULT_MONTH, day: str = DEFAULT_DAY, n: int = 20,
                      out: str | None = None) -> DataFrame:
    """The earliest rows of one day, also written as headerless CSV."""
    result = common.materialize(rep.day_edge_records(common.ods(spark, data_dir), year, month, day, n))
    write_csv(result.coalesce(1), common.output_dir(spark, out, "day_first_records"))
    return result


def day_last_records(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                     month: str = DEFAULT_MONTH, day: str = DEFAULT_DAY, n: int = 20,
                     out: str | None = None) -> DataFrame:
    """The latest rows of one day, also written as headerless CSV."""
    result = common.materialize(
        rep.day_edge_records(common.ods(spark, data_dir), year, month, day, n, latest=True))
    write_csv(result.coalesce(1), common.output_dir(spark, out, "day_last_records"))
    return result


def watchlist_target_counts(spark: SparkSession, data_dir: str, n: int = 10,
                            out: str | None = None) -> DataFrame:
    """Rows per listed target among resolved rows, written as headerless CSV."""
    rows = filter_resolved(common.ods(spark, data_dir, ["target_ip"]))
    result = common.materialize(rep.watchlist_target_counts(rows, _watchlist(spark, data_dir), n))
    write_csv(result.coalesce(1), common.output_dir(spark, out, "watchlist_target_counts"))
    return result


def top_target_regions(spark: SparkSession, data_dir: str, n: int = 40, full_detail: str | None = None) -> DataFrame:
    """Busiest target (country, province) pairs among resolved rows."""
    if full_detail:
        return rep.top_target_regions(common.stored(spark, full_detail, DWD_FULL_SCHEMA), n)
    rows = filter_resolved(common.ods(spark, data_dir, ["target_ip"]))
    located = lookup_address(rows, "target_ip", common.range_index(spark, data_dir),
                             ["t_country", "t_province", "t_city", "t_operator"])
    return rep.top_target_regions(located, n)


def sampled_target_frequency(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """Target counts in a 1% row sample of the full detail rows, rarest first."""
    rows = filter_resolved(common.ods(spark, data_dir, ["target_ip"]))
    return rep.sampled_key_frequency(rows, "target_ip", fraction, seed)


def country_counts(spark: SparkSession, data_dir: str, full_detail: str | None = None) -> DataFrame:
    """Full detail rows per client country."""
    return rep.country_counts(_dwd_full_clients(spark, data_dir, full_detail))


def country_counts_hot_routing(spark: SparkSession, data_dir: str,
                               hot: tuple[str, ...] = ("中国", "日本"),
                               full_detail: str | None = None) -> DataFrame:
    """Full detail rows per client country, hot countries routed apart."""
    return skew.country_counts_hot_routing(_dwd_full_clients(spark, data_dir, full_detail), hot)


def _dwd_full_clients(spark: SparkSession, data_dir: str, full_detail: str | None) -> DataFrame:
    """Client locations of the full detail rows (resolved raw rows).

    Only the client lookup is needed for per-country counts; the target
    lookup never changes the row count.
    """
    if full_detail:
        return common.stored(spark, full_detail, DWD_FULL_SCHEMA)
    rows = filter_resolved(common.ods(spark, data_dir, ["client_ip", "target_ip"]))
    return lookup_address(rows, "client_ip", common.range_index(spark, data_dir))


def target_client_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed target, rows per client among resolved rows."""
    rows = filter_resolved(common.ods(spark, data_dir, ["client_ip", "target_ip"]))
    return skew.target_client_histogram(rows, _watchlist(spark, data_dir))


def salted_target_client_histogram(spark: SparkSession, data_dir: str, hot: str | None = None,
                                   salts: int = 100) -> DataFrame:
    """The per-target client histogram with the hot target salted 100 ways."""
    rows = filter_resolved(common.ods(spark, data_dir, ["client_ip", "target_ip", "time"]))
    return skew.salted_target_client_histogram(rows, _watchlist(spark, data_dir), hot, (salts,))


def multilevel_salted_client_histogram(spark: SparkSession, data_dir: str, hot: str | None = None,
                                       levels: tuple[int, ...] = (100, 9, 1)) -> DataFrame:
    """The per-target client histogram de-salted in stages 100, 9, 1."""
    rows = filter_resolved(common.ods(spark, data_dir, ["client_ip", "target_ip", "time"]))
    return skew.salted_target_client_histogram(rows, _watchlist(spark, data_dir), hot, levels)


def resolver_site_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and error counts per resolver and its site."""
    return rep.resolver_site_load(common.ods(spark, data_dir, ["dns_ip", "rcode"]),
                                  read_table(spark, data_dir, "resolver_hosts", ["address", "site"]))


def country_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-zero response codes per client country."""
    rows = common.ods(spark, data_dir, ["client_ip", "rcode"])
    located = lookup_address(rows, "client_ip", common.range_index(spark, data_dir), ["country"])
    return rep.country_error_counts(located)


def message_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay classes of broker receive time against event time, per topic."""
    messages = read_table(spark, data_dir, "dns_messages", ["topic", "kafka_ts", "value"])
    return rep.message_lag_profile(parse_topics(messages, keep=["topic", "kafka_ts"]))
