"""Warehouse-building jobs: range dimension, enrichment, compaction, exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.operators import networks
from dnsgrid.operators.erasure import erase_clients
from dnsgrid.operators.geo import enrich_both_geo, enrich_client_geo
from dnsgrid.operators.history import address_history, locate_at_request_time as locate_requests
from dnsgrid.operators.layout import LOOKUP_PARTS, compact_day as compact_one_day, lookup_rows, write_for_lookup
from dnsgrid.operators.records import filter_resolved, parse_json_log, to_ods
from dnsgrid.operators.reports import day_slice, listed_addresses, top_domains_in_country
from dnsgrid.plans import common
from dnsgrid.plans.reports import DEFAULT_DAY, DEFAULT_MONTH, DEFAULT_YEAR
from dnsgrid.schemas import DWD_FULL_SCHEMA, DWD_SCHEMA, JSON_TOPIC, ODS_SCHEMA
from dnsgrid.sinks.batch import write_csv, write_partitioned
from dnsgrid.sources.exports import read_written_csv
from dnsgrid.sources.tables import read_partitioned, read_table


def load_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range file as disjoint numeric intervals with location columns."""
    return common.ranges(spark, data_dir)


def client_geo_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its client location and normalized text (DWD)."""
    return common.dwd(spark, data_dir)


def batch_ods_to_dwd(spark: SparkSession, data_dir: str, out: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Build the full detail table from resolved raw rows, partitioned by day."""
    path = common.output_dir(spark, out, "dwd_full")
    write_partitioned(common.dwd_full(spark, data_dir), path, fmt=fmt)
    return read_partitioned(spark, path, DWD_FULL_SCHEMA, fmt)


def trial_enrich_day(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                     month: str = DEFAULT_MONTH, day: str = DEFAULT_DAY, n: int = 100,
                     out: str | None = None) -> DataFrame:
    """Enrich a repeatable slice of one day into a scratch table."""
    rows = day_slice(common.ods(spark, data_dir), year, month, day, n)
    path = common.output_dir(spark, out, "trial_enrich_day")
    write_partitioned(enrich_client_geo(rows, common.range_index(spark, data_dir)), path)
    return read_partitioned(spark, path, DWD_SCHEMA)


def compact_day(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                month: str = DEFAULT_MONTH, day: str = DEFAULT_DAY, files: int = 9,
                source: str | None = None, target: str | None = None) -> DataFrame:
    """Copy one day of the full detail table into the compacted table.

    ``source`` is an existing full detail table.  Without one, the full
    detail rows are derived from the raw table on the fly; the day filter
    then reaches the raw scan, so only that day is enriched.  Returns the
    day's partition as stored in ``target``.
    """
    rows = (read_partitioned(spark, source, DWD_FULL_SCHEMA) if source is not None
            else common.dwd_full(spark, data_dir))
    target = common.output_dir(spark, target, "dwd_full_compacted")
    compact_one_day(rows, target, year, month, day, files)
    stored = read_partitioned(spark, target, DWD_FULL_SCHEMA)
    return stored.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def export_ods_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the raw table as headerless CSV into a new folder; read it back."""
    path = common.output_dir(spark, out, "ods_csv")
    write_csv(common.ods(spark, data_dir), path)
    return read_written_csv(spark, path, ODS_SCHEMA)


def cidr_blocks_to_ranges(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Valid IPv4 blocks as intervals; invalid blocks written to ``rejects``."""
    ranges, rejected = networks.cidr_blocks_to_ranges(read_table(spark, data_dir, "cidr_blocks"))
    rejected.write.mode("errorifexists").parquet(common.output_dir(spark, rejects, "cidr_rejects"))
    return ranges


def subnet_host_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last usable host of each resolver's subnet."""
    return networks.subnet_host_ranges(read_table(spark, data_dir, "resolver_hosts"))


def enrich_cidr_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most specific IPv4 block for each distinct client address."""
    return networks.enrich_cidr_geo(common.ods(spark, data_dir, ["client_ip"]),
                                    read_table(spark, data_dir, "cidr_blocks"))


def enrich_dual_stack_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most specific IPv4 or IPv6 block per canonical client address."""
    return networks.enrich_dual_stack_geo(common.ods(spark, data_dir, ["client_ip"]),
                                          read_table(spark, data_dir, "cidr_blocks"))


def messages_to_ods(messages: DataFrame) -> DataFrame:
    """ODS rows from exported JSON-topic messages."""
    return to_ods(parse_json_log(messages.where(F.col("topic") == JSON_TOPIC)))


def flagship_from_messages(spark: SparkSession, data_dir: str, country: str = "中国",
                           n: int = 20) -> DataFrame:
    """Top domains of one country computed straight from the message topic."""
    messages = read_table(spark, data_dir, "dns_messages", ["topic", "value"])
    dwd = enrich_client_geo(messages_to_ods(messages), common.range_index(spark, data_dir))
    return top_domains_in_country(dwd, country, n)


def locate_at_request_time(spark: SparkSession, data_dir: str, changes: DataFrame, out: str | None = None) -> DataFrame:
    """Every raw row with the client location that was valid when the request was made.

    ``changes`` lists address ranges that got another location, and from when (see ``address_history``). The history of
    every client address in the log is stored in ``out``.
    """
    index, path = common.range_index(spark, data_dir), common.output_dir(spark, out, "address_history")
    address_history(common.ods(spark, data_dir, ["client_ip"]), index, changes).write.parquet(path)
    return locate_requests(common.ods(spark, data_dir), spark.read.parquet(path), index.broadcast_rows)


def lookup_detail_rows(spark: SparkSession, data_dir: str, clients: list[str] | None = None, domains: list[str] | None = None,
                       parts: int = LOOKUP_PARTS, out: str | None = None) -> DataFrame:
    """Store the detail table for lookups by client or domain, then fetch the rows of watched clients from it.

    ``clients`` defaults to the watched ones, ``domains`` to every domain (letter case makes no difference).
    """
    path = common.output_dir(spark, out, "detail_lookup")
    write_for_lookup(common.dwd(spark, data_dir), path, parts)
    listed = (listed_addresses(read_table(spark, data_dir, "watchlist"), "client") if clients is None
              else spark.createDataFrame([(c,) for c in clients], "address string"))
    wanted = None if domains is None else spark.createDataFrame([(d,) for d in domains], "domain string")
    return lookup_rows(spark, path, DWD_SCHEMA, listed, wanted, parts)


def erase_listed_clients(spark: SparkSession, data_dir: str, clients: list[str] | None = None,
                         tables: dict[str, str] | None = None) -> DataFrame:
    """Remove every record of clients that must be forgotten from the stored tables; returns rows removed and kept per day.

    ``clients`` are by default the watch list's. ``tables`` names the folders of the stored tables 'raw', 'detail' and
    'full_detail'; without it, all three are built from ``dns_ods`` first.
    """
    schemas = {"raw": ODS_SCHEMA, "detail": DWD_SCHEMA, "full_detail": DWD_FULL_SCHEMA}
    if tables is None:
        folder = common.output_dir(spark, None, "erasure")
        tables = {name: f"{folder}/{name}" for name in schemas}
        write_partitioned(common.ods(spark, data_dir), tables["raw"])
        raw, index = read_partitioned(spark, tables["raw"], ODS_SCHEMA), common.range_index(spark, data_dir)
        write_partitioned(enrich_client_geo(raw, index), tables["detail"], gather=False)
        write_partitioned(enrich_both_geo(filter_resolved(raw), index), tables["full_detail"], gather=False)
    if clients is None:
        listed = listed_addresses(read_table(spark, data_dir, "watchlist", ["kind", "address"]), "client")
    else:
        listed = spark.createDataFrame([(c.strip(),) for c in sorted(set(clients))], "address string").distinct()
    found = [erase_clients(listed, path, schemas[name]).select(F.lit(name).alias("table_name"), "*") for name, path in tables.items()]
    return reduce(DataFrame.unionByName, found)
