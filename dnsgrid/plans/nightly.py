"""The nightly run: new messages into the raw layer, detail tables, and every day's top lists, all as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.operators import reports as rep
from dnsgrid.operators.geo import enrich_both_geo, enrich_client_geo
from dnsgrid.operators.layout import in_partitions
from dnsgrid.operators.records import filter_resolved
from dnsgrid.plans import common
from dnsgrid.plans.streams import ingest_ods
from dnsgrid.schemas import DATE_PARTS, DWD_FULL_SCHEMA, DWD_SCHEMA, GEO_FIELDS, ODS_COLUMNS
from dnsgrid.sinks.batch import create_table, replace_table_partitions

DAYS = ", ".join(f"{c} string" for c in DATE_PARTS)
TOP_LISTS = f"report string, rk long, item array<string>, cnt long, {DAYS}"
LOADED = f"raw_rows long, {DAYS}"


def nightly_warehouse_run(spark: SparkSession, data_dir: str, database: str | None = None, folder: str | None = None,
                          checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Bring the warehouse up to date and return the top lists of all days.

    The raw layer is the stored log plus the messages ingested by this and earlier runs. A day whose raw rows have
    grown since it was last loaded is built anew: its detail and full detail rows, each in few files, and its four top
    lists, read from the two detail tables. ``loaded_days`` is written last, so an interrupted day is done again, and
    a run without new messages changes no table.

    ``database`` and ``folder`` name the place of the tables; by default both are new.
    """
    folder = folder or common.output_dir(spark, None, "nightly")
    database = database or folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    name = {table: create_table(spark, f"{database}.{table}", f"{folder}/{table}", schema) for table, schema in {
        "detail": DWD_SCHEMA, "full_detail": DWD_FULL_SCHEMA, "top_lists": TOP_LISTS, "loaded_days": LOADED}.items()}

    new = ingest_ods(spark, data_dir, f"{folder}/raw_messages", checkpoint or f"{folder}/checkpoint", source)
    raw = common.ods(spark, data_dir).unionByName(new.select(*ODS_COLUMNS))
    loaded = spark.table(name["loaded_days"]).withColumnRenamed("raw_rows", "before")
    counted = raw.groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("raw_rows")).join(loaded, DATE_PARTS, "left")
    days = common.materialize(counted.where("before is null or before != raw_rows").select("raw_rows", *DATE_PARTS), "new_days")
    if not days.isEmpty():
        rows, index = in_partitions(raw, days, DATE_PARTS), common.range_index(spark, data_dir)
        replace_table_partitions(enrich_both_geo(filter_resolved(rows), index), name["full_detail"], f"{folder}/full_detail")
        replace_table_partitions(enrich_client_geo(rows, index), name["detail"], f"{folder}/detail")
        stored = {table: in_partitions(spark.table(name[table]), days, DATE_PARTS) for table in ("detail", "full_detail")}
        replace_table_partitions(daily_top_lists(stored["detail"], stored["full_detail"]), name["top_lists"], f"{folder}/top_lists")
        replace_table_partitions(days, name["loaded_days"], f"{folder}/loaded_days")
    return spark.table(name["top_lists"]).select(*DATE_PARTS, "report", "rk", "item", "cnt")


def daily_top_lists(detail: DataFrame, full_detail: DataFrame, country: str = "中国") -> DataFrame:
    """Each day's busiest clients, domains of one country, client locations and answer regions."""
    return (rep.daily_top(detail, "clients", ["client_ip"], 10)
            .unionByName(rep.daily_top(detail.where(F.col("country") == country), "domains", ["domain"], 20))
            .unionByName(rep.daily_top(detail, "locations", GEO_FIELDS, 20))
            .unionByName(rep.daily_top(full_detail, "target_regions", ["t_country", "t_province"], 40)))


def rolling_top_domains(spark: SparkSession, data_dir: str, n: int = 20, days: int = 7, out: str | None = None,
                        detail: str | None = None) -> DataFrame:
    """For every day, the domains each country requested most in the ``days`` days up to it.

    One summary per country and day is stored in ``out``; every span is computed from these. Counts are off by less
    than 0.1% of the country's rows in the span. ``detail`` names a stored detail table to read instead of the raw log.
    """
    path = common.output_dir(spark, out, "domain_summaries")
    rep.domain_summaries(common.dwd(spark, data_dir, detail)).write.parquet(path)
    return rep.top_domains_in_spans(spark.read.parquet(path), n, days)
