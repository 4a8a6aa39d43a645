"""Jobs over raw CSV export files, given by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsgrid.operators import skew
from dnsgrid.operators.geo import write_and_read
from dnsgrid.operators.records import lacking_records
from dnsgrid.plans import common
from dnsgrid.schemas import ODS_SCHEMA
from dnsgrid.session import new_run_dir
from dnsgrid.sinks.batch import write_partitioned, write_text_lines
from dnsgrid.sources import exports
from dnsgrid.sources.tables import read_partitioned, read_table


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist", ["kind", "address"])


def normalize_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Export files under ``path`` as normalized nine-field rows."""
    return exports.normalize_csv_export(spark, path)


def dedup_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Normalized export rows with duplicates removed across all files."""
    return exports.dedup_csv_export(spark, path)


def target_subnet_histogram(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Per watched target, export lines per client /24 subnet.

    ``path`` holds the raw export files; the watch list is read from
    ``data_dir``.
    """
    return skew.target_subnet_histogram(exports.read_text_lines(spark, path), _watchlist(spark, data_dir))


def multilevel_salted_subnet_histogram(spark: SparkSession, path: str, data_dir: str, out: str,
                                       hot: str | None = None,
                                       levels: tuple[int, ...] = (99, 9, 1)) -> DataFrame:
    """The per-target subnet histogram, hot target de-salted in stages, written
    as text lines to ``out``; returns the histogram."""
    result = skew.salted_target_subnet_histogram(
        exports.read_text_lines(spark, path), _watchlist(spark, data_dir), hot, levels)
    result = write_and_read(result, "subnet_histogram")
    write_text_lines(result, out)
    return result


def backfill_from_exports(spark: SparkSession, path: str, data_dir: str, raw: str | None = None) -> DataFrame:
    """Load the records of export files that the raw table lacks; returns the added rows.

    ``raw`` is the folder of the stored table, partitioned by day; without it, a copy of ``dns_ods`` is stored first. Rows
    already stored stay as they are, so a run that broke off can be repeated and a second one adds nothing.
    """
    if raw is None:
        raw = new_run_dir(spark, "backfilled_ods")
        write_partitioned(common.ods(spark, data_dir), raw)
    added = write_and_read(lacking_records(exports.read_export_csv(spark, path), read_partitioned(spark, raw, ODS_SCHEMA)), "backfill")
    write_partitioned(added, raw)
    return added
