"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dnsgrid.operators.geo import (RangeIndex, build_range_index, enrich_both_geo, enrich_client_geo,
                                   write_and_read)
from dnsgrid.operators.records import filter_resolved, normalize_log
from dnsgrid.schemas import DWD_SCHEMA, ODS_COLUMNS
from dnsgrid.session import new_run_dir
from dnsgrid.sources.ranges import load_ip_ranges
from dnsgrid.sources.tables import read_partitioned, read_table, scan_catalog_table


def ods(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The raw log table, pruned to ``columns``."""
    return read_table(spark, data_dir, "dns_ods", columns or ODS_COLUMNS)


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disjoint range dimension built from the range file."""
    return load_ip_ranges(read_table(spark, data_dir, "geo_ranges", ["line"]))


_INDEXES: dict[tuple, RangeIndex] = {}


def range_index(spark: SparkSession, data_dir: str) -> RangeIndex:
    """The range dimension listed per address block, materialized and counted.

    The index is built once per session and state of the range file (names, sizes and times of its files) and shared
    by every job that looks addresses up; a replaced range file gives a new index.
    """
    files = read_table(spark, data_dir, "geo_ranges", ["line"]).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()
    key = (spark.sparkContext.applicationId, tuple(sorted(map(str, files))))
    if key not in _INDEXES:
        _INDEXES[key] = build_range_index(ranges(spark, data_dir))
    return _INDEXES[key]


def stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """A stored day-partitioned table, named by its folder (any text with a slash) or in the catalog."""
    if "/" in table:
        return read_partitioned(spark, table, schema)
    return scan_catalog_table(spark, table, schema.fieldNames())


def dwd(spark: SparkSession, data_dir: str, detail: str | None = None) -> DataFrame:
    """Detail rows: every raw row with its client location, text normalized.

    ``detail`` names a table that already holds them.
    """
    if detail:
        return stored(spark, detail, DWD_SCHEMA)
    return enrich_client_geo(ods(spark, data_dir), range_index(spark, data_dir))


def dwd_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full detail rows: resolved raw rows with client and target locations."""
    return enrich_both_geo(filter_resolved(ods(spark, data_dir)), range_index(spark, data_dir))


def normalized_ods(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Raw rows normalized like the detail layer, without the location join.

    Reports that use no location column read this instead of the detail
    rows: normalization is row-local and the lookup never adds or drops rows,
    so the counts are identical and the join is skipped.
    """
    return normalize_log(ods(spark, data_dir)).select(*columns)


def materialize(df: DataFrame, label: str = "result") -> DataFrame:
    """Cut lineage: write a (small) result under the scratch root, read it back.

    Jobs that both write a report and return it compute it once this way.
    """
    return write_and_read(df, label)


def output_dir(spark: SparkSession, out: str | None, label: str) -> str:
    """``out`` when given, else a fresh folder in the scratch area."""
    return out or new_run_dir(spark, label)
