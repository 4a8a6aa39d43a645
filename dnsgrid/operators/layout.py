"""Physical layout jobs: day compaction and full-table rewrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dnsgrid.operators.records import filter_day
from dnsgrid.schemas import DATE_PARTS
from dnsgrid.sinks.batch import empty_partition, replace_partitions, write_partitioned


def compact_day(source: DataFrame, target_path: str, year: str, month: str, day: str,
                files: int = 9, fmt: str = "parquet") -> DataFrame:
    """Copy one day of ``source`` into ``target_path`` as ``files`` files.

    The day's partition in the target is replaced, not appended, so a rerun
    leaves the same rows; other days of the target are untouched.  The day
    filter is on the partition columns, so a partitioned source is pruned to
    that day's files.  A day without rows is emptied in the target too.
    Returns the selected day's rows.
    """
    rows = filter_day(source, year, month, day)
    if rows.isEmpty():  # without rows, replacing partitions would find none to replace
        empty_partition(source.sparkSession, target_path, source.schema, dict(zip(DATE_PARTS, (year, month, day))), fmt)
    else:
        replace_partitions(rows.repartition(files), target_path, fmt=fmt)
    return rows


def in_partitions(table: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a partitioned table in the partitions that occur in ``values``.

    The condition on the length makes the small side selective in Spark's eyes, which then skips the other partitions.
    ``values`` is broadcast: it holds one row per partition.
    """
    wanted = values.select(*columns).where(F.length(F.col(columns[0]).cast("string")) >= 0).distinct()
    return table.join(F.broadcast(wanted), columns, "left_semi")


# A day of a lookup table is divided by client and by domain into so many parts each.
LOOKUP_PARTS = 4


def _part_of(value: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(parts)).cast("int")


def write_for_lookup(detail: DataFrame, path: str, parts: int = LOOKUP_PARTS) -> None:
    """Store detail rows by day and, within a day, in a grid of client parts and domain parts.

    A lookup by one client or by one domain then reads one of ``parts`` rows or columns of the grid. The rows of a busy
    client are spread over all domain parts, and those of a busy domain over all client parts.
    """
    grid = [*DATE_PARTS, "client_part", "domain_part"]
    write_partitioned(detail.withColumn("client_part", _part_of(F.col("client_ip"), parts)).withColumn(
        "domain_part", _part_of(F.lower("domain"), parts)), path, grid)


def lookup_rows(spark: SparkSession, path: str, schema: StructType, clients: DataFrame | None = None,
                domains: DataFrame | None = None, parts: int = LOOKUP_PARTS) -> DataFrame:
    """The rows of a ``write_for_lookup`` table for listed clients (address, exact text) and domains (in any letter case)."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("client_part", IntegerType()),
                                         StructField("domain_part", IntegerType())])).parquet(path)
    for part, value, listed, wanted in (("client_part", F.col("client_ip"), clients, F.col("address")),
                                        ("domain_part", F.lower("domain"), domains, F.lower("domain"))):
        if listed is not None:
            values = listed.select(wanted.alias("_wanted")).distinct()
            in_use = [r[0] for r in values.select(_part_of(F.col("_wanted"), parts)).distinct().collect()]  # at most ``parts``
            rows = rows.where(F.col(part).isin(in_use)).join(values, value == F.col("_wanted"), "left_semi")
    return rows.select(*schema.fieldNames())
