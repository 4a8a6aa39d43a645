"""Reading stored tables by path with their declared layouts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as one parquet dataset in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None, spread: bool = False) -> DataFrame:
    """Read a parquet table from ``data_dir``; ``columns`` prunes the scan.

    ``spread`` redistributes a scan that yields fewer splits than the
    session's default parallelism (a few large unsplittable files) before
    per-row work.  It is off by default: a round-robin shuffle of every row
    costs more than the lean per-row work it would parallelize, unless the
    input is both large and badly split.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return spread_narrow_scan(df) if spread else df


# Inputs smaller than this are left alone: a shuffle costs more than it saves.
SPREAD_MIN_BYTES = 1 << 20


def spread_narrow_scan(df: DataFrame, min_partitions: int | None = None,
                       min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """Round-robin repartition when a batch scan has too few partitions.

    Round-robin (not hashing on the rows) keeps many copies of one row from
    landing in a single task, and filters still push through it to the scan.
    """
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
    except AttributeError:  # remote sessions expose no JVM plan: keep the scan as is
        return df
    size = int(str(plan.stats().sizeInBytes()))
    if size < min_bytes:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(target) if splits < target else df


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a day-partitioned table written by a dnsgrid job.

    Passing the schema keeps partition values such as month '03' as text
    instead of letting partition discovery turn them into integers.
    """
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def read_stored(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read what a job has stored under ``path``; no rows when it has had nothing to store and made no folder."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_catalog_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table by name; ``columns`` prunes the scan."""
    df = spark.table(table)
    return df.select(*columns) if columns else df
