"""Headerless CSV log exports and raw text files.

Exports hold the nine record fields per line.  Some files start with a line
naming the fields; it is read as data like any other line, because a header
cannot be told apart from a record by position alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.operators.records import dedup_records, normalize_log
from dnsgrid.schemas import BASE_SCHEMA
from dnsgrid.sinks.batch import CSV_OPTIONS


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Nine string columns per non-blank line, no type inference.

    Quoted fields may hold commas and doubled quotes; empty and missing fields
    are null; fields beyond the ninth are ignored; '\\r\\n' ends a line.
    """
    return (spark.read.schema(BASE_SCHEMA)
                 .options(header="false", mode="PERMISSIVE", **CSV_OPTIONS)
                 .csv(path))


def read_written_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back headerless CSV written by ``dnsgrid.sinks.batch.write_csv``.

    Quoted values may span lines and hold '\r\n', so records are read in
    multi-line mode with a fixed '\n' record separator.
    """
    return (spark.read.schema(schema)
                 .options(header="false", multiLine="true", lineSep="\n", **CSV_OPTIONS)
                 .csv(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines (column ``value``) of every text file under ``path``."""
    return spark.read.text(path)


def normalize_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and normalize case and missing values as the detail layer does."""
    return normalize_log(read_export_csv(spark, path))


def dedup_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Normalized export records, one copy of each across the whole input."""
    return dedup_records(normalize_csv_export(spark, path))


def read_delimited_text(spark: SparkSession, path: str, fields: dict[str, int], sep: str = ",",
                        min_fields: int = 0) -> DataFrame:
    """Text lines split on ``sep`` (no quoting), fields picked by 0-based position.

    Lines with fewer than ``min_fields`` fields are skipped; a missing field
    reads as null.
    """
    parts = F.split(F.col("value"), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1)
    lines = read_text_lines(spark, path).select(parts.alias("_f"))
    if min_fields:
        lines = lines.where(F.size("_f") >= min_fields)
    return lines.select(*[F.get(F.col("_f"), pos).alias(name) for name, pos in fields.items()])
