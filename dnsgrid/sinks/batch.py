"""Batch writers for tables, CSV exports and text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dnsgrid.schemas import DATE_PARTS

# CSV dialect used for every export: quote with '"', escape a quote by
# doubling it, so values holding commas, quotes or line breaks read back whole.
# Blanks around a value belong to it.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                      fmt: str = "parquet", mode: str = "append", gather: bool = True) -> None:
    """Write a day-partitioned table (dynamic partitions from the rows).

    Rows are brought together by partition first, large partitions in several
    tasks, so each day gets few files however many tasks computed it.
    ``gather=False`` saves this shuffle for rows that come from a table with the same partitions.
    """
    rows = df.hint("rebalance", *(partition_cols or DATE_PARTS)) if gather else df
    (rows.write.format(fmt).mode(mode).partitionBy(*(partition_cols or DATE_PARTS)).save(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                       fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*(partition_cols or DATE_PARTS)).save(path))


def empty_partition(spark: SparkSession, path: str, schema: StructType, values: dict[str, str | None],
                    fmt: str = "parquet") -> None:
    """Leave one partition of a table without rows; replacing partitions reaches only those that get rows."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folder = "/".join(names.getPartitionPathString(name, value) for name, value in values.items())
    rows = spark.createDataFrame([], StructType([f for f in schema.fields if f.name not in values]))
    rows.coalesce(1).write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{folder}")


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Headerless (by default) CSV files; fails if ``path`` exists."""
    df.write.mode(mode).options(header=str(header).lower(), lineSep="\n", **CSV_OPTIONS).csv(path)


def text_line(df: DataFrame, sep: str = "\t") -> Column:
    """One text line per row: values joined by ``sep``; nulls become ''.

    Nested values are written as JSON.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("array", "map", "struct"):
            c = F.to_json(c)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws(sep, *parts)


def write_text_lines(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                     mode: str = "errorifexists") -> None:
    """Write each row as a line of text.

    ``single_file`` coalesces to one writer; use it only for small results
    such as top-n reports.
    """
    out = df.select(text_line(df, sep).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def save_partitioned_table(df: DataFrame, table: str, partition_cols: list[str] | None = None,
                           fmt: str = "parquet", mode: str = "append") -> None:
    """Append to (or create) a day-partitioned catalog table."""
    (df.write.format(fmt).mode(mode).partitionBy(*(partition_cols or DATE_PARTS)).saveAsTable(table))


def create_table(spark: SparkSession, table: str, path: str, schema: StructType | str) -> str:
    """A day-partitioned catalog table over the folder ``path``, made when it does not exist; returns its name."""
    columns = schema if isinstance(schema, str) else ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(DATE_PARTS)}) LOCATION '{path}'")
    return table


def replace_table_partitions(df: DataFrame, table: str, path: str) -> None:
    """Replace the days of ``df`` in a table of ``create_table``, each day in few files."""
    replace_partitions(df.hint("rebalance", *DATE_PARTS), path)
    df.sparkSession.catalog.recoverPartitions(table)  # makes the catalog aware of new days
    df.sparkSession.catalog.refreshTable(table)
