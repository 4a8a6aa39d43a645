"""Streaming sources: the message topic and appended tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.schemas import MESSAGE_SCHEMA, ODS_SCHEMA
from pyspark.sql.types import StructType


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str,
                   starting_offsets: str = "earliest", max_per_trigger: int | None = None,
                   min_per_trigger: int | None = None, max_trigger_delay: str | None = None,
                   extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to topics; columns as in the exported topic.

    Lost offsets (retention) do not fail the query, and offset fetches are
    retried three times.  ``max_per_trigger``/``min_per_trigger`` bound the
    records per micro-batch.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false")
              .option("fetchOffset.numRetries", "3"))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    if min_per_trigger:
        reader = reader.option("minOffsetsPerTrigger", str(min_per_trigger))
    if max_trigger_delay:
        reader = reader.option("maxTriggerDelay", max_trigger_delay)
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"), "value")


def file_messages(spark: SparkSession, path: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Messages landed as files (a topic export or a file-drop landing zone).

    Files are picked up oldest first; ``max_files_per_trigger`` bounds a
    micro-batch.  ``glob`` restricts which file names in ``path`` are read.
    """
    return table_stream(spark, path, MESSAGE_SCHEMA, glob, max_files_per_trigger, fmt)


def table_stream(spark: SparkSession, path: str, schema: StructType = ODS_SCHEMA,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Rows appended to a file-based table, as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*schema.fieldNames())


def stored_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stream path of a table in ``data_dir``, be it one file or a folder of files.

    A file stream takes a folder or a pattern; for a single file the braces make a pattern that only its name matches.
    """
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return folder
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def catalog_table_stream(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Rows appended to a catalog table, as a stream."""
    df = spark.readStream.table(table)
    return df.select(*columns) if columns else df
