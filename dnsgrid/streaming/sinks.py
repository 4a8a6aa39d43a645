"""Streaming sinks: batch-tagged result logs, previews, CSV and JDBC."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import LongType, StructField, StructType

from dnsgrid.sinks.batch import CSV_OPTIONS, replace_partitions
from dnsgrid.sources.tables import read_stored

BATCH_COL = "batch_id"


def write_batch_log(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet") -> None:
    """Store one micro-batch's rows under its batch id.

    Rewriting the same batch id replaces its partition, so replays after a
    restart do not duplicate rows.
    """
    replace_partitions(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path, [BATCH_COL], fmt)


def read_batch_log(spark: SparkSession, path: str, schema: StructType | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """All rows of a batch log, with the ``batch_id`` column; with ``schema`` also when no batch had rows."""
    if schema is None:
        return spark.read.format(fmt).load(path)
    return read_stored(spark, path, StructType([*schema.fields, StructField(BATCH_COL, LongType())]), fmt)


def preview_and_log(path: str | None, rows: int = 20, truncate: bool = False,
                    fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that prints each micro-batch untruncated and,
    when ``path`` is given, also stores it in a batch log."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        print(f"-------------------------------------------\nBatch: {batch_id}\n"
              "-------------------------------------------")
        batch.persist()  # printed and stored, but computed once
        batch.show(rows, truncate=truncate)
        if path:
            write_batch_log(batch, batch_id, path, fmt)
        batch.unpersist()
    return handle


def start_foreach(rows: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler``."""
    return (rows.writeStream.outputMode(output_mode).foreachBatch(handler)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def start_console(rows: DataFrame, checkpoint: str, output_mode: str = "append", num_rows: int = 20,
                  truncate: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch (or the full result in complete mode) to stdout."""
    return (rows.writeStream.format("console").outputMode(output_mode)
                .option("numRows", str(num_rows)).option("truncate", str(truncate).lower())
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def start_csv(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
              header: bool = True) -> StreamingQuery:
    """Append CSV files with a header line; exactly-once through the sink log."""
    return (rows.writeStream.format("csv").outputMode("append")
                .option("header", str(header).lower()).option("lineSep", "\n").options(**CSV_OPTIONS)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start(path))


def jdbc_batches(url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function inserting each micro-batch over JDBC.

    Inserts are batched per partition by Spark's JDBC writer.  Delivery is
    at least once: a micro-batch interrupted after some partitions committed
    is inserted again in full when the query restarts.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").jdbc(url, table, properties=props)
    return handle
