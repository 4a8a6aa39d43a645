"""Keyed upserts from a stream into a partitioned table.

Each micro-batch is reduced to the latest version per key (highest
``order_col``), then merged only into the partitions it touches:

1. read the touched partitions of the store (partition-pruned scan);
2. keep the latest version per key over stored and new rows;
3. write that to a staging folder unique to the attempt;
4. replace exactly the touched partitions from the staging copy.

Spark removes the old partitions before it moves the new ones in.  A crash
between the two would lose stored rows, so the merged copy is named after its
micro-batch: the restarted query replays that batch, finds the finished copy
and puts it in place again instead of merging with what is left.

The first partition column must follow from the key alone (see ``day_of_id``),
so all versions of a key meet in it.  Further partition columns may differ
between versions: the older row then leaves its place, and a partition that
held nothing else is emptied.  Replaying a micro-batch (after a restart, or
replaying the whole topic) recomputes the same latest versions, so the store
does not change.  The version column is kept in the store so later batches
compare against it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dnsgrid.operators.layout import in_partitions
from dnsgrid.sinks.batch import empty_partition, replace_partitions


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the highest ``order_col``."""
    cols = df.columns
    latest = F.max_by(F.struct(*cols), F.col(order_col))
    return df.groupBy(key).agg(latest.alias("_r")).select(*[F.col("_r." + c).alias(c) for c in cols])


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _store_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _finished_copy(spark: SparkSession, staging_root: str, batch_id: int) -> str | None:
    """The completely written merged copy that an interrupted run left for this micro-batch."""
    pattern, fs = _file_system(spark, f"{staging_root.rstrip('/')}/batch-{batch_id}-*/_SUCCESS")
    found = fs.globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def day_of_id(id_col: str = "id") -> Column:
    """The day named by the last 14 characters of a record id, or one of 16 groups when they are no time.

    A record id ends with the event time, but times of other lengths can give two records of different days the same
    id. This value follows from the id alone, so such records share it.
    """
    tail = F.right(F.col(id_col), F.lit(14))
    other = F.concat(F.lit("other"), F.pmod(F.xxhash64(id_col), F.lit(16)).cast("string"))
    return F.when(tail.rlike(r"^(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]{6}\z"), F.left(tail, F.lit(8))).otherwise(other)


def _put_in_place(staging: str, store: str, schema: StructType, partition_cols: list[str], fmt: str, spark: SparkSession) -> None:
    """Replace the touched partitions of the store by the merged copy; empty those whose last row has moved away."""
    read = lambda path: spark.read.schema(schema).format(fmt).load(path)
    merged = read(staging)
    replace_partitions(merged, store, partition_cols, fmt)
    if len(partition_cols) > 1:
        places = lambda df: df.select(*partition_cols).distinct()
        for left in places(in_partitions(read(store), merged, partition_cols[:1])).exceptAll(places(merged)).collect():
            empty_partition(spark, store, schema, left.asDict(), fmt)


def merge_into(batch: DataFrame, store: str, schema: StructType, key: str, order_col: str,
               partition_cols: list[str], staging_root: str, fmt: str = "parquet", batch_id: int = 0) -> None:
    """Merge one batch into ``store`` (see the module description).

    The merged copy is deleted once it is in place; one that an earlier run left behind stays.
    """
    spark = batch.sparkSession
    finished = _finished_copy(spark, staging_root, batch_id)
    if finished:
        _put_in_place(finished, store, schema, partition_cols, fmt, spark)
        return
    newest = latest_per_key(batch.select(*schema.fieldNames()), key, order_col).cache()
    try:
        if newest.isEmpty():
            return
        merged = newest
        if _store_exists(spark, store):
            stored = in_partitions(spark.read.schema(schema).format(fmt).load(store), newest, partition_cols[:1])
            merged = latest_per_key(stored.select(*schema.fieldNames()).unionByName(newest), key, order_col)
        staging = f"{staging_root.rstrip('/')}/batch-{batch_id}-{uuid.uuid4().hex}"
        merged.write.format(fmt).mode("errorifexists").save(staging)
        _put_in_place(staging, store, schema, partition_cols, fmt, spark)
        staged, fs = _file_system(spark, staging)
        fs.delete(staged, True)
    finally:
        newest.unpersist()


def upsert_batches(store: str, schema: StructType, key: str, order_col: str,
                   partition_cols: list[str], staging_root: str,
                   fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each micro-batch into ``store``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, store, schema, key, order_col, partition_cols, staging_root, fmt, batch_id)
    return handle


def start_upsert(rows: DataFrame, store: str, key: str, order_col: str, partition_cols: list[str],
                 checkpoint: str, trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Upsert a stream into a partitioned table keyed by ``key``."""
    handler = upsert_batches(store, rows.schema, key, order_col, partition_cols,
                             f"{checkpoint.rstrip('/')}/staging", fmt)
    return (rows.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def upsert_to_elasticsearch(rows: DataFrame, resource: str, checkpoint: str, key: str = "id",
                            options: dict[str, str] | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Upsert documents into an Elasticsearch index by ``key``.

    Needs the elasticsearch-spark connector on the classpath; the document id
    makes the write idempotent, so a replay leaves one document per key.
    """
    writer = (rows.writeStream.format("es").option("checkpointLocation", checkpoint)
              .option("es.mapping.id", key).option("es.write.operation", "upsert"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start(resource)
