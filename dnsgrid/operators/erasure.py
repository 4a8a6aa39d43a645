"""Removing the records of clients that must be forgotten from stored tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dnsgrid.functions.records import strip_whitespace
from dnsgrid.operators.geo import write_and_read
from dnsgrid.schemas import DATE_PARTS
from dnsgrid.sinks.batch import empty_partition, replace_partitions
from dnsgrid.sources.tables import read_partitioned


def erase_clients(listed: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Remove the rows of ``listed`` clients (distinct ``address``) from the day-partitioned table in ``path``.

    Returns (year, month, day, removed, kept) for every day that lost rows; only these days are written again, straight
    from their own files: Spark puts the new files in place when all are written, so a run that broke off can be repeated
    until it returns no rows.
    """
    spark = listed.sparkSession
    rows = read_partitioned(spark, path, schema).withColumn("_client", strip_whitespace("client_ip"))
    marked = rows.join(listed.select(F.col("address").alias("_client"), F.lit(True).alias("_listed")), "_client", "left")
    counts = write_and_read(marked.groupBy(*DATE_PARTS).agg(
        F.count("_listed").alias("removed"), F.count_if(F.col("_listed").isNull()).alias("kept")).where("removed > 0"), "erased")
    days = counts.select(*[F.col(c).alias(f"_{c}") for c in DATE_PARTS])
    same_day = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DATE_PARTS])
    left = marked.where("_listed is null").join(days, same_day, "left_semi").select(*schema.fieldNames())
    replace_partitions(left, path)
    for day in counts.where("kept = 0").select(*DATE_PARTS).collect():  # no row is left to replace these partitions
        empty_partition(spark, path, schema, day.asDict())
    return counts
