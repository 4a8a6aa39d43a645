"""Catalog tables: batch append, streaming append and streaming read."""

from __future__ import annotations

from dnsgrid.plans.common import ods
from dnsgrid.schemas import ODS_COLUMNS
from dnsgrid.sinks.batch import save_partitioned_table
from dnsgrid.sources.tables import scan_catalog_table
from dnsgrid.streaming import ingest
from dnsgrid.streaming.control import run_to_end
from dnsgrid.streaming.sources import catalog_table_stream, table_stream


def test_catalog_round_trip(spark, sf0001, workdir):
    rows = ods(spark, sf0001)
    save_partitioned_table(rows, "ods_batch")
    stored = scan_catalog_table(spark, "ods_batch", ODS_COLUMNS)
    assert stored.count() == rows.count()
    assert dict(stored.dtypes)["month"] == "string"
    stream = table_stream(spark, sf0001, glob="dns_ods.parquet")
    run_to_end(ingest.start_table_append(stream, None, f"{workdir}/ck", table="ods_stream"))
    assert spark.table("ods_stream").count() == rows.count()
    followed = catalog_table_stream(spark, "ods_stream", ODS_COLUMNS)
    q = followed.writeStream.format("parquet").option("checkpointLocation", f"{workdir}/ck2") \
        .trigger(availableNow=True).start(f"{workdir}/copy")
    run_to_end(q)
    assert spark.read.parquet(f"{workdir}/copy").count() == rows.count()
