"""Streaming jobs run to completion over the messages available now.

Each job reads the message topic (here: exported message files in
``data_dir``; in production ``dnsgrid.streaming.sources.kafka_messages``),
runs a Structured Streaming query with a checkpoint, and returns what the
sink holds once all available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.operators.geo import enrich_client_geo
from dnsgrid.operators.records import parse_json_log, with_record_id
from dnsgrid.plans import common
from dnsgrid.schemas import (BASE_FIELDS, DATE_PARTS, DWD_SCHEMA, KEYED_DOC_COLUMNS, KEYED_ODS_COLUMNS,
                             KEYED_ODS_SCHEMA, ODS_SCHEMA, BASE_SCHEMA)
from dnsgrid.sources.tables import read_partitioned, read_stored
from dnsgrid.streaming import ingest, sinks, upsert, windows
from dnsgrid.streaming.control import drain, run_to_end
from dnsgrid.streaming.sources import file_messages, kafka_messages, stored_table_path, table_stream

# Messages per micro-batch, as (least, most), for the jobs that write large files.
LARGE_FILE_MESSAGES = (2_000_000, 5_000_000)
CSV_MESSAGES = 90_000_000


def messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
             kafka: dict | None = None) -> DataFrame:
    """The message topic: exported message files, or a live topic.

    ``kafka`` holds arguments of ``kafka_messages`` (such as bootstrap_servers, topics and the bounds of a
    micro-batch); without it the files of ``data_dir`` are read.
    """
    if kafka:
        return kafka_messages(spark, **kafka)
    return file_messages(spark, stored_table_path(spark, data_dir, "dns_messages"),
                         max_files_per_trigger=max_files_per_trigger)


def _dirs(spark: SparkSession, label: str, out: str | None, checkpoint: str | None):
    base = common.output_dir(spark, None, label)
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


def ingest_ods(spark: SparkSession, data_dir: str, out: str | None = None,
               checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Append every well-formed JSON-topic record to the day-partitioned ODS table."""
    table, ckpt = _dirs(spark, "ingest_ods", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    run_to_end(ingest.start_table_append(ingest.ods_records(src), table, ckpt))
    return read_partitioned(spark, table, ODS_SCHEMA)


def ingest_ods_large_files(spark: SparkSession, data_dir: str, out: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           source: DataFrame | None = None, kafka: dict | None = None,
                           messages_per_trigger: tuple[int, int] = LARGE_FILE_MESSAGES) -> DataFrame:
    """ODS ingest writing one file per day partition per bounded micro-batch.

    A live topic (``kafka``, see ``messages``) is read ``messages_per_trigger`` (least, most) messages at a time; file
    input is bounded by files per trigger.
    """
    if kafka:
        kafka = {"min_per_trigger": messages_per_trigger[0], "max_per_trigger": messages_per_trigger[1], **kafka}
    table, ckpt = _dirs(spark, "ingest_ods_large_files", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir, max_files_per_trigger, kafka)
    run_to_end(ingest.start_table_append(ingest.ods_records(src), table, ckpt, one_file_per_day=True))
    return read_partitioned(spark, table, ODS_SCHEMA)


def ingest_keyed_ods(spark: SparkSession, data_dir: str, out: str | None = None,
                     checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Append keyed ODS rows (record id, integer rcode) to a day-partitioned table."""
    table, ckpt = _dirs(spark, "ingest_keyed_ods", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    run_to_end(ingest.start_table_append(ingest.keyed_ods_records(src), table, ckpt))
    return read_partitioned(spark, table, KEYED_ODS_SCHEMA)


def ingest_without_redeliveries(spark: SparkSession, data_dir: str, bound: str = "1 hour", out: str | None = None,
                                checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """ODS ingest without the messages that the broker delivers again within ``bound``.

    Messages are copies when all their bytes are equal; a digest of each is remembered until no copy can come within
    the bound any more. Messages are read in the order of receipt.
    """
    table, ckpt = _dirs(spark, "ingest_once", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    rows = ingest.ods_records(src, keep=["value", "kafka_ts"]).withColumn("value", F.unhex(F.sha2("value", 256)))
    once = rows.withWatermark("kafka_ts", bound).dropDuplicatesWithinWatermark(["value"]).drop("value", "kafka_ts")
    run_to_end(ingest.start_table_append(once, table, ckpt))
    return read_partitioned(spark, table, ODS_SCHEMA)


def document_rows(src: DataFrame) -> DataFrame:
    """Keyed documents (no time check) with their offset and a partition key that follows from the id."""
    docs = with_record_id(parse_json_log(ingest.json_topic(src), keep=["msg_offset"]))
    return docs.select("msg_offset", *KEYED_DOC_COLUMNS, upsert.day_of_id().alias("id_day"))


def stream_upsert_documents(spark: SparkSession, data_dir: str, out: str | None = None,
                            checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Upsert keyed documents so one document per id remains, the latest offset winning."""
    store, ckpt = _dirs(spark, "documents", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    run_to_end(upsert.start_upsert(document_rows(src), store, "id", "msg_offset", ["id_day"], ckpt))
    return read_stored(spark, store, ", ".join(f"{c} string" for c in KEYED_DOC_COLUMNS)).select(*KEYED_DOC_COLUMNS)


def upsert_keyed_ods(spark: SparkSession, data_dir: str, out: str | None = None,
                     checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Merge keyed ODS rows by record id into the keyed table, partitioned by the day of the id and by year, month, day."""
    store, ckpt = _dirs(spark, "keyed_ods_upsert", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    rows = ingest.keyed_ods_records(src, keep=["msg_offset"]).withColumn("id_day", upsert.day_of_id())
    run_to_end(upsert.start_upsert(rows, store, "id", "msg_offset", ["id_day", *DATE_PARTS], ckpt))
    return read_stored(spark, store, KEYED_ODS_SCHEMA).select(*KEYED_ODS_COLUMNS)


def stream_pipe_to_csv(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None, trigger_every: str = "60 seconds",
                       source: DataFrame | None = None, kafka: dict | None = None,
                       messages_per_trigger: int = CSV_MESSAGES) -> DataFrame:
    """Append pipe-topic records as CSV files with a header, every minute, until all input is consumed.

    A live topic (``kafka``, see ``messages``) is read at most ``messages_per_trigger`` messages at a time.
    """
    if kafka:
        kafka = {"max_per_trigger": messages_per_trigger, **kafka}
    path, ckpt = _dirs(spark, "pipe_csv", out, checkpoint)
    rows = windows.pipe_records(source if source is not None else messages(spark, data_dir, kafka=kafka))
    drain(sinks.start_csv(rows, path, ckpt, trigger={"processingTime": trigger_every}))
    return (spark.read.schema(BASE_SCHEMA)
                 .options(header="true", quote='"', escape='"', multiLine="true", lineSep="\n",
                          ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
                 .select(*BASE_FIELDS))


def stream_parse_preview(spark: SparkSession, data_dir: str, out: str | None = None,
                         checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Print each micro-batch of parsed JSON-topic records; return all of them."""
    log, ckpt = _dirs(spark, "parse_preview", out, checkpoint)
    rows = parse_json_log(ingest.json_topic(source if source is not None else messages(spark, data_dir)))
    run_to_end(sinks.start_foreach(rows, sinks.preview_and_log(log), ckpt))
    return sinks.read_batch_log(spark, log, BASE_SCHEMA).select(*BASE_FIELDS)


def follow_ods_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                      checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Follow the ODS table as a stream, printing each micro-batch.

    ``source`` may be any ODS stream, such as ``catalog_table_stream``.
    """
    log, ckpt = _dirs(spark, "follow_ods", out, checkpoint)
    rows = source if source is not None else table_stream(spark, stored_table_path(spark, data_dir, "dns_ods"), ODS_SCHEMA)
    run_to_end(sinks.start_foreach(rows, sinks.preview_and_log(log), ckpt))
    return sinks.read_batch_log(spark, log, ODS_SCHEMA).select(*ODS_SCHEMA.fieldNames())


def stream_ods_to_dwd(spark: SparkSession, data_dir: str, out: str | None = None,
                      checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Follow the ODS table, add client location, append to the DWD table.

    The range index is built when the query starts; restart the query to
    pick up a new range file.
    """
    table, ckpt = _dirs(spark, "stream_dwd", out, checkpoint)
    src = source if source is not None else table_stream(spark, stored_table_path(spark, data_dir, "dns_ods"), ODS_SCHEMA)
    rows = enrich_client_geo(src, common.range_index(spark, data_dir))
    run_to_end(ingest.start_table_append(rows, table, ckpt))
    return read_partitioned(spark, table, DWD_SCHEMA)


def stream_window_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                         checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Requests per client in sliding 2-minute windows; late rows still count.

    Runs in update mode: each trigger logs only the windows it changed, and
    the current count of a window is the largest logged one.
    """
    log, ckpt = _dirs(spark, "window_counts", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    counts = windows.window_counts(windows.timed_com_events(src))
    run_to_end(sinks.start_foreach(counts, lambda b, i: sinks.write_batch_log(b, i, log), ckpt,
                                   output_mode="update"))
    return (sinks.read_batch_log(spark, log, counts.schema)
                 .groupBy("window_start", "window_end", "client_ip").agg(F.max("cnt").alias("cnt")))


def window_top_clients(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None, n: int = 10,
                       source: DataFrame | None = None) -> DataFrame:
    """Running top n (window, client) counts over all windows, printed per trigger.

    Complete mode keeps every window's count in state, so the declared
    10-second lateness bound drops nothing here.
    """
    log, ckpt = _dirs(spark, "window_top", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    counts = windows.window_counts(windows.timed_com_events(src), lateness="10 seconds")
    top = windows.top_windows(counts, n)
    run_to_end(sinks.start_foreach(top, sinks.preview_and_log(log, rows=30), ckpt, output_mode="complete"))
    logged = sinks.read_batch_log(spark, log, top.schema)
    last = logged.agg(F.max(sinks.BATCH_COL).alias("_last"))
    return (logged.join(F.broadcast(last), logged[sinks.BATCH_COL] == last["_last"])
                  .select("window_start", "window_end", "client_ip", "cnt").orderBy(*windows.busiest_first()))


def watermarked_window_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                              checkpoint: str | None = None, lateness: str = "10 seconds",
                              source: DataFrame | None = None) -> DataFrame:
    """Window counts emitted once each window closes; rows later than the
    lateness bound are dropped (append mode)."""
    table, ckpt = _dirs(spark, "window_watermarked", out, checkpoint)
    src = source if source is not None else messages(spark, data_dir)
    counts = windows.window_counts(windows.timed_com_events(src), lateness=lateness)
    query = (counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt)
                   .trigger(availableNow=True).start(table))
    run_to_end(query)
    return spark.read.parquet(table)
