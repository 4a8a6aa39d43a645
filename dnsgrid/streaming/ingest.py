"""Message topic to the raw (ODS) table, plain or keyed.

The file sink records each micro-batch's files in its own log, and the
checkpoint records offsets, so a restarted query neither loses nor repeats
messages: the table is exactly-once regardless of trigger timing, batch
sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnsgrid.functions.records import date_part_columns
from dnsgrid.operators.records import filter_dated, parse_json_log, with_int_rcode, with_record_id
from dnsgrid.schemas import BASE_FIELDS, DATE_PARTS, JSON_TOPIC, KEYED_ODS_COLUMNS


def json_topic(messages: DataFrame, topic: str = JSON_TOPIC) -> DataFrame:
    """Messages of the JSON-envelope topic."""
    return messages.where(F.col("topic") == topic)


def ods_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """ODS rows from JSON-topic messages: parsed, dated, day-partitioned.

    ``keep`` names message columns carried in front (such as ``msg_offset``).
    """
    keep = keep or []
    parsed = parse_json_log(json_topic(messages), keep=keep)
    return filter_dated(parsed).select(*keep, *BASE_FIELDS, *date_part_columns("time"))


def keyed_ods_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed ODS rows: record id, the nine fields with an integer rcode, the day."""
    keep = keep or []
    rows = with_int_rcode(with_record_id(ods_records(messages, keep)))
    return rows.select(*keep, *KEYED_ODS_COLUMNS)


def start_table_append(rows: DataFrame, path: str | None, checkpoint: str, trigger: dict | None = None,
                       fmt: str = "parquet", one_file_per_day: bool = False,
                       query_name: str | None = None, table: str | None = None) -> StreamingQuery:
    """Append a stream to a day-partitioned table at ``path`` or catalog ``table``.

    ``one_file_per_day`` routes each day's rows of a micro-batch to a single
    task, giving one file per day partition per micro-batch; bound the batch
    size at the source when using it.
    """
    if one_file_per_day:
        rows = rows.repartition(*DATE_PARTS)
    writer = (rows.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy(*DATE_PARTS))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.toTable(table) if table else writer.start(path)
