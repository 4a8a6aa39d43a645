"""Parsing, cleaning and filtering of log records.

Each function takes and returns a DataFrame and works the same on a batch or
a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsgrid.functions import records as R
from dnsgrid.schemas import BASE_FIELDS, JSON_TOPIC, ODS_COLUMNS, PIPE_TOPIC


def _fields_rows(df: DataFrame, fields, keep: list[str] | None) -> DataFrame:
    """One row per record whose field array is not null, fields named.

    The array is produced by a generator, which predicates above it cannot be
    pushed through; otherwise the optimizer would inline the parsing into
    every pushed-down filter (for example the join-key filters inferred from
    an address lookup) and parse each message many times.
    """
    carried = [F.col(c) for c in (keep or [])]
    present = F.filter(F.array(fields), lambda a: a.isNotNull())
    return (df.select(*carried, F.explode(present).alias("_fields"))
              .select(*carried, *R.name_fields("_fields")))


def _with_json(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``_json``, the parsed text. As a generator's output it is parsed once per row, however
    many expressions read it."""
    return df.select(*keep, F.explode(F.array(R.json_document(text))).alias("_json"))


def _message() -> Column:
    """The record text of a message parsed by ``_with_json``."""
    return R.json_object_member("_json", "message")[1]


def parse_json_log(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """JSON envelopes to nine named fields.

    Keeps messages whose payload is a JSON object with a string member
    ``message`` that splits on ',' into exactly nine fields once trailing
    commas are removed.  Everything else is dropped; the job goes on.
    ``keep`` names input columns carried along (such as the message offset).
    """
    return _fields_rows(_with_json(df, F.col(value_col).cast("string"), keep or []), R.nine_fields(_message(), ","), keep)


def parse_delimited_log(df: DataFrame, sep: str = "|", value_col: str = "value",
                        keep: list[str] | None = None) -> DataFrame:
    """Bare separated lines to nine named fields; other lines are dropped."""
    return _fields_rows(df, R.nine_fields(F.col(value_col).cast("string"), sep), keep)


def parse_topics(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of both message topics in one scan, each parsed by the rules of its topic."""
    carried = list(dict.fromkeys(["topic", "value", *(keep or [])]))
    parsed = _with_json(df, _json_text(), carried)
    fields = F.when(F.col("topic") == JSON_TOPIC, R.nine_fields(_message(), ",")).when(
        F.col("topic") == PIPE_TOPIC, R.nine_fields(F.col("value").cast("string"), "|"))
    return _fields_rows(parsed, fields, keep)


def _json_text() -> Column:
    """The text of a message of the JSON topic; null for other topics, which are then not parsed as JSON."""
    return F.when(F.col("topic") == JSON_TOPIC, F.col("value").cast("string"))


def rejected_messages(df: DataFrame) -> DataFrame:
    """Messages that no parser accepts, as (msg_offset, topic, reason, value).

    ``reason`` names the first failed check: ``json`` (not exactly one JSON
    object), ``message`` (no string member of that name), ``fields`` (not nine
    fields), ``time`` (too short to hold a day) or ``topic`` (unknown topic).
    """
    text = F.col("value").cast("string")
    is_object, message = R.json_object_member("_json", "message")
    fields = R.nine_fields(message, ",")
    of_json = (F.when(~is_object, "json").when(message.isNull(), "message").when(fields.isNull(), "fields")
                .when(F.length(F.get(fields, 2)) < 8, "time"))
    of_pipe = F.when(R.nine_fields(text, "|").isNull(), "fields")
    reason = (F.when(F.col("topic") == JSON_TOPIC, of_json).when(F.col("topic") == PIPE_TOPIC, of_pipe)
               .otherwise(F.lit("topic")))
    # As in _fields_rows, the generator keeps the filter from repeating the parsing.
    found = F.explode(F.filter(F.array(reason), lambda r: r.isNotNull())).alias("reason")
    return _with_json(df, _json_text(), ["msg_offset", "topic", "value"]).select("msg_offset", "topic", found, "value")


def filter_dated(df: DataFrame) -> DataFrame:
    """Keep records whose time has at least 8 characters (a day is known)."""
    return df.where(F.length("time") >= 8)


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add year, month, day cut from the time text."""
    return df.select(*[c for c in df.columns if c not in ("year", "month", "day")],
                     *R.date_part_columns("time"))


def to_ods(df: DataFrame) -> DataFrame:
    """Parsed records to ODS rows: dated ones only, with the day partition."""
    return with_date_parts(filter_dated(df)).select(*ODS_COLUMNS)


def lacking_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """ODS rows of the different dated ``records`` that ``stored`` lacks, compared as text with null equal to ''."""
    filled = lambda df: df.select(*[F.coalesce(c, F.lit("")).alias(c) for c in BASE_FIELDS])
    return to_ods(filled(records).dropDuplicates(BASE_FIELDS)).join(filled(stored), BASE_FIELDS, "left_anti")


def normalize_log(df: DataFrame) -> DataFrame:
    """Lower-case domain and authority record; missing texts become ''.

    A null domain stays null: it is a value of its own in domain reports.
    """
    replaced = {
        "domain": F.lower("domain"),
        "authority_record": F.lower(F.coalesce(F.col("authority_record"), F.lit(""))),
        "add_msg": F.coalesce(F.col("add_msg"), F.lit("")),
    }
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def filter_resolved(df: DataFrame) -> DataFrame:
    """Keep records whose answer address has at least 7 characters."""
    return df.where(F.length("target_ip") >= 7)


def filter_unresolved(df: DataFrame) -> DataFrame:
    """Records whose answer address is present but shorter than 7 characters."""
    return df.where(F.length("target_ip") < 7)


def filter_day(df: DataFrame, year: str | None = None, month: str | None = None,
               day: str | None = None) -> DataFrame:
    """Select a day partition by text equality on the partition columns.

    Values are compared as text, so non-digit partitions simply do not match
    and the predicate prunes partitions of a partitioned table.
    """
    cond = F.lit(True)
    for name, value in (("year", year), ("month", month), ("day", day)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(str(value)))
    return df.where(cond)


def filter_domain_suffix(df: DataFrame, suffix: str = "com") -> DataFrame:
    """Case-sensitive suffix test with no dot required ('x.telecom' passes)."""
    return df.where(F.col("domain").endswith(suffix))


def with_record_id(df: DataFrame) -> DataFrame:
    """Prefix the record id: client, raw domain and time, no separator."""
    return df.select(R.record_id().alias("id"), *df.columns)


def with_int_rcode(df: DataFrame, fallback: int = R.RCODE_FALLBACK) -> DataFrame:
    """Replace rcode with its integer value, ``fallback`` when not numeric."""
    return df.select(*[R.int_rcode("rcode", fallback).alias("rcode") if c == "rcode" else F.col(c)
                       for c in df.columns])


def with_event_time(df: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the UTC event time of the 14-digit time text (null if invalid)."""
    return df.withColumn(name, R.event_time("time"))


def dedup_records(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct nine-field record across the whole input."""
    return df.select(*BASE_FIELDS).dropDuplicates(BASE_FIELDS)
