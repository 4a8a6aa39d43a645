"""Field-level derivations on log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsgrid.schemas import BASE_FIELDS

# A response code parses as an integer only when it is an optional minus sign
# followed by decimal digits; anything else falls back to this code.
RCODE_FALLBACK = 99
SIGNED_DIGITS = r"^-?[0-9]+\z"
FOURTEEN_DIGITS = r"^[0-9]{14}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+\z", "")


def strip_trailing(col, sep: str) -> Column:
    """Remove every trailing ``sep`` character (a log writer's padding)."""
    return F.regexp_replace(_c(col), "[" + "\\" + sep + "]+\\z", "")


def split_fields(col, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields."""
    return F.split(_c(col), "\\" + sep, -1)


def nine_fields(col, sep: str) -> Column:
    """The field array when the line holds exactly nine fields, else null.

    Trailing separators are removed first, so an empty last field makes the
    record short and it is rejected, while padding after a full record is
    accepted.
    """
    fields = split_fields(strip_trailing(col, sep), sep)
    return F.when(F.size(fields) == len(BASE_FIELDS), fields)


def name_fields(fields) -> list[Column]:
    """Name the elements of a nine-field array after the base record."""
    arr = _c(fields)
    return [F.get(arr, i).alias(name) for i, name in enumerate(BASE_FIELDS)]


def json_document(col) -> Column:
    """``col`` parsed as JSON, for ``json_object_member``.

    The parser ignores what follows a value, so the text is parsed as the first item of a list that ends with the
    text's own hash: anything after the value puts something else in second place or breaks the list. Objects that name
    a member twice are ambiguous and count as malformed.
    """
    text, mark = _c(col), F.xxhash64(_c(col))
    return F.struct(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))).alias("list"),
                    mark.alias("mark"))


def json_object_member(document, member: str) -> tuple[Column, Column]:
    """Whether a ``json_document`` is exactly one JSON object, and that object's ``member`` when it is a string.

    Malformed JSON, text after the object, a missing or null member, and non-string members all give null, so bad
    envelopes are dropped instead of stopping the job.
    """
    items, mark = _c(document)["list"], _c(document)["mark"]
    is_whole = F.try_variant_get(items, "$[1]", "long") == mark
    is_object = F.schema_of_variant(F.try_variant_get(items, "$[0]", "variant")).startswith("OBJECT")
    is_one = F.coalesce(is_whole & is_object, F.lit(False))
    value = F.try_variant_get(items, f"$[0].{member}", "variant")
    is_string = F.schema_of_variant(value) == "STRING"
    return is_one, F.when(is_one & is_string, F.try_variant_get(value, "$", "string"))


def date_part_columns(time_col="time") -> list[Column]:
    """year, month, day as characters 1-4, 5-6 and 7-8 of the time text."""
    t = _c(time_col)
    return [F.substring(t, 1, 4).alias("year"), F.substring(t, 5, 2).alias("month"),
            F.substring(t, 7, 2).alias("day")]


def hour_of_day(time_col="time") -> Column:
    """Characters 9-10 of the time text (shorter or empty for short times)."""
    return F.substring(_c(time_col), 9, 2)


def record_id(client="client_ip", domain="domain", time="time") -> Column:
    """Document id: client, raw domain and time with no separator."""
    return F.concat(_c(client), _c(domain), _c(time))


def int_rcode(col="rcode", fallback: int = RCODE_FALLBACK) -> Column:
    """Response code as an int; the fallback when not a signed decimal in range."""
    c = _c(col)
    return F.coalesce(F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int")),
                      F.lit(fallback)).cast("int")


def event_time(col="time") -> Column:
    """UTC timestamp of a 14-digit ``yyyyMMddHHmmss`` text, 24-hour clock.

    Any other text, or an impossible date or time, gives null.  The zone is
    fixed to UTC regardless of the session time zone.
    """
    t = _c(col)
    fields = [F.substring(t, start, length).try_cast("int")
              for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))]
    seconds = F.substring(t, 13, 2).try_cast("decimal(16,6)")
    return F.when(t.rlike(FOURTEEN_DIGITS) & (seconds < 60),  # second 60 would become the next minute
                  F.try_make_timestamp(*fields, seconds, F.lit("UTC")))
