"""Column layouts of the warehouse tables.

Every log field is kept as text, exactly as the resolver wrote it; types are
derived by the operators that need them (addresses as numbers, times as
timestamps, response codes as integers).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one resolver log record, in wire order.
BASE_FIELDS = [
    "client_ip", "domain", "time", "target_ip", "rcode", "query_type",
    "authority_record", "add_msg", "dns_ip",
]

# Day partition columns, cut from characters 1-4, 5-6 and 7-8 of ``time``.
DATE_PARTS = ["year", "month", "day"]

# Raw layer: the nine fields plus the day partition.
ODS_COLUMNS = BASE_FIELDS + DATE_PARTS

# Location and carrier columns added by the range lookup.
GEO_FIELDS = ["country", "province", "city", "operator"]
TARGET_GEO_FIELDS = ["t_" + name for name in GEO_FIELDS]

# Detail layer: client location after client_ip.
DWD_COLUMNS = (["client_ip"] + GEO_FIELDS + BASE_FIELDS[1:] + DATE_PARTS)

# Full detail layer: target location after target_ip as well.
DWD_FULL_COLUMNS = (["client_ip"] + GEO_FIELDS + ["domain", "time", "target_ip"]
                    + TARGET_GEO_FIELDS + BASE_FIELDS[4:] + DATE_PARTS)

# Keyed layers: a record id in front.
KEYED_DOC_COLUMNS = ["id"] + BASE_FIELDS
KEYED_ODS_COLUMNS = ["id"] + ODS_COLUMNS


def string_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable strings, one per column name."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


BASE_SCHEMA = string_schema(BASE_FIELDS)
ODS_SCHEMA = string_schema(ODS_COLUMNS)
DWD_SCHEMA = string_schema(DWD_COLUMNS)
DWD_FULL_SCHEMA = string_schema(DWD_FULL_COLUMNS)

KEYED_ODS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True)]
    + [T.StructField(c, T.IntegerType() if c == "rcode" else T.StringType(), True)
       for c in ODS_COLUMNS])

# Range dimension produced by the range-file loader.
RANGE_SCHEMA = T.StructType([
    T.StructField("start_num", T.LongType(), False),
    T.StructField("end_num", T.LongType(), False),
    *[T.StructField(c, T.StringType(), True) for c in GEO_FIELDS],
])

# Exported message topic: one row per message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_ts", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

JSON_TOPIC = "dns-json"
PIPE_TOPIC = "dns-pipe"
