"""Parsing and cleaning rules on hand-written records (all values made up)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from dnsgrid.operators import records as rec
from dnsgrid.schemas import BASE_FIELDS

GOOD = "11.0.0.1,WWW.Example.com,20240129123005,11.0.0.9,0,1,NS1.Example.ORG,,192.0.2.1"


def _messages(spark, payloads):
    return spark.createDataFrame([(i, p.encode("utf-8")) for i, p in enumerate(payloads)],
                                 "msg_offset long, value binary")


def test_json_envelopes(spark):
    payloads = [
        json.dumps({"message": GOOD}),
        json.dumps({"host": "h", "message": GOOD + ",,,"}),          # padding accepted
        json.dumps({"message": ",".join(["a"] * 8)}),                 # 8 fields
        json.dumps({"message": ",".join(["a"] * 10)}),                # 10 fields
        json.dumps({"message": ",".join(["a"] * 8) + ","}),           # empty last field
        '{"message": "' + GOOD,                                       # truncated JSON
        json.dumps({"msg": GOOD}),                                    # no message
        json.dumps({"message": None}),
        json.dumps({"message": 12}),
        json.dumps([GOOD]),
    ]
    rows = rec.parse_json_log(_messages(spark, payloads), keep=["msg_offset"]).collect()
    assert [r.msg_offset for r in rows] == [0, 1]
    assert rows[1].dns_ip == "192.0.2.1" and rows[1].add_msg == ""
    assert rows[0].domain == "WWW.Example.com"


def test_pipe_lines(spark):
    lines = [GOOD.replace(",", "|"), GOOD.replace(",", "|") + "||", "a|b|c|d|e|f|g|h|",
             "a|b|c|d|e|f|g|h|i|j"]
    rows = rec.parse_delimited_log(_messages(spark, lines), "|", keep=["msg_offset"]).collect()
    assert [r.msg_offset for r in rows] == [0, 1]


def _base(spark, rows):
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in BASE_FIELDS))


def _row(**kw):
    base = dict(zip(BASE_FIELDS, GOOD.split(",")))
    base.update(kw)
    return tuple(base[c] for c in BASE_FIELDS)


def test_dated_filter_and_day_parts(spark):
    df = _base(spark, [_row(time="2024012"), _row(time="20240129"), _row(time="abcdefgh"),
                       _row(time="20240129123005")])
    ods = rec.to_ods(df).collect()
    assert [(r.time, r.year, r.month, r.day) for r in ods] == [
        ("20240129", "2024", "01", "29"), ("abcdefgh", "abcd", "ef", "gh"),
        ("20240129123005", "2024", "01", "29")]
    # A day filter on text partitions never fails on non-digit values.
    assert rec.filter_day(rec.to_ods(df), "2024", "01", "29").count() == 2


def test_int_rcode_and_event_time(spark):
    df = _base(spark, [_row(rcode="3"), _row(rcode="NX"), _row(rcode=""), _row(rcode="-2"),
                       _row(rcode="99999999999"), _row(rcode="+4")])
    assert [r.rcode for r in rec.with_int_rcode(df).collect()] == [3, 99, 99, -2, 99, 99]
    times = _base(spark, [_row(time="20240129123005"), _row(time="20240129"), _row(time="20240129243005"),
                          _row(time="20240230120000")])
    got = [r.event_time for r in rec.with_event_time(times).collect()]
    assert got[0].strftime("%H:%M:%S") == "12:30:05"
    assert got[1:] == [None, None, None]


def test_normalize_and_suffix(spark):
    df = _base(spark, [_row(domain="x.telecom", authority_record=None, add_msg=None),
                       _row(domain="x.COM"), _row(domain=None)])
    norm = rec.normalize_log(df).collect()
    assert norm[0].authority_record == "" and norm[0].add_msg == ""
    assert norm[1].domain == "x.com" and norm[1].authority_record == "ns1.example.org"
    assert norm[2].domain is None
    assert [r.domain for r in rec.filter_domain_suffix(df, "com").collect()] == ["x.telecom"]


def test_resolved_and_unresolved(spark):
    from dnsgrid.operators.reports import count_unresolved
    df = _base(spark, [_row(target_ip="1.1.1.1"), _row(target_ip=""), _row(target_ip=None),
                       _row(target_ip="::1")])
    assert [r.target_ip for r in rec.filter_resolved(df).collect()] == ["1.1.1.1"]
    assert count_unresolved(df).collect()[0].cnt == 2


def test_dedup_is_global(spark):
    df = _base(spark, [_row(), _row(domain="www.example.com")]).repartition(2)
    out = rec.dedup_records(rec.normalize_log(df))
    assert out.count() == 1
    assert out.where(F.col("domain") == "www.example.com").count() == 1


def test_literal_watch_values(spark):
    from dnsgrid.operators.reports import keep_values
    df = _base(spark, [_row(target_ip="1.1.1.1"), _row(target_ip="2.2.2.2"), _row(target_ip=None)])
    assert [r.target_ip for r in keep_values(df, "target_ip", ["1.1.1.1 ", "9.9.9.9"]).collect()] == ["1.1.1.1"]


def test_delimited_text_by_position(spark, workdir):
    from dnsgrid.sources.exports import read_delimited_text
    with open(f"{workdir}/lines.txt", "w") as fh:
        fh.write("a,b,c,d\nshort,x\n\"q,r\",s,t,u\n")
    rows = read_delimited_text(spark, workdir, {"client_ip": 0, "target_ip": 3}, min_fields=4).collect()
    assert [tuple(r) for r in rows] == [("a", "d"), ('"q', "t")]


def test_second_sixty_and_text_after_the_object_are_rejected(spark):
    from pyspark.sql import functions as F

    from dnsgrid.functions.records import event_time, json_document, json_object_member
    # Made-up envelopes and times.
    rows = spark.createDataFrame([('{"message": "a"}', "20260301120059"), (' {"message": "a"} ', "20260301120060"),
                                  ('{"message": "a"} junk', "20260301126000"), ('{"message": "a"}{}', None),
                                  ('{"message": "a"},"x":{"a":1}', None), ('{"message": "a"},{"b":1}', None), ('{"message": "a"}]', None),
                                  ('{"message": "a"}],[1', None), ('{"message": "a"},5', None), ('{"message": 5}', None),
                                  ('{"message": "a", "message": "b"}', None), ('{"x": {"message": "b"}, "message": "a"}', None), ("", None),
                                  (None, None)], "v string, t string")
    parsed = rows.select("t", json_document("v").alias("v"))
    got = parsed.select(json_object_member("v", "message")[1].alias("m"), event_time("t").isNotNull().alias("t")).collect()
    assert [r["m"] for r in got] == ["a", "a"] + [None] * 9 + ["a", None, None]
    assert [r["t"] for r in got] == [True] + [False] * 13
