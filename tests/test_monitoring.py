"""Monitoring jobs: reference SQL, hand-written events, and restarts."""

from __future__ import annotations

import datetime
import os

import pytest

from dnsgrid.operators import monitoring as mon
from dnsgrid.operators.records import rejected_messages
from dnsgrid.plans import common, reports, warehouse
from dnsgrid.schemas import MESSAGE_SCHEMA
from dnsgrid.streaming import upsert


def _message(offset: int, client: str, second: int, lag: float = 1.0) -> tuple:
    """A pipe message made up for the test: an event ``second`` seconds after 09:00, received ``lag`` seconds later."""
    at = datetime.datetime(2026, 3, 28, 9, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=second)
    line = f"{client}|a.com|{at:%Y%m%d%H%M%S}|1.2.3.4|0|1|ns|x|9.9.9.9"
    return offset, "dns-pipe", 0, at + datetime.timedelta(seconds=lag), bytearray(line.encode())


def test_rejection_reasons(spark):
    full = "c,d,20260328,t,0,1,a,m,r"
    values = {  # made up for the test, most of them broken on purpose
        "json": ["{", None, "[1]", '{"message": "x"} junk'], "message": ["{}", '{"message": null}', '{"message": 5}'],
        "fields": ['{"message": "a,b"}'], "time": ['{"message": "c,d,2026,t,0,1,a,m,r"}'], None: [' {"message": "%s,,"} ' % full]}
    rows = [(i, "dns-json", 0, None, None if v is None else bytearray(v.encode()), str(reason))
            for i, (reason, v) in enumerate((r, v) for r, vs in values.items() for v in vs)]
    rows += [(90, "dns-pipe", 0, None, None, "fields"), (91, "other", 0, None, bytearray(b"x"), "topic"),
             (92, "dns-pipe", 0, None, bytearray(full.replace(",", "|").encode()), "None")]
    found = rejected_messages(spark.createDataFrame([r[:5] for r in rows], MESSAGE_SCHEMA)).collect()
    assert {r.msg_offset: r.reason for r in found} == {r[0]: r[5] for r in rows if r[5] != "None"}


def test_tunnel_names_ignore_case_and_trailing_dots(spark):
    long = "a" * 50 + "." + "b" * 50
    rows = [("c", f"{long}.Evil.com"), ("c", f"{long.upper()}.evil.com."), ("c", f"x{long}.evil.com"),
            ("c", f"{long}.evil.com.cn"), ("c", "short.evil.com"), ("c", None), ("c", "z" * 99 + ".com")]
    found = mon.tunnel_suspects(spark.createDataFrame(rows, "client_ip string, domain string")).collect()
    assert sorted(map(tuple, found)) == [("c", "evil.com", 3, 2, 203), ("c", "evil.com.cn", 1, 1, 101)]


def test_reports_read_a_stored_detail_table(spark, sf0001, workdir):
    detail, full = f"{workdir}/detail", f"{workdir}/full"
    common.dwd(spark, sf0001).write.partitionBy("year", "month", "day").parquet(detail)
    warehouse.batch_ods_to_dwd(spark, sf0001, out=full)
    for job in (reports.top_client_locations, reports.country_hour_profile, reports.ranked_domains_per_country,
                reports.nx_domains_by_country, reports.top_domains_in_country):
        assert sorted(map(str, job(spark, sf0001, detail=detail).collect())) == sorted(map(str, job(spark, sf0001).collect()))
    for job in (reports.country_counts, reports.country_counts_hot_routing, reports.top_target_regions):
        assert sorted(map(str, job(spark, sf0001, full_detail=full).collect())) == sorted(map(str, job(spark, sf0001).collect()))
    plan = reports.top_domains_in_country_day(spark, sf0001, detail=detail)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "Join" not in plan


def test_interrupted_upsert_loses_no_row(spark, workdir, monkeypatch):
    schema = "id string, version long, day string"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    store, staging = f"{workdir}/store", f"{workdir}/staging"
    merge = upsert.upsert_batches(store, batch(("", 0, "")).schema, "id", "version", ["day"], staging)
    merge(batch(("a", 1, "d1"), ("b", 1, "d1")), 0)
    assert os.listdir(staging) == []
    put = upsert.replace_partitions

    def crash(df, path, cols, fmt):
        # What a crash between deletion and move leaves: the touched partition is empty.
        put(batch(("lost", 0, "d1")), path, cols, fmt)
        raise RuntimeError("executor lost")

    monkeypatch.setattr(upsert, "replace_partitions", crash)
    with pytest.raises(RuntimeError):
        merge(batch(("b", 2, "d1")), 1)
    monkeypatch.setattr(upsert, "replace_partitions", put)
    merge(batch(("b", 2, "d1")), 1)
    assert sorted(map(tuple, spark.read.schema(schema).parquet(store).collect())) == [("a", 1, "d1"), ("b", 2, "d1")]
