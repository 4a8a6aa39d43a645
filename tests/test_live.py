"""Jobs that follow the message stream, stored summaries and the nightly run."""

from __future__ import annotations

import datetime
import glob
import os
import random

import pytest

from dnsgrid.operators import monitoring as mon
from dnsgrid.plans import common, nightly, streams
from dnsgrid.schemas import MESSAGE_SCHEMA
from dnsgrid.streaming.sources import file_messages
START = datetime.datetime(2026, 3, 28, 9, tzinfo=datetime.timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    if not os.path.isdir(f"{data_root}/{request.param}"):
        pytest.skip(f"no {request.param} tables")
    return f"{data_root}/{request.param}"


def _log(spark, rows):
    return spark.createDataFrame([(c, d, f"{START + datetime.timedelta(seconds=s):%Y%m%d%H%M%S}") for c, d, s in rows],
                                 "client_ip string, domain string, time string")


def test_regular_callers_stand_out(spark):
    chance = random.Random(5)
    rows = [("beacon", "Evil.com" if i % 2 else "evil.com", i * 3600) for i in range(60)]  # over midnight, repeated below
    rows += [("person", "news.com", chance.randrange(60 * 3600)) for _ in range(60)]
    found = {r.client_ip: r for r in mon.regular_callers(_log(spark, rows + rows)).collect()}
    assert (found["beacon"].requests, found["beacon"].mean_gap, found["beacon"].spread) == (60, 3600, 0)
    assert found["person"].spread > 0.5


def _messages(spark, folder, records, files):
    """Made-up records (client, domain, second, delay, topic) as message files in the order of receipt."""
    rows = []
    for client, domain, second, delay, topic in records:
        at = START + datetime.timedelta(seconds=second)
        fields = [client, domain, f"{at:%Y%m%d%H%M%S}", "1.2.3.4", "0", "1", "ns", "x", "9.9.9.9"]
        text = "|".join(fields) if topic == "dns-pipe" else '{"message": "%s"}' % ",".join(fields)
        rows.append((at + datetime.timedelta(seconds=delay), topic, bytearray(text.encode())))
    rows.sort(key=lambda r: r[0])
    numbered = [(i, topic, 0, ts, value) for i, (ts, topic, value) in enumerate(rows)]
    size = -(-len(numbered) // files)
    for n in range(files):
        path = f"{folder}/{n:03d}"
        spark.createDataFrame(numbered[n * size:(n + 1) * size], MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for name in glob.glob(f"{path}/*"):
            os.utime(name, (1_700_000_000 + n * 10,) * 2)  # file streams go by the time of a file
    return f"{folder}/*"


def _records(n=400, seed=3):
    chance = random.Random(seed)
    return [(f"10.0.0.{chance.randrange(6)}", chance.choice(["a.com", "A.com", "b.com"]), chance.randrange(9 * 3600),
             chance.choice([0, 1, 5, 3000, 10800, 10801]), chance.choice(["dns-json", "dns-pipe"])) for _ in range(n)]


def test_redelivered_messages_are_dropped_across_batches(spark, workdir):
    first = ("10.0.0.1", "a.com", 0, 0, "dns-json")
    again = lambda s: (*first[:3], s, "dns-json")
    source = _messages(spark, f"{workdir}/in", [first, again(10), again(3600), ("10.0.0.1", "b.com", 3601, 0, "dns-json")], 4)
    for run in range(2):
        rows = streams.ingest_without_redeliveries(spark, workdir, out=f"{workdir}/t", checkpoint=f"{workdir}/c",
                                                   source=file_messages(spark, source, max_files_per_trigger=1))
        assert sorted(r.domain for r in rows.collect()) == ["a.com", "b.com"]


def test_rolling_top_domains_are_close_to_exact_ones(spark, sf001):
    exact: dict[tuple, dict] = {}
    rows = common.dwd(spark, sf001).where("domain is not null").selectExpr(
        "country", "domain", "try_to_date(concat(year, '-', month, '-', day), 'yyyy-MM-dd') d").where("d is not null").groupBy(
        "country", "domain", "d").count().collect()
    dates = {r.d for r in rows}
    for r in rows:
        for ahead in range(7):
            if (day := r.d + datetime.timedelta(days=ahead)) in dates:
                counts = exact.setdefault((day, r.country), {})
                counts[r.domain] = counts.get(r.domain, 0) + r["count"]
    found: dict[tuple, list] = {}
    for r in nightly.rolling_top_domains(spark, sf001).collect():
        found.setdefault((r.log_date, r.country), []).append((r.rk, r.domain, r.cnt))
    assert found.keys() == exact.keys()
    for key, listed in found.items():
        allowed = 0.001 * sum(exact[key].values())
        assert [r[0] for r in sorted(listed)] == list(range(1, min(20, len(exact[key])) + 1))
        assert all(abs(cnt - exact[key][domain]) <= allowed for _, domain, cnt in listed)
        names = {domain for _, domain, _ in listed}
        rest = max((c for d, c in exact[key].items() if d not in names), default=0)
        assert rest <= min(exact[key][d] for d in names) + 2 * allowed


def test_nightly_rerun_changes_no_table_and_new_messages_only_their_days(spark, sf0001, workdir):
    def files(table):
        return {f: os.path.getmtime(f) for f in glob.glob(f"{workdir}/n/{table}/**/*.parquet", recursive=True)}

    messages = spark.read.parquet(f"{sf0001}/dns_messages.parquet")
    messages.where("msg_offset % 2 = 0").write.parquet(f"{workdir}/in/a")

    def run():
        return nightly.nightly_warehouse_run(spark, sf0001, "nightly_test", f"{workdir}/n",
                                             source=file_messages(spark, f"{workdir}/in/*")).collect()
    first, tables = run(), ("detail", "full_detail", "top_lists", "loaded_days", "raw_messages")
    before = {t: files(t) for t in tables}
    assert sorted(run()) == sorted(first) and {t: files(t) for t in tables} == before and all(before.values())
    messages.where("msg_offset % 2 = 1").write.parquet(f"{workdir}/in/b")
    rows = run()
    changed = {f for f in files("detail").keys() ^ before["detail"].keys()}
    assert changed and all("/year=2026/month=03/day=28/" in f or "/month=03/" not in f for f in changed)
    assert sorted(map(str, rows)) == sorted(map(str, nightly.nightly_warehouse_run(spark, sf0001).collect()))
