"""Unusual names and hourly baselines against reference SQL and hand-written rows."""

from __future__ import annotations

import math
import os

import pytest

from dnsgrid.operators import monitoring as mon


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_baseline_counts_silent_hours(spark):
    # Resolver a answers at 05:00 on eight days, with a gap on 4 March, which is no log day.
    days = ["01", "02", "03", "05", "06", "07", "08", "09"]
    rows = [("a", f"202603{d}050000") for n, d in enumerate(days) for _ in range(n + 1)]
    rows += [("b", "20260301235959"), ("b", "2026030123"), (None, "20260301235959"), ("b", "20260301240000")]
    log = spark.createDataFrame(rows, "dns_ip string, time string")
    got = mon.hour_baseline(mon.hourly_requests(log))
    assert got.count() == 2 * 8 * 24
    last = {r.dns_ip: (r.cnt, r.usual) for r in got.where("unix_seconds(hour_start) = 1773032400").collect()}
    assert last == {"a": (8, 4), "b": (0, 0)}
    assert got.where("usual is not null").count() == 2 * 24
    assert mon.hour_baseline(mon.hourly_requests(log.limit(0))).count() == 0
