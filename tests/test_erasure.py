"""Removing clients from stored tables."""

from __future__ import annotations

import os

import pytest

from dnsgrid.plans import warehouse
from dnsgrid.schemas import ODS_SCHEMA
from dnsgrid.sinks.batch import write_partitioned
from dnsgrid.sources.tables import read_partitioned
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_reference_sql(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    assert_same(warehouse.erase_listed_clients(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", "erase_listed_clients")


def test_only_listed_clients_go(spark, workdir):
    # Made-up records: one day keeps rows, one loses all of them, and one holds no listed client.
    row = lambda client, day, target="3.3.3.3": (client, "a.com", f"202603{day}000000", target, "0", "1", None, None, "9.9.9.9", "2026", "03", day)
    rows = [row("1.1.1.1", "01"), row(" 1.1.1.1", "01"), row("2.2.2.2", "01", "1.1.1.1"), row("2.2.2.2", "01", "1.1.1.1"),
            row("1.1.1.1", "02"), row("2.2.2.2", "x/")]
    raw = f"{workdir}/raw"
    write_partitioned(spark.createDataFrame(rows, ODS_SCHEMA), raw)
    untouched = set(os.listdir(f"{raw}/year=2026/month=03/day=x%2F"))
    erase = lambda: sorted(map(tuple, warehouse.erase_listed_clients(spark, workdir, ["1.1.1.1 ", "1.1.1.1"], {"raw": raw}).collect()))
    assert erase() == [("raw", "2026", "03", "01", 2, 2), ("raw", "2026", "03", "02", 1, 0)]
    left = lambda: sorted((tuple(r) for r in read_partitioned(spark, raw, ODS_SCHEMA).collect()), key=str)
    assert left() == sorted([rows[2], rows[3], rows[5]], key=str)
    assert set(os.listdir(f"{raw}/year=2026/month=03/day=x%2F")) == untouched
    assert erase() == [] and len(left()) == 3


def test_only_the_raw_table_is_shuffled(spark, workdir, sf0001, monkeypatch):
    gathered = []
    write = warehouse.write_partitioned
    monkeypatch.setattr(warehouse, "write_partitioned", lambda df, path, **how: gathered.append(how.get("gather", True)) or write(df, path, **how))
    warehouse.erase_listed_clients(spark, sf0001)
    assert gathered == [True, False, False]
