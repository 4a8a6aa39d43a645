"""Compaction, exports and the report writers."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dnsgrid.operators import layout
from dnsgrid.plans import common, reports, warehouse
from dnsgrid.schemas import DWD_FULL_SCHEMA, DWD_SCHEMA
from dnsgrid.sources.tables import read_partitioned


def _files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_compaction_replaces_the_day(spark, sf001, workdir):
    source, target = f"{workdir}/dwd", f"{workdir}/compacted"
    first = warehouse.batch_ods_to_dwd(spark, sf001, out=source)
    expected = first.where("year = '2026' AND month = '03' AND day = '02'").count()
    for _ in range(2):
        day = warehouse.compact_day(spark, sf001, "2026", "03", "02", files=9, source=source, target=target)
        assert day.count() == expected
    other = warehouse.compact_day(spark, sf001, "2026", "03", "03", files=9, source=source, target=target)
    stored = read_partitioned(spark, target, DWD_FULL_SCHEMA)
    assert stored.count() == expected + other.count()
    assert len(_files(f"{target}/year=2026/month=03/day=02")) == 9


def test_compaction_of_odd_partition_values(spark, workdir):
    odd = {"year": "a/b", "month": "e:", "day": "%g"}
    rows = spark.createDataFrame([("1.1.1.1", *odd.values())] * 3, "client_ip string, year string, month string, day string")
    for source, expected in ((rows, 3), (rows.limit(0), 0)):
        layout.compact_day(source, f"{workdir}/c", *odd.values(), files=2)
        stored = spark.read.schema(rows.schema).parquet(f"{workdir}/c")
        assert stored.count() == expected and {r.year for r in stored.collect()} <= {"a/b"}


def test_export_refuses_existing_folder(spark, sf0001, workdir):
    out = f"{workdir}/export"
    rows = warehouse.export_ods_csv(spark, sf0001, out=out)
    assert rows.count() == spark.read.parquet(f"{sf0001}/dns_ods.parquet").count()
    with pytest.raises(AnalysisException):
        warehouse.export_ods_csv(spark, sf0001, out=out)


def test_report_text_written(spark, sf0001, workdir):
    out = f"{workdir}/report"
    rows = reports.top_domains_in_country(spark, sf0001, out=out).collect()
    lines = spark.read.text(out).collect()
    assert len(lines) == len(rows) == 20
    first = [r.value.split("\t") for r in lines][0]
    assert first == [rows[0].domain, str(rows[0].cnt)]


def test_day_records_written_as_csv(spark, sf0001, workdir):
    out = f"{workdir}/first"
    rows = reports.day_first_records(spark, sf0001, out=out).collect()
    back = spark.read.csv(out).collect()
    assert len(back) == len(rows) == 20


def test_trial_enrich_day_limits_rows(spark, sf0001, workdir):
    rows = warehouse.trial_enrich_day(spark, sf0001, "2026", "03", "05", n=7, out=f"{workdir}/t")
    assert rows.count() == 7
    assert warehouse.trial_enrich_day(spark, sf0001, "zz", "zz", "zz", out=f"{workdir}/u").count() == 0


def test_day_slice_is_the_first_rows(spark, sf001):
    from dnsgrid.operators.reports import day_slice
    from dnsgrid.plans.common import ods
    rows = ods(spark, sf001)
    first_nulls = lambda row: [(v is not None, (v or "").encode()) for v in row]
    day = sorted(map(tuple, rows.where("year = '2026' AND month = '03' AND day = '04'").collect()), key=first_nulls)
    for n in (7, 300, 10 ** 6):
        assert sorted(map(tuple, day_slice(rows, "2026", "03", "04", n=n).collect()), key=first_nulls) == day[:n]


def test_compaction_empties_a_day_without_rows(spark, sf001, workdir):
    from dnsgrid.operators.layout import compact_day
    from dnsgrid.plans.common import ods
    from dnsgrid.schemas import ODS_SCHEMA
    from dnsgrid.sources.tables import read_partitioned
    rows = ods(spark, sf001)
    for day in ("04", "05"):
        compact_day(rows, f"{workdir}/emptied", "2026", "03", day, files=2)
    compact_day(rows.where("day != '04'"), f"{workdir}/emptied", "2026", "03", "04")
    left = read_partitioned(spark, f"{workdir}/emptied", ODS_SCHEMA)
    assert left.count() == rows.where("year = '2026' AND month = '03' AND day = '05'").count()


def test_csv_export_round_trips_awkward_values(spark, workdir):
    from dnsgrid.schemas import ODS_COLUMNS, ODS_SCHEMA
    from dnsgrid.sinks.batch import write_csv
    from dnsgrid.sources.exports import read_written_csv
    # Made-up free-text payloads with separators, quotes and line breaks.
    values = ['a,b', 'say "hi"', "line1\nline2", "crlf\r\nend", "back\\slash", " padded ", "\ttab", "", None]
    rows = [tuple([v] + ["x"] * (len(ODS_COLUMNS) - 1)) for v in values]
    df = spark.createDataFrame(rows, ODS_SCHEMA)
    write_csv(df, f"{workdir}/out")
    back = read_written_csv(spark, f"{workdir}/out", ODS_SCHEMA)
    got = sorted((r.client_ip or "") for r in back.collect())
    assert got == sorted((v or "") for v in values)


def test_command_line_runs_a_job(spark, sf0001, workdir):
    from dnsgrid.__main__ import jobs, main
    assert {"top_clients", "batch_ods_to_dwd", "ingest_ods"} <= set(jobs())
    assert main(["top_clients", sf0001, "n=3", "--show", "3", "--save", f"{workdir}/top"]) == 0
    assert spark.read.parquet(f"{workdir}/top").count() == 3


def test_lookups_skip_files_and_find_every_row(spark, sf0001, workdir):
    detail = common.dwd(spark, sf0001).persist()
    layout.write_for_lookup(detail, f"{workdir}/d")
    stored = {r[0] for r in spark.read.parquet(f"{workdir}/d").select("_metadata.file_path").distinct().collect()}
    client, domain = detail.where("domain is not null").groupBy("client_ip", "domain").count().orderBy(F.desc("count")).first()[:2]
    listed = lambda column, value: spark.createDataFrame([(value,), (value,)], f"{column} string")
    for wanted, same in (({"clients": listed("address", client)}, F.col("client_ip") == client),
                         ({"domains": listed("domain", domain.upper())}, F.col("domain") == domain)):
        found = layout.lookup_rows(spark, f"{workdir}/d", DWD_SCHEMA, **wanted)
        assert sorted(map(str, found.collect())) == sorted(map(str, detail.where(same).collect()))
        part, value = ("client_part", F.lit(client)) if "clients" in wanted else ("domain_part", F.lit(domain))
        filters = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
        number = spark.range(1).select(layout._part_of(value, layout.LOOKUP_PARTS)).first()[0]
        assert part in filters and 0 < sum(f"{part}={number}/" in f for f in stored) < len(stored) / 2
