"""Physical plans: pruned scans, no Python evaluation, no nested-loop joins."""

from __future__ import annotations

import pytest

from dnsgrid.plans import reports, warehouse

JOBS = [reports.top_clients, reports.top_domains_in_country_day, reports.country_hour_profile,
        reports.top_pairs_by_hour, reports.country_counts, reports.top_target_regions,
        reports.ranked_domains_per_country, reports.country_counts_hot_routing,
        reports.salted_target_client_histogram, warehouse.client_geo_detail, warehouse.enrich_cidr_geo,
        warehouse.enrich_dual_stack_geo, warehouse.flagship_from_messages, warehouse.load_ip_ranges]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_nested_loops(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.country_hour_profile(spark, sf0001))
    assert "ReadSchema: struct<client_ip:string,time:string>" in plan
    plan = _plan(reports.top_pairs_by_hour(spark, sf0001))
    assert "ReadSchema: struct<client_ip:string,time:string,target_ip:string>" in plan


def test_day_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(reports.top_domains_in_country_day(spark, sf0001))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,29)]" in plan


def test_lookup_broadcasts_the_counted_index(spark, sf0001):
    plan = _plan(reports.country_counts(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_narrow_large_scans_are_spread(spark, data_root):
    from dnsgrid.sources.tables import read_table
    big = read_table(spark, f"{data_root}/sf0.1", "dns_ods", spread=True)
    assert big.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    small = read_table(spark, f"{data_root}/sf0.1", "watchlist", spread=True)
    assert "RoundRobinPartitioning" not in _plan(small)
