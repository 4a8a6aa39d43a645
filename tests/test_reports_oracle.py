"""Batch jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from dnsgrid.plans import reports, warehouse
from tests.oracle import assert_same

# (job, result is totally ordered)
JOBS = [
    (reports.top_clients, True),
    (reports.top_domains_in_country, True),
    (reports.top_domains_in_country_day, True),
    (reports.top_client_locations, True),
    (reports.top_pairs_by_hour, True),
    (reports.country_hour_profile, True),
    (reports.top_client_traffic, False),
    (reports.top_domains_per_top_client, False),
    (reports.top_domains_per_listed_client, False),
    (reports.ranked_domains_per_country, True),
    (reports.count_unresolved, False),
    (reports.day_first_records, True),
    (reports.day_last_records, True),
    (reports.watchlist_target_counts, True),
    (reports.top_target_regions, True),
    (reports.country_counts, False),
    (reports.country_counts_hot_routing, False),
    (reports.target_client_histogram, False),
    (reports.salted_target_client_histogram, False),
    (reports.multilevel_salted_client_histogram, False),
    (reports.resolver_site_load, False),
    (reports.country_error_counts, False),
    (reports.message_lag_profile, False),
    (warehouse.load_ip_ranges, False),
    (warehouse.batch_ods_to_dwd, False),
    (warehouse.trial_enrich_day, False),
    (warehouse.compact_day, False),
    (warehouse.export_ods_csv, False),
    (warehouse.cidr_blocks_to_ranges, False),
    (warehouse.subnet_host_ranges, False),
    (warehouse.enrich_cidr_geo, False),
    (warehouse.lookup_detail_rows, False),
    (warehouse.flagship_from_messages, True),
]

SQL_NAME = {"client_geo_detail": "enrich_client_geo"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_client_geo_detail(spark, data_dir):
    assert_same(warehouse.client_geo_detail(spark, data_dir), data_dir, "enrich_client_geo")
