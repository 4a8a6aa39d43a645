"""Locations that change over time. Ranges, changes and requests are made up for the tests."""

import datetime

from dnsgrid.functions.addresses import ipv4_to_long
from dnsgrid.operators.geo import build_range_index
from dnsgrid.operators.history import address_history, locate_at_request_time
from dnsgrid.schemas import BASE_FIELDS, ODS_SCHEMA


def test_requests_get_the_location_of_their_time(spark):
    number = lambda ip: spark.createDataFrame([(ip,)], "ip string").select(ipv4_to_long("ip")).first()[0]
    a, b = number("10.0.0.0"), number("10.0.0.255")
    day = lambda d: datetime.datetime(2026, 3, d, tzinfo=datetime.timezone.utc)
    place = lambda name: (name, None, "x", "y")
    geo = "country string, province string, city string, operator string"
    ranges = build_range_index(spark.createDataFrame([(a, b, *place("old"))], f"start_num long, end_num long, {geo}"))
    changes = spark.createDataFrame(
        [(a, b, day(5), 24, 1, *place("wide")), (a, a + 1, day(5), 31, 2, *place("narrow")), (a, a + 1, day(5), 31, 3, *place("later id")),
         (a, b, day(9), 24, 4, *place("newest"))],
        f"start_num long, end_num long, valid_from timestamp, prefix int, block_id long, {geo}")
    requests = {("10.0.0.1", "20260304235959"): "old", ("10.0.0.1", "20260305000000"): "narrow", ("10.0.0.9", "20260308000000"): "wide",
                ("10.0.0.1", "20260309000000"): "newest", ("10.0.0.1", "2026"): None, ("10.0.0.1", "20261301000000"): None,
                ("11.0.0.1", "20260309000000"): None, ("::1", "20260309000000"): None}
    rows = [(c, "D", t, *[None] * (len(BASE_FIELDS) - 3), "2026", "03", "04") for c, t in requests for _ in range(2)]
    ods = spark.createDataFrame(rows, ODS_SCHEMA)
    for broadcast_rows in (1000, 0):
        found = locate_at_request_time(ods, address_history(ods.select("client_ip"), ranges, changes), broadcast_rows).collect()
        assert len(found) == len(rows) and {(r.client_ip, r.time): r.country for r in found} == requests
        assert {r.country for r in found if r.located_from} == {"narrow", "wide", "newest"}
