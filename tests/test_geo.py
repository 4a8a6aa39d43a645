"""Range file loading and the interval lookup (made-up ranges)."""

from __future__ import annotations

from dnsgrid.operators.geo import build_range_index, enrich_client_geo, lookup_address
from dnsgrid.schemas import ODS_COLUMNS
from dnsgrid.sources.ranges import load_ip_ranges


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def test_overlap_rule(spark):
    # Range A = [0, 100], B = [40, 50]: the smallest end at or above an address wins.
    ranges = load_ip_ranges(_lines(spark, ["0.0.0.0|0.0.0.100|A|0|pa|ca|oa",
                                           "0.0.0.40|0.0.0.50|B|0|pb|cb|ob"]))
    assert sorted(tuple(r) for r in ranges.collect()) == [
        (40, 50, "B", "pb", "cb", "ob"), (51, 100, "A", "pa", "ca", "oa")]
    index = build_range_index(ranges)
    probes = spark.createDataFrame([("0.0.0.10",), ("0.0.0.45",), ("0.0.0.60",)], "ip string")
    got = {r.ip: r.country for r in lookup_address(probes, "ip", index).collect()}
    assert got == {"0.0.0.10": None, "0.0.0.45": "B", "0.0.0.60": "A"}


def test_dirty_range_lines(spark):
    lines = ["# comment", "", "start|end|country|flag|province|city|operator",
             "1.0.0.0|1.0.0.255|C|0|p|北-溪|o", "1.0.0.0|1.0.0.255|C|0|p|北-溪|o",  # repeated line
             "1.0.1.0|1.0.0.5|X|0|p|c|o",                                          # start above end
             "1.0.2.0|1.0.2.300|X|0|p|c|o", "1.0.3.0|1.0.3.9|X|0|p|c",              # bad address, short
             "1.0.4.0|1.0.4.255|D||p|c|o"]
    ranges = sorted(tuple(r) for r in load_ip_ranges(_lines(spark, lines)).collect())
    assert ranges == [(16777216, 16777471, "C", "p", "北-溪", "o"), (16778240, 16778495, "D", "p", "c", "o")]


def test_lookup_bounds_gaps_and_junk(spark):
    ranges = load_ip_ranges(_lines(spark, ["10.0.0.0|10.0.255.255|A|0|p|c|o",
                                           "10.1.0.10|10.3.0.20|B|0|p|c|o"]))
    index = build_range_index(ranges)
    ips = ["10.0.0.0", "10.0.255.255", "10.1.0.9", "10.2.5.5", "10.3.0.20", "10.3.0.21",
           "250.0.0.1", "256.1.1.1", "host.example", " 10.0.0.1", "", None, "2001:db8::1"]
    probes = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = [(r.ip, r.country) for r in lookup_address(probes, "ip", index).collect()]
    assert sorted(got, key=lambda x: str(x[0])) == sorted(
        [("10.0.0.0", "A"), ("10.0.255.255", "A"), ("10.1.0.9", None), ("10.2.5.5", "B"),
         ("10.3.0.20", "B"), ("10.3.0.21", None), ("250.0.0.1", None), ("256.1.1.1", None),
         ("host.example", None), (" 10.0.0.1", None), ("", None), (None, None),
         ("2001:db8::1", None)], key=lambda x: str(x[0]))


def test_shuffle_path_matches_broadcast_path(spark, sf0001):
    from dnsgrid.plans.common import ods, ranges
    rows = ods(spark, sf0001)
    small = build_range_index(ranges(spark, sf0001))
    large = build_range_index(ranges(spark, sf0001), broadcast_rows=0)
    middle = build_range_index(ranges(spark, sf0001), broadcast_rows=100)
    assert small.broadcastable and not large.broadcastable and not middle.broadcastable
    a = sorted(map(tuple, enrich_client_geo(rows, small).collect()), key=str)
    b = sorted(map(tuple, enrich_client_geo(rows, large).collect()), key=str)
    c = sorted(map(tuple, enrich_client_geo(rows, middle).collect()), key=str)
    assert a == b == c and len(a) == rows.count()
    plan = enrich_client_geo(rows, middle)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_lookup_plans_as_hash_join(spark, sf0001):
    from dnsgrid.plans.common import ods, ranges
    index = build_range_index(ranges(spark, sf0001))
    for idx in (index, build_range_index(ranges(spark, sf0001), broadcast_rows=0)):
        plan = enrich_client_geo(ods(spark, sf0001).select(*ODS_COLUMNS), idx)._jdf.queryExecution() \
            .executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "EvalPython" not in plan
