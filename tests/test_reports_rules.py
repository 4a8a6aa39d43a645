"""Report tie rules, skew histograms and hot-key routing (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from dnsgrid.operators import reports as rep
from dnsgrid.operators import skew


def _dwd(spark, rows):
    return spark.createDataFrame(rows, "client_ip string, domain string, country string")


def test_rank_versus_row_number(spark):
    rows = [("c1", "a.com", "X")] * 5 + [("c1", "b.com", "X")] * 5 + [("c1", "c.com", "X")] * 3
    df = _dwd(spark, rows)
    ranked = rep.ranked_domains_per_country(df).collect()
    assert [(r.domain, r.cnt, r.rk) for r in ranked] == [("a.com", 5, 1), ("b.com", 5, 1), ("c.com", 3, 3)]
    numbered = rep.top_domains_per_top_client(df).collect()
    assert sorted((r.domain, r.cnt_rank) for r in numbered) == [("a.com", 1), ("b.com", 2), ("c.com", 3)]


def test_top_n_ties_go_to_smaller_key(spark):
    df = _dwd(spark, [("b", "x", None), ("a", "x", None), ("c", "x", None), ("c", "x", None)])
    assert [tuple(r) for r in rep.top_clients(df, 2).collect()] == [("c", 2), ("a", 1)]


def test_null_domain_is_a_group_sorted_last(spark):
    df = _dwd(spark, [("a", None, "X"), ("a", "z.com", "X"), ("a", None, "Y")])
    assert [tuple(r) for r in rep.top_domains_in_country(df, "X").collect()] == [("z.com", 1), (None, 1)]


def _hist_rows(spark):
    rows = [("9.9.9.9", f"c{i % 7}", f"t{i}") for i in range(300)]
    rows += [("8.8.8.8", "c1", "t0")] * 3 + [("7.7.7.7", "c2", "t1")]
    return spark.createDataFrame(rows, "target_ip string, client_ip string, time string")


def _watch(spark):
    return spark.createDataFrame([("target", "9.9.9.9 "), ("target", "8.8.8.8"), ("target", "9.9.9.9"),
                                  ("client", "7.7.7.7")], "kind string, address string")


def test_salted_histograms_equal_plain(spark):
    rows, watch = _hist_rows(spark), _watch(spark)
    plain = sorted(map(tuple, skew.target_client_histogram(rows, watch).collect()))
    assert sum(r[2] for r in plain) == 303
    for levels in [(100,), (100, 9, 1), (3, 2), (1,)]:
        salted = skew.salted_target_client_histogram(rows, watch, levels=levels)
        assert sorted(map(tuple, salted.collect())) == plain


def test_subnet_histogram_lines(spark):
    lines = spark.createDataFrame([("1.2.3.4,d,t,9.9.9.9,0",), ("1.2.3.5,d,t,9.9.9.9",), ("host,d,t,9.9.9.9",),
                                   ("1.2.4.4,d,t,9.9.9.9 ,0",), ("1.2.3.4,d,t",), ("",),
                                   ('"1.2.3.4,x",d,t,9.9.9.9',)], "value string")
    got = sorted(map(tuple, skew.target_subnet_histogram(lines, _watch(spark)).collect()))
    assert got == [("9.9.9.9", "1.2.3", 2), ("9.9.9.9", "host", 1)]
    salted = skew.salted_target_subnet_histogram(lines, _watch(spark), levels=(99, 9, 1))
    assert sorted(map(tuple, salted.collect())) == got


def test_hot_routing_partitions(spark):
    rows = [("中国",)] * 50 + [("日本",)] * 20 + [("美国",)] * 5 + [(None,)] * 3
    df = spark.createDataFrame(rows, "country string").repartition(4)
    routed, route = skew.route_hot_keys(df, "country", ("中国", "日本"))
    parts = routed.select("country", F.spark_partition_id().alias("p")).distinct().collect()
    assert {r.p for r in parts if r.country == "中国"} == {0}
    assert {r.p for r in parts if r.country == "日本"} == {1}
    assert {r.p for r in parts if r.country not in ("中国", "日本")} == {2}
    counts = {r.country: r.cnt for r in skew.country_counts_hot_routing(df).collect()}
    assert counts == {"中国": 50, "日本": 20, "美国": 5, None: 3}


def test_sampled_frequency_within_binomial_bounds(spark, sf001):
    import math

    from dnsgrid.plans import reports as jobs
    full = {r.target_ip: r["count"] for r in spark.read.parquet(f"{sf001}/dns_ods.parquet")
            .where("length(target_ip) >= 7").groupBy("target_ip").count().collect()}
    total = sum(full.values())
    for seed in (1, 2):
        sample = jobs.sampled_target_frequency(spark, sf001, seed=seed).collect()
        counts = [r.cnt for r in sample]
        assert counts == sorted(counts)
        assert all(1 <= r.cnt <= full[r.target_ip] for r in sample)
        assert abs(sum(counts) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1
        misses = [t for t, m in full.items() if m >= 3000 and t not in {r.target_ip for r in sample}]
        assert not misses


def test_lag_classes_at_their_bounds(spark):
    import datetime

    rows = [("t", datetime.datetime(2026, 3, 28, 9, 0, 0), "20260328090001"),   # 1 s early
            ("t", datetime.datetime(2026, 3, 28, 9, 0, 0), "20260328090000"),   # 0 s: on time
            ("t", datetime.datetime(2026, 3, 28, 9, 0, 2), "20260328090000"),   # 2 s: delayed
            ("t", datetime.datetime(2026, 3, 28, 9, 0, 30), "20260328090000"),  # 30 s: late
            ("t", datetime.datetime(2026, 3, 28, 11, 0, 0), "20260328090000"),  # 2 h: very late
            ("t", datetime.datetime(2026, 3, 28, 9, 0, 0), "20260328"),         # no valid time
            ("u", datetime.datetime(2026, 3, 28, 9, 0, 1), "20260328090000")]
    df = spark.createDataFrame(rows, "topic string, kafka_ts timestamp, time string")
    got = {(r.topic, r.lag_class): r.cnt for r in rep.message_lag_profile(df).collect()}
    assert got == {("t", "early"): 1, ("t", "on_time"): 1, ("t", "delayed"): 1, ("t", "late"): 1,
                   ("t", "very_late"): 1, ("t", "invalid"): 1, ("u", "on_time"): 1}
