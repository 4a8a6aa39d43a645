"""CIDR blocks, subnet host ranges and dual-stack addresses (made-up blocks)."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from dnsgrid.functions import addresses as A
from dnsgrid.operators import networks as N

GEO = "country string, province string, city string, operator string"


def _blocks(spark, rows):
    return spark.createDataFrame([(i + 1, c, "C", "P", f"city{i + 1}", "O") for i, c in enumerate(rows)],
                                 f"block_id long, cidr string, {GEO}")


def test_cidr_to_ranges(spark):
    blocks = _blocks(spark, ["192.168.1.53/27", "10.0.0.1/32", "0.0.0.0/0", "10.0.0.1/33", " 10.1.0.0/16 ",
                             "300.1.1.1/8", "10.0.0.0", "", "2001:db8::/32", "text"])
    ranges, rejected = N.cidr_blocks_to_ranges(blocks)
    got = {r.block_id: (r.start_num, r.end_num, r.prefix) for r in ranges.collect()}
    assert got == {1: (3232235808, 3232235839, 27), 2: (167772161, 167772161, 32),
                   3: (0, 4294967295, 0), 5: (167837696, 167903231, 16)}
    assert sorted(r.block_id for r in rejected.collect()) == [4, 6, 7, 8, 9, 10]


def test_subnet_host_ranges(spark):
    hosts = spark.createDataFrame(
        [(1, "192.168.1.53", "255.255.255.224"), (2, "10.0.0.1", "255.255.255.255"),
         (3, "10.0.0.1", "255.255.255.254"), (4, "10.0.0.1", None), (5, "10.0.0.1", ""),
         (6, "bad", "255.0.0.0"), (7, "10.1.2.3", "255.0.255.0")],
        "host_id long, address string, netmask string")
    got = {r.host_id: (r.first_host, r.last_host) for r in N.subnet_host_ranges(hosts).collect()}
    assert got[1] == ("192.168.1.33", "192.168.1.62")
    assert got[2] == ("10.0.0.2", "10.0.0.0")
    assert got[3] == ("10.0.0.1", "10.0.0.0")
    assert got[4] == got[5] == got[6] == (None, None)
    assert got[7] == ("10.0.2.1", "10.255.2.254")


def test_most_specific_block_strictly_inside(spark):
    blocks = _blocks(spark, ["10.0.0.0/8", "10.1.0.0/16", "10.1.0.0/16", "10.1.2.0/24", "10.1.2.3/32",
                             "10.9.9.8/31"])
    clients = spark.createDataFrame([(ip,) for ip in ["10.1.2.3", "10.1.2.0", "10.1.2.255", "10.1.0.0",
                                                      "10.200.0.1", "11.0.0.1", "10.9.9.9", "x"]],
                                    "client_ip string")
    got = {r.client_ip: r.block_id for r in N.enrich_cidr_geo(clients, blocks).collect()}
    assert got == {"10.1.2.3": 4, "10.1.2.0": 2, "10.1.2.255": 2, "10.1.0.0": 1, "10.200.0.1": 1,
                   "11.0.0.1": None, "10.9.9.9": 1}


def test_dual_stack_spellings(spark):
    blocks = _blocks(spark, ["2001:db8::/32", "2001:DB8:0:0::/64", "10.0.0.0/8", "2001:db8::/129"])
    clients = spark.createDataFrame([(ip,) for ip in ["2001:DB8:0:0:0:0:0:1", "2001:db8::1", "2001:0db8::0001",
                                                      "10.0.0.5", "010.0.0.5", "2001:db8:1::1", "fe80::1%eth0",
                                                      "2001:db8::", "junk"]], "client_ip string")
    got = {r.address: (r.family, r.block_id) for r in N.enrich_dual_stack_geo(clients, blocks).collect()}
    assert got == {"2001:db8::1": (6, 2), "10.0.0.5": (4, 3), "2001:db8:1::1": (6, 1), "2001:db8::": (6, None)}


def test_ipv6_text_agrees_with_ipaddress(spark):
    rng = random.Random(7)
    values = []
    for _ in range(300):
        groups = [rng.choice([0, 0, 0, rng.randrange(1 << 16)]) for _ in range(8)]
        value = 0
        for g in groups:
            value = (value << 16) | g
        addr = ipaddress.IPv6Address(value)
        values.append((addr.exploded.upper(), addr.compressed))
        values.append((addr.compressed, addr.compressed))
    df = spark.createDataFrame(values, "raw string, expected string")
    out = df.select("expected", A.ipv6_canonical(A.ipv6_groups("raw")).alias("got"),
                    F.length(A.ipv6_bits(A.ipv6_groups("raw"))).alias("bits")).collect()
    assert all(r.got == r.expected and r.bits == 128 for r in out)


def test_ipv4_numbers_agree_with_ipaddress(spark):
    rng = random.Random(3)
    values = [str(ipaddress.IPv4Address(rng.randrange(1 << 32))) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    out = df.select("ip", A.ipv4_to_long("ip").alias("n"), A.long_to_ipv4(A.ipv4_to_long("ip")).alias("back"))
    assert all(r.n == int(ipaddress.IPv4Address(r.ip)) and r.back == r.ip for r in out.collect())


def test_blocks_trim_all_surrounding_white_space(spark):
    blocks = _blocks(spark, ["\t10.0.0.0/8 \n", "10.0.0.0 /8"])
    ranges, rejected = N.cidr_blocks_to_ranges(blocks)
    assert [r.block_id for r in ranges.collect()] == [1]
    assert [r.block_id for r in rejected.collect()] == [2]


def _strict_address(text):
    """(family, int value) by the strict spelling rules, or None."""
    import re
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text):
        parts = [int(p) for p in text.split(".")]
        if all(p <= 255 for p in parts):
            return 4, (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]
        return None
    if "." in text or "%" in text or not re.fullmatch(r"[0-9A-Fa-f:]+", text):
        return None
    try:
        return 6, int(ipaddress.IPv6Address(text))
    except ValueError:
        return None


def _canonical(family, value):
    return str(ipaddress.IPv4Address(value)) if family == 4 else ipaddress.IPv6Address(value).compressed


def test_dual_stack_matches_brute_force(spark, data_root):
    import re
    for name in ("sf0.01", "odd"):
        d = f"{data_root}/{name}"
        blocks = []
        for r in spark.read.parquet(f"{d}/cidr_blocks.parquet").collect():
            m = re.fullmatch(r"\s*(.*)/([0-9]+)\s*", r.cidr or "")
            parsed = _strict_address(m.group(1)) if m else None
            if not parsed:
                continue
            family, value = parsed
            prefix, width = int(m.group(2)), (32 if family == 4 else 128)
            if prefix > width:
                continue
            host = width - prefix
            net = (value >> host) << host
            blocks.append((family, prefix, net, net + (1 << host) - 1, r.block_id, r.country))
        expected = {}
        for r in spark.read.parquet(f"{d}/dns_ods.parquet").select("client_ip").distinct().collect():
            parsed = _strict_address(r.client_ip)
            if not parsed:
                continue
            family, value = parsed
            hits = [b for b in blocks if b[0] == family and b[2] < value < b[3]]
            best = min(hits, key=lambda b: (-b[1], b[4])) if hits else None
            expected[_canonical(family, value)] = (family, best[4] if best else None, best[5] if best else None)
        from dnsgrid.plans.warehouse import enrich_dual_stack_geo
        got = {r.address: (r.family, r.block_id, r.country) for r in enrich_dual_stack_geo(spark, d).collect()}
        assert got == expected


def test_block_ends_count_when_not_hosts_only(spark):
    blocks = _blocks(spark, ["10.0.0.0/8", "10.1.2.3/32", "2001:db8::/32"])
    clients = spark.createDataFrame([(ip,) for ip in ["10.1.2.3", "10.0.0.0", "2001:db8::"]], "client_ip string")
    v4 = {r.client_ip: r.block_id for r in N.enrich_cidr_geo(clients, blocks, hosts_only=False).collect()}
    assert v4 == {"10.1.2.3": 2, "10.0.0.0": 1}
    both = {r.address: r.block_id for r in N.enrich_dual_stack_geo(clients, blocks, hosts_only=False).collect()}
    assert both == {"10.1.2.3": 2, "10.0.0.0": 1, "2001:db8::": 3}
