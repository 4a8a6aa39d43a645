"""CIDR blocks and subnet arithmetic.

Blocks nest, so an address can sit in several of them; the most specific
(longest prefix) wins.  Rather than a range join, each distinct address is
paired with every prefix length that occurs among the blocks (at most 33 for
IPv4 and 129 for IPv6, a fixed bound), masked to that length, and
equi-joined to the blocks on (family, length, network bits).  The block
table is broadcast only when its counted size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsgrid.functions import addresses as A
from dnsgrid.functions.records import strip_whitespace
from dnsgrid.operators.barriers import fence
from dnsgrid.schemas import GEO_FIELDS

BLOCK_BROADCAST_ROWS = 2_000_000
_PREFIX_RE = r"^[0-9]+\z"


def _split_cidr(cidr_col: str = "cidr"):
    text = strip_whitespace(cidr_col)
    parts = F.split(text, "/", -1)
    addr, prefix_text = F.get(parts, 0), F.get(parts, 1)
    prefix = F.when((F.size(parts) == 2) & prefix_text.rlike(_PREFIX_RE),
                    prefix_text.try_cast("int"))
    return addr, prefix


def _ipv4_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks tagged with their IPv4 network interval and a validity flag."""
    addr, prefix = _split_cidr()
    num = A.ipv4_to_long(addr)
    valid = num.isNotNull() & prefix.isNotNull() & (prefix <= 32)
    tagged = blocks.select("*", num.alias("_num"), prefix.alias("_prefix"), valid.alias("_valid"))
    start = F.col("_num").bitwiseAND(A.prefix_mask(F.col("_prefix")))
    size = A.block_size(F.col("_prefix"))
    return tagged.select("*", F.when(F.col("_valid"), start).alias("start_num"),
                         F.when(F.col("_valid"), start + size - 1).alias("end_num"))


def cidr_blocks_to_ranges(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid IPv4 blocks as intervals, and the rejected blocks.

    Returns ``(ranges, rejected)``: ranges holds block_id, start_num (host bits
    cleared), end_num, prefix and the four location columns; rejected holds
    block_id and cidr of every block that is not ``dotted-quad/0..32``.
    """
    tagged = _ipv4_blocks(blocks)
    ranges = tagged.where("_valid").select(
        "block_id", "start_num", "end_num", F.col("_prefix").alias("prefix"), *GEO_FIELDS)
    rejected = tagged.where(~F.col("_valid")).select("block_id", "cidr")
    return ranges, rejected


def _prefix_lengths(blocks: DataFrame, broadcast_rows: int, by_family: bool = False):
    """Prefix lengths in use and whether the blocks fit a broadcast.

    One small aggregate answers both: at most 33 (IPv4) plus 129 (IPv6)
    (family, length, count) rows reach the driver, and their counts sum to
    the number of blocks, which is compared with ``broadcast_rows``.
    """
    keys = ["family", "prefix"] if by_family else ["prefix"]
    stats = blocks.groupBy(*keys).count().collect()
    lengths: dict[int, list[int]] = {}
    for row in stats:
        lengths.setdefault(row["family"] if by_family else 4, []).append(row["prefix"])
    total = sum(row["count"] for row in stats)
    return {fam: sorted(vals) for fam, vals in lengths.items()}, total <= broadcast_rows


def _length_array(values: list[int]):
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<int>")


def _best_block(candidates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the candidate with the longest prefix, ties to the smallest block_id; nulls without a candidate."""
    best = F.max_by(F.struct(*columns), F.when(F.col("block_id").isNotNull(), F.struct(F.col("prefix"), -F.col("block_id"))))
    return candidates.groupBy(key).agg(best.alias("_b")).select(key, *[F.col("_b." + c).alias(c) for c in columns])


def enrich_cidr_geo(clients: DataFrame, blocks: DataFrame, ip_col: str = "client_ip",
                    broadcast_rows: int = BLOCK_BROADCAST_ROWS, hosts_only: bool = True) -> DataFrame:
    """Label each distinct dotted-quad address with the most specific block
    holding it strictly inside (neither the block's first nor last address);
    ``hosts_only=False`` counts a block's first and last addresses too."""
    ranges = _ipv4_blocks(blocks).where("_valid").withColumnRenamed("_prefix", "prefix")
    addrs = (clients.select(F.col(ip_col).alias("client_ip")).distinct()
                    .where(A.is_dotted_quad("client_ip"))
                    .withColumn("_a", A.ipv4_to_long("client_ip")))
    lengths, small = _prefix_lengths(ranges, broadcast_rows)
    probes = (addrs.withColumn("prefix", F.explode_outer(_length_array(lengths.get(4, []))))
                   .withColumn("_net", F.col("_a").bitwiseAND(A.prefix_mask(F.col("prefix")))))
    idx = ranges.select(F.col("prefix").alias("_bp"), F.col("start_num").alias("_bs"), "end_num", "block_id", "cidr", *GEO_FIELDS)
    idx = F.broadcast(idx) if small else idx
    inside = ((F.col("_a") > F.col("_bs")) & (F.col("_a") < F.col("end_num"))) | F.lit(not hosts_only)
    # A left join keeps addresses without a block, so that the log is read once.
    hits = probes.join(idx, (F.col("prefix") == F.col("_bp")) & (F.col("_net") == F.col("_bs")) & inside, "left")
    return _best_block(hits, "client_ip", ["block_id", "cidr", *GEO_FIELDS])


def with_address_parts(df: DataFrame, col: str) -> DataFrame:
    """Add ``family`` (4, 6 or null), canonical ``address`` text and ``_bits``.

    Built in stages, each stage's results referenced as columns by the
    next, so the parsers appear once in the plan instead of being inlined
    into every expression that uses them.
    """
    staged = df.select("*", A.ipv4_to_long(col).alias("_v4"), A.ipv6_groups(col).alias("_v6"))
    staged = staged.select("*", A.ipv6_zero_map("_v6").alias("_zeros"))
    staged = staged.select("*", A.longest_zero_run("_zeros").alias("_run"))
    v4, v6 = F.col("_v4"), F.col("_v6")
    return staged.select(
        *df.columns,
        F.when(v4.isNotNull(), F.lit(4)).when(v6.isNotNull(), F.lit(6)).alias("family"),
        F.when(v4.isNotNull(), A.long_to_ipv4(v4)).otherwise(A.ipv6_text(v6, "_run")).alias("address"),
        F.when(v4.isNotNull(), A.ipv4_bits(v4)).otherwise(A.ipv6_bits(v6)).alias("_bits"))


def dual_stack_blocks(blocks: DataFrame) -> DataFrame:
    """Valid IPv4 and IPv6 blocks: family, prefix, network bits and attributes."""
    text = strip_whitespace("cidr")
    parts = F.split(text, "/", -1)
    prefix_text = F.get(parts, 1)
    prefix = F.when((F.size(parts) == 2) & prefix_text.rlike(_PREFIX_RE), prefix_text.try_cast("int"))
    staged = blocks.select("block_id", *GEO_FIELDS, F.get(parts, 0).alias("_addr"), prefix.alias("prefix"))
    return (fence(with_address_parts(staged, "_addr"))
            .where(F.col("family").isNotNull() & F.col("prefix").isNotNull()
                   & (F.col("prefix") <= F.when(F.col("family") == 4, 32).otherwise(128)))
            .select("block_id", "family", "prefix",
                    F.expr("substring(_bits, 1, prefix)").alias("_net"), *GEO_FIELDS))


def enrich_dual_stack_geo(clients: DataFrame, blocks: DataFrame, ip_col: str = "client_ip",
                          broadcast_rows: int = BLOCK_BROADCAST_ROWS, hosts_only: bool = True) -> DataFrame:
    """Canonical address, family and most specific block holding it strictly
    inside; ``hosts_only=False`` counts a block's first and last addresses too."""
    # Parse each distinct spelling once, then merge spellings of one address.
    # The fence keeps the optimizer from folding the first distinct into the
    # second (parsing every log row) and from inlining the parse into filters.
    spellings = clients.select(F.col(ip_col).alias("_raw")).distinct()
    parsed = fence(with_address_parts(spellings, "_raw").select("address", "family", "_bits"))
    addrs = parsed.where(F.col("family").isNotNull()).distinct()
    valid = dual_stack_blocks(blocks)
    lengths, small = _prefix_lengths(valid, broadcast_rows, by_family=True)
    in_use = F.when(F.col("family") == 4, _length_array(lengths.get(4, []))).otherwise(
        _length_array(lengths.get(6, [])))
    probes = (addrs.withColumn("prefix", F.explode(in_use))
                   .select("address", "family", "prefix",
                           F.expr("substring(_bits, 1, prefix)").alias("_net"),
                           F.expr("substring(_bits, prefix + 1)").alias("_host")))
    strictly_inside = (F.instr("_host", "0") > 0) & (F.instr("_host", "1") > 0)
    hits = probes.where(strictly_inside | F.lit(not hosts_only)).join(F.broadcast(valid) if small else valid,
                                              ["family", "prefix", "_net"], "inner")
    best = _best_block(hits, "address", ["block_id", *GEO_FIELDS])
    return addrs.select("address", "family").join(best, "address", "left")


def subnet_host_ranges(hosts: DataFrame, address_col: str = "address",
                       mask_col: str = "netmask") -> DataFrame:
    """First and last usable host of each host's subnet, as dotted text.

    network = address AND mask, broadcast = network OR NOT mask on 32 bits;
    first = network + 1 and last = broadcast - 1, modulo 2^32.  Non-contiguous
    masks follow the same arithmetic; invalid inputs give nulls.
    """
    a = A.ipv4_to_long(address_col)
    m = A.ipv4_to_long(mask_col)
    network = a.bitwiseAND(m)
    broadcast = network.bitwiseOR(F.lit(A.MAX_IPV4) - m)
    first = F.pmod(network + 1, F.lit(A.MAX_IPV4 + 1))
    last = F.pmod(broadcast - 1, F.lit(A.MAX_IPV4 + 1))
    return hosts.select("host_id", address_col, mask_col,
                        A.long_to_ipv4(first).alias("first_host"),
                        A.long_to_ipv4(last).alias("last_host"))
