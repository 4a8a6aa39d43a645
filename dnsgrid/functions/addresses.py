"""IPv4 and IPv6 address arithmetic as Spark column expressions.

Addresses are validated strictly: anything that is not a well-formed address
becomes null instead of raising, so one malformed log line never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four '.'-separated groups of 1-3 ASCII digits and nothing else.
DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
_HEX = "[0-9A-Fa-f]{1,4}"
# Eight ':'-separated groups of 1-4 hex digits.
IPV6_FULL = rf"^({_HEX}:){{7}}{_HEX}\z"
# One side of a '::' abbreviation: empty, or ':'-separated hex groups.
IPV6_SIDE = rf"^({_HEX}(:{_HEX})*)?\z"

MAX_IPV4 = 4294967295


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_dotted_quad(col) -> Column:
    """True when the text is four groups of 1-3 digits, each at most 255."""
    c = _c(col)
    parts = F.split(c, r"\.")
    in_range = F.lit(True)
    for i in range(4):
        in_range = in_range & (F.get(parts, i).try_cast("int") <= 255)
    return F.when(c.rlike(DOTTED_QUAD), in_range).otherwise(F.lit(False))


def ipv4_to_long(col) -> Column:
    """Dotted quad to its unsigned 32-bit value; null for anything else."""
    c = _c(col)
    parts = F.split(c, r"\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    ok = octets[0] <= 255
    for o in octets[1:]:
        ok = ok & (o <= 255)
    return F.when(c.rlike(DOTTED_QUAD), F.when(ok, value))


def long_to_ipv4(col) -> Column:
    """Unsigned 32-bit value to dotted decimal without leading zeros."""
    n = _c(col)
    text = F.concat_ws(".", *[
        (F.shiftright(n, shift).bitwiseAND(F.lit(255))).cast("string")
        for shift in (24, 16, 8, 0)])
    return F.when(n.isNotNull(), text)


def prefix_mask(prefix) -> Column:
    """32-bit network mask for a prefix length 0-32, as a long."""
    return F.lit(MAX_IPV4) - (block_size(prefix) - 1)


def block_size(prefix) -> Column:
    """Number of addresses in an IPv4 block of the given prefix length."""
    return F.pow(F.lit(2), F.lit(32) - _c(prefix)).cast("long")


def ipv6_groups(col) -> Column:
    """Eight lower-case hex groups without leading zeros, or null.

    Accepts eight ':'-separated groups of 1-4 hex digits, or fewer groups with
    exactly one '::'.  Zones and embedded dotted quads are rejected.
    """
    c = _c(col)
    sides = F.split(c, "::", -1)
    left, right = F.get(sides, 0), F.get(sides, 1)

    def groups_of(side: Column) -> Column:
        return F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":"))

    lg, rg = groups_of(left), groups_of(right)
    n_missing = F.lit(8) - F.size(lg) - F.size(rg)
    compressed = F.concat(lg, F.array_repeat(F.lit("0"), n_missing), rg)
    raw = (F.when(c.rlike(IPV6_FULL), F.split(c, ":"))
           .when((F.size(sides) == 2) & left.rlike(IPV6_SIDE) & right.rlike(IPV6_SIDE)
                 & (n_missing >= 1), compressed))
    return F.transform(raw, lambda g: F.lower(F.conv(g, 16, 16)))


def ipv6_zero_map(groups) -> Column:
    """Eight characters, '1' where a group is zero, '0' elsewhere."""
    return F.concat_ws("", F.transform(_c(groups), lambda x: F.when(x == "0", "1").otherwise("0")))


def longest_zero_run(zero_map) -> Column:
    """struct(len, pos) of the longest run of two or more zero groups (first on
    ties, 1-based position), or null when there is none."""
    z = _c(zero_map)
    runs = F.array(*[F.struct(F.lit(n).alias("len"), F.instr(z, "1" * n).alias("pos"))
                     for n in range(8, 1, -1)])
    return F.get(F.filter(runs, lambda r: r["pos"] > 0), 0)


def ipv6_text(groups, run) -> Column:
    """RFC 5952 text from eight normalized groups and their longest zero run."""
    g, r = _c(groups), _c(run)
    pos, length = r["pos"], r["len"]
    head = F.concat_ws(":", F.slice(g, F.lit(1), pos - 1))
    tail = F.concat_ws(":", F.slice(g, pos + length, F.lit(9) - pos - length))
    return (F.when(g.isNull(), F.lit(None).cast("string"))
             .when(r.isNull(), F.concat_ws(":", g))
             .otherwise(F.concat(head, F.lit("::"), tail)))


def ipv6_canonical(groups) -> Column:
    """RFC 5952 text for eight normalized hex groups.

    The longest run of two or more zero groups becomes '::' (the first run on
    ties); every other group is written without leading zeros.  For large
    inputs compute the zero map and the run as columns first (see
    ``dnsgrid.operators.networks.with_address_parts``) to keep plans small.
    """
    return ipv6_text(groups, longest_zero_run(ipv6_zero_map(groups)))


def ipv6_bits(groups) -> Column:
    """128-character binary string of eight hex groups."""
    g = _c(groups)
    return F.concat_ws("", F.transform(g, lambda x: F.lpad(F.conv(x, 16, 2), 16, "0")))


def ipv4_bits(num) -> Column:
    """32-character binary string of an address value."""
    return F.lpad(F.conv(_c(num).cast("string"), 10, 2), 32, "0")
