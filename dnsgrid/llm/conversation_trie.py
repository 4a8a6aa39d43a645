"""Prefix trie of conversations: which openings are shared, and how many words sharing them saves.

Every distinct sequence of first turns is a node. Distinct conversations are sorted by their turns and dealt into ranges,
so each task holds a contiguous part of the trie. It writes that part as balanced parentheses, one pair per node, and
reads everything off them: the matching parenthesis delimits a subtree, counting "()" pairs gives its childless nodes,
and running sums give conversations and savings. Only nodes on the first or last path of a part can reach into other
parts; those spines are merged afterwards and their totals passed up.

Equal conversations are merged first, so a conversation that a third of all rows repeat is one path.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsgrid.operators.geo import write_and_read

KEY_BYTES = 16
# Turns whose part of the trie is built at once, unless a single conversation is longer.
PART_TURNS = 1 << 18
# Length of the id lists that are joined before one task digests those of a node in order.
CHUNK_CHARS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
NODES = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, words long, ends_sha256 string")


def turn_lists(messages: DataFrame) -> DataFrame:
    """Conversations as rows (conv_id, turns): a digest of role and text and the number of words per turn, in order.

    ``messages`` has one row per turn (conv_id, turn, role, text). A null turn number comes first, equal ones in a fixed
    order; null roles and texts are empty. Rows without a conv_id are left out, other columns ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES))
    turn = F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    return messages.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns"))


def id_lists(rows: DataFrame) -> DataFrame:
    """Per ``key`` of rows (key, conv_id): smallest id, number of ids, and the SHA-256 of all in order, joined by commas."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, chars = None, [], 0
        for batch in batches:
            out = []
            for k, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (k != key or chars > CHUNK_CHARS):
                    out.append((key, ids[0], len(ids), ",".join(map(str, ids))))
                    ids, chars = [], 0
                key, chars = k, chars + 8
                ids.append(i)
            yield record_batch(out, lists)
        if ids:
            yield record_batch([(key, ids[0], len(ids), ",".join(map(str, ids)))], lists)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, n, state = None, None, 0, sha256()
        for batch in batches:
            out = []
            for k, i, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if n and k != key:
                    out.append((key, first, n, state.hexdigest()))
                    n = 0
                if not n:
                    key, first, state = k, i, sha256()
                state.update(("," * bool(n) + ids).encode())
                n += size
            yield record_batch(out, digests)
        if n:
            yield record_batch([(key, first, n, state.hexdigest())], digests)

    lists = pa.schema({"key": pa.binary(), "conv_id": pa.int64(), "n": pa.int64(), "ids": pa.string()})
    digests = pa.schema({"key": pa.binary(), "conv_id": pa.int64(), "n": pa.int64(), "ends_sha256": pa.string()})
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("key", "conv_id").repartitionByRange(tasks, "key", "conv_id").sortWithinPartitions("key", "conv_id")
            .mapInArrow(joined, "key binary, conv_id long, n long, ids string").repartition(tasks, "key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(digested, "key binary, conv_id long, n long, ends_sha256 string"))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class Parentheses:
    """A tree as balanced parentheses (1 opens, -1 closes), with the least excess of every block of 1, 2, 4, ... of them.

    The excess is the number of nodes open after a parenthesis.
    """

    def __init__(self, signs: np.ndarray):
        self.signs, self.size = signs, 1 << int(len(signs)).bit_length()
        self.least = np.full(2 * self.size, np.iinfo(np.int64).max)
        self.least[self.size:self.size + len(signs)] = np.cumsum(signs)
        width = self.size
        while width > 1:
            self.least[width // 2:width] = np.minimum(self.least[width:2 * width:2], self.least[width + 1:2 * width:2])
            width //= 2

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The parenthesis that closes each opening one: the first later one that leaves fewer nodes open."""
        goal = self.least[self.size + opens] - 1
        block = self.size + opens + 1
        while True:  # go right, to the largest block that starts there, until one gets down to the goal
            block //= np.where(self.least[block] > goal, block & -block, 1)
            high = self.least[block] > goal
            if not high.any():
                break
            block += high
        while (inner := block < self.size).any():
            left = np.where(inner, 2 * block, block)
            block = np.where(inner & (self.least[left] > goal), left + 1, left)
        return block - self.size


def stretches(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... for every pair, one after the other."""
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def shared_turns(keys: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before it."""
    both = np.minimum(sizes[1:], sizes[:-1])
    differ = (keys[stretches(begin[1:], both)] != keys[stretches(begin[:-1], both)]).any(1)
    common = both.copy()
    np.minimum.at(common, np.repeat(np.arange(len(both)), both)[differ], stretches(np.zeros_like(both), both)[differ])
    return np.append(0, common)


def part_of_trie(paths: list[bytes], words: list[np.ndarray], members: list[int], firsts: list[int], ends: list[str]) -> list[tuple]:
    """The nodes of sorted distinct paths as NODES rows.

    Nodes that other parts may share have a key; their counts of children, childless nodes and savings leave out what
    lies below other such nodes.
    """
    sizes = np.array([len(p) // KEY_BYTES for p in paths])
    begin = np.cumsum(sizes) - sizes
    common = shared_turns(np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2), begin, sizes)
    opened, closed = sizes - common, np.append(0, sizes[:-1] - common[1:])
    opened[0] += 1  # the root
    signs = np.repeat(np.tile([-1, 1], len(paths)), np.stack([closed, opened], 1).ravel())
    tree = Parentheses(np.append(signs, np.full(sizes[-1] + 1, -1)))
    opens = np.flatnonzero(tree.signs == 1)
    closes = tree.find_close(opens)
    below = np.arange(len(opens)) + (closes - opens + 1) // 2  # the first node after the subtree

    depth = np.cumsum(tree.signs)[opens] - 1
    last = np.cumsum(opened) - 1  # the node at which each path ends
    path = np.repeat(np.arange(len(paths)), opened)
    own_words = np.append(0, np.concatenate([*words, np.zeros(0, np.int64)]))[np.where(depth, begin[path] + depth, 0)].astype(np.int64)
    per_node = np.zeros(len(opens), np.int64)
    per_node[last] = members
    total = lambda values: (sums := np.append(0, np.cumsum(values)))[below] - sums[:-1]
    n_convs = total(per_node)
    pairs = np.append(0, np.cumsum((tree.signs[:-1] == 1) & (tree.signs[1:] == -1)))
    n_leaves = pairs[closes] - pairs[opens]
    saved = total((n_convs - 1) * own_words)

    by_depth = np.lexsort((np.arange(len(opens)), depth))
    place = depth[by_depth] * len(opens) + by_depth
    parent = by_depth[np.maximum(np.searchsorted(place, (depth - 1) * len(opens) + np.arange(len(opens))) - 1, 0)]
    smallest = np.full(len(opens), np.iinfo(np.int64).max)
    smallest[last] = firsts
    for level in reversed(np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[1:]):
        np.minimum.at(smallest, parent[level], smallest[level])

    spine: dict[int, bytes] = {}
    for at in (0, len(paths) - 1):
        nodes = [last[at]]
        while nodes[-1]:
            nodes.append(parent[nodes[-1]])
        key = b"root"
        for node in reversed(nodes):
            turn = (depth[node] - 1) * KEY_BYTES
            key = key if not node else blake2b(key + paths[at][turn:turn + KEY_BYTES], digest_size=KEY_BYTES).digest()
            spine[int(node)] = key
    on_spine = np.zeros(len(opens), bool)
    on_spine[list(spine)] = True
    hangs = np.flatnonzero(~on_spine & on_spine[parent])
    n_children = np.bincount(parent[1:][~on_spine[1:]], minlength=len(opens))
    for values in (n_leaves, saved):
        inner = np.zeros(len(opens), np.int64)
        np.add.at(inner, parent[hangs], values[hangs])
        values[on_spine] = inner[on_spine]

    end_of = dict(zip(last.tolist(), ends))
    rows = []
    for node, (up, *values) in enumerate(zip(*(a.tolist() for a in (parent, depth, smallest, n_convs, n_children, n_leaves, saved, own_words)))):
        parent_key = spine.get(up) if node else None
        parent_id = None if parent_key or not node else int(smallest[up])
        rows.append((spine.get(node), parent_key, *values[:2], parent_id, *values[2:], end_of.get(node)))
    return rows


def trie_nodes(conversations: DataFrame) -> DataFrame:
    """The trie over ``conversations`` (conv_id, turns as from ``turn_lists``; conv_id unique), one row per node.

    conv_id: smallest member; depth; parent_conv_id: that of the parent (null for the root); n_convs: members, that is
    conversations that start with the node's turns; n_children; n_leaves: childless nodes in its subtree; saved_tokens:
    over its subtree, words of each node's last turn for every member but one; ends_sha256: digest of the ids of the
    members that end here. Conversations without turns are members of the root alone. No conversations give no rows.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    listed = write_and_read(conversations.select("conv_id", path.alias("path"), F.col("turns.words").alias("words")), "paths")
    distinct = id_lists(listed.select(F.unhex(F.sha2("path", 256)).alias("key"), "conv_id")).drop("key")
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([(c.split()[0], {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in NODES.split(", ")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((row[0], np.array(row[1], np.int64), *row[2:]))
                turns += len(row[1]) + 1
                if turns > PART_TURNS:
                    yield record_batch(part_of_trie(*zip(*held)), schema)
                    held, turns = [], 0
        if held:
            yield record_batch(part_of_trie(*zip(*held)), schema)

    nodes = write_and_read(listed.join(distinct, "conv_id").select("path", "words", "n", "conv_id", "ends_sha256")
                           .repartitionByRange(tasks, "path").sortWithinPartitions("path").mapInArrow(build, NODES), "trie")
    spines = merge_spines(nodes.where("key is not null"))
    parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    rest = nodes.where("key is null")
    hanging = rest.where("parent_key is not null").unionByName(spines.where("parent_key is not null")).join(parents, "parent_key").withColumn(
        "parent_conv_id", F.col("parent")).drop("parent")
    return rest.where("parent_key is null").unionByName(spines.where("parent_key is null")).unionByName(hanging).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def merge_spines(parts: DataFrame) -> DataFrame:
    """One NODES row per key from those of all parts, with the totals of whole subtrees.

    Totals are passed up 1, 2, 4, ... levels at a time, so a spine of any depth takes few rounds.
    """
    merged = write_and_read(parts.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("words").alias("words"),
        F.max("ends_sha256").alias("ends_sha256")), "spines")
    children = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more")).where("key is not null")
    n_children = F.col("n_children") + F.coalesce("more", F.lit(0))
    nodes = write_and_read(merged.join(children, "key", "left").select(
        "key", "parent_key", "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", n_children.alias("n_children"),
        (F.col("n_leaves") + (n_children == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "words", "ends_sha256"), "spines")
    sums = nodes.select("key", F.col("parent_key").alias("up"), "n_leaves", "saved_tokens")
    for _ in range(int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length()):
        passed = sums.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        further = sums.select(F.col("key").alias("up"), F.col("up").alias("next"))
        sums = write_and_read(sums.join(passed, "key", "left").join(further, "up", "left").select(
            "key", F.col("next").alias("up"), (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens")), "spine_sums")
    return nodes.drop("n_leaves", "saved_tokens").join(sums.drop("up"), "key").select(*nodes.columns)
