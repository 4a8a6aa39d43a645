"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its set of five-word shingles, weighted by how often they occur. Every shingle throws points into random
registers at exponential intervals whose rate is its weight; the first point in a register names its shingle. Two
documents agree in a register with the probability Jaccard similarity of their weighted shingles. A shingle stops as
soon as its next point comes too late for every register.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, linked_in_buckets, map_rows
from dnsgrid.operators.geo import write_and_read

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# A pair at similarity 0.8 shares at least one of 24 bands of 6 registers with a probability of 0.999.
BANDS, BAND_ROWS = 24, 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit hash (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of a text in lower case, and how often each occurs.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = (text or "").lower().encode().split()
    ids = np.fromiter(map(crc32, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return ids, np.zeros(0, np.int64)
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = mix(found + ids[i:i + len(found)] + _STEP)
    return np.unique(found, return_counts=True)


def signatures(hashes: list[np.ndarray], weights: list[np.ndarray], registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash signatures, one row per weighted set; no set may be empty."""
    doc = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    item, rate = np.concatenate(hashes), np.concatenate(weights)
    state, time = item.copy(), np.zeros(len(item))
    best, owner = np.full(len(hashes) * registers, np.inf), np.zeros(len(hashes) * registers, np.uint64)
    latest = np.full(len(hashes), np.inf)
    while len(item):
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rate
        early = time < latest[doc]
        doc, item, rate, state, time = doc[early], item[early], rate[early], state[early], time[early]
        register = doc * registers + (mix(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, register, time)
        first = best[register] == time
        owner[register[first]] = item[first]
        latest = best.reshape(-1, registers).max(1)
    return owner.reshape(-1, registers)


def sketch(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, content, bands, n_shingles, shingles) for documents with words.

    ``content`` is equal for equal shingle sets, ``bands`` holds one hash per band, and ``shingles`` are 32-bit hashes.
    """
    def work(doc_ids, texts):
        found = [(d, *s) for d, t in zip(doc_ids, texts) if len((s := shingles(t))[0])]
        if not found:
            return []
        owners = signatures([h for _, h, _ in found], [1 + np.log(n) for _, _, n in found])
        keys = np.zeros((len(found), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_ROWS):
            keys = mix(keys + owners.reshape(-1, BANDS, BAND_ROWS)[:, :, i] + _STEP)
        return [(d, mix(h).sum().tobytes() + np.bitwise_xor.reduce(mix(h ^ _STEP)).tobytes(), k,
                 len(h), np.unique((h >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                for (d, h, _), k in zip(found, keys.view(np.int64))]

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, content binary, bands array<long>, n_shingles int, shingles array<int>")


def medoids(led: DataFrame, held: DataFrame) -> DataFrame:
    """Rows (lead, node) with the most typical member of each set as its new ``lead``.

    It has the fewest shingles in all by which it differs from the others. How often each shingle occurs in the set is enough
    to tell these sums, so no two members are compared.
    """
    rows = led.join(held, "node").select("lead", "node", F.explode("shingles").alias("shingle"))
    often = rows.groupBy("lead", "shingle").agg(F.count(F.lit(1)).alias("often"))
    members = led.groupBy("lead").agg(F.count(F.lit(1)).alias("members"))
    apart = rows.join(often, ["lead", "shingle"]).join(members, "lead").groupBy("lead", "node").agg(
        F.sum(F.col("members") - 2 * F.col("often")).alias("apart"))
    typical = apart.groupBy("lead").agg(F.min(F.struct("apart", "node"))["node"].alias("medoid"))
    return led.join(typical, "lead").select(F.col("medoid").alias("lead"), "node").distinct()


def split_by_rest(led: DataFrame, held: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Smaller buckets (key, node) and pairs (a, b) for sets of documents (lead, node), given their ``shingles`` by node.

    Every document is paired with the most typical one of its set. What two documents share lies inside that one or in the rest
    of both. A document that is no near copy of it shares too little with it to be a near copy of any other through that part
    alone, unless the other one is shorter. So further near copies share a shingle of their rests, which gives the buckets, or
    are found by length.
    """
    led = write_and_read(medoids(led, held), "led")
    inside, size = F.size(F.array_intersect("shingles", "lead_shingles")), F.size("shingles")
    parts = write_and_read(led.join(held, "node").join(held.select(F.col("node").alias("lead"), F.col("shingles").alias("lead_shingles")), "lead").select(
        "lead", "node", size.alias("size"), F.size("lead_shingles").alias("lead_size"),
        # The longest document that this one can be a near copy of by shingles of the typical one alone.
        (F.floor(inside * (1 + least) / least + 1e-6) - size).cast("int").alias("reach"),
        F.array_except("shingles", "lead_shingles").alias("rest")), "rests")
    keys = parts.select("lead", "node", F.explode("rest").alias("shingle")).select(F.xxhash64("lead", "shingle").alias("key"), "node").distinct()
    shortest = F.ceil(least * F.col("size") - 1e-6).cast("int")
    far = parts.where((F.col("reach") <= F.col("lead_size")) & (F.col("reach") >= shortest)).select(
        "lead", F.col("node").alias("far"), F.col("size").alias("far_size"), F.explode(F.sequence(shortest, "reach")).alias("size"))
    short = parts.select("lead", "node", "size", "reach").join(far, ["lead", "size"]).where("far_size <= reach").select("node", "far")
    pairs = led.select("node", F.col("lead").alias("far")).unionByName(short).where("node != far")
    return keys, pairs.select(F.least("node", "far").alias("a"), F.greatest("node", "far").alias("b")).distinct()


def group_documents(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Rows (doc_id, class_id): documents linked by chains of near copies share the smallest doc_id among them.

    Two documents are near copies when their sets of five-word shingles have a Jaccard similarity of at least
    ``least_similarity``. Null texts and texts without words are never copies. One row per row of ``docs``.
    """
    sketches = write_and_read(sketch(docs), "sketches")
    firsts = write_and_read(sketches.groupBy("content").agg(F.min("doc_id").alias("first")), "contents")
    members = write_and_read(sketches.select("doc_id", "content").join(firsts, "content").select("doc_id", "first"), "copies")
    distinct = sketches.select("doc_id", "bands", "n_shingles").join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    def confirm(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        compared = write_and_read(sketches.select("doc_id", "shingles").join(wanted, "doc_id", "left_semi"), "shingles")
        side = lambda c: compared.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_shingles"))
        both = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.size("a_shingles") + F.size("b_shingles") - both
        return pairs.join(side("a"), "a").join(side("b"), "b").where(both >= least_similarity * union).select("a", "b")

    buckets = distinct.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node"))
    held = sketches.select(F.col("doc_id").alias("node"), "shingles")
    sizes = distinct.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("traits"))
    groups = linked_in_buckets(buckets, confirm, sizes, lambda a, b: F.least(a, b) >= least_similarity * F.greatest(a, b),
                               lambda led: split_by_rest(led, held, least_similarity)).select(
        F.col("node").alias("first"), "root")
    classes = members.join(groups, "first", "left").select("doc_id", F.coalesce("root", "first").alias("class_id"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(classes.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return group_documents(documents(spark, data_dir, "doc_id", "text"))
