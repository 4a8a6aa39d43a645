"""Nearest vectors by cosine: Hilbert orderings give close candidates, block bounds complete them exactly.

Vectors are projected to a few dimensions and sorted along several shifted Hilbert curves, each range-partitioned. The
neighbours of a query in every ordering are merged and ranked again by true cosine. The weakest of its best ones is a
bound: blocks of the first ordering that cannot hold anything nearer are skipped, all others are searched, so the
result is the exact one also for vectors without any neighbourhood structure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dnsgrid.operators.geo import write_and_read
from dnsgrid.sources.tables import read_table

NEAREST = 5
ORDERINGS = 3
AXES, AXIS_BITS = 8, 7
WINDOW_ROWS = 64
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
# Rounding of a matrix product; scores that decide the result are computed pair by pair.
SLACK = 1e-9
_PAIR_SCHEMA = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Positions on the Hilbert curve of rows of ``cells``, integers of ``bits`` bits per axis."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        low = (1 << level) - 1
        for axis in x:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def usable(vector: Column) -> Column:
    """Whether a vector takes part: present, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def best_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray,
               nearest: int) -> pd.DataFrame:
    """Each query's ``nearest`` best rows, ties to the smaller id, that reach the score ``least`` of the query.

    Equal vectors are scored once, and only their smallest ids can be in a result.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, first, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[by_group], np.arange(len(first) + 1))
    unit = lambda m: m / np.sqrt((m * m).sum(1))[:, None]
    scores = unit(queries) @ unit(vectors[first]).T
    deep = min(nearest + 1, scores.shape[1])  # one more, since a query's own row does not count
    floor = np.maximum(np.partition(scores, -deep, axis=1)[:, -deep], least) - SLACK
    found = []
    for q, near in zip(*np.nonzero(scores >= floor[:, None])):
        members = by_group[starts[near]:min(starts[near + 1], starts[near] + nearest + 1)]
        found.append((np.full(len(members), q), members))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    q, row = (np.concatenate(part) for part in zip(*found))
    q, row = q[ids[row] != query_ids[q]], row[ids[row] != query_ids[q]]
    pairs = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[row], "score": cosines(queries[q], vectors[row])})
    return pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(nearest)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def with_keys(vectors: DataFrame, width: int) -> DataFrame:
    """Rows (vec_id, vector, is_query, keys): one Hilbert position per ordering."""
    axes = np.random.default_rng(7).standard_normal((width, AXES))
    shifts = np.random.default_rng(8).random((ORDERINGS, AXES)) * 0.25

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            m = _matrix(batch["vector"]) if len(batch) else np.zeros((0, width))
            place = (m / np.sqrt((m * m).sum(1))[:, None]) @ axes / 6 + 0.375  # nearly all within 0 to 0.75
            cells = [np.clip((place + s) * (1 << AXIS_BITS), 0, (1 << AXIS_BITS) - 1).astype(np.int64) for s in shifts]
            yield batch.assign(keys=list(np.stack([hilbert_keys(c) for c in cells], 1)))

    return vectors.mapInPandas(run, "vec_id long, vector array<double>, is_query boolean, keys array<long>")


def window_candidates(keyed: DataFrame, ordering: int, nearest: int, reach: int = WINDOW_ROWS) -> DataFrame:
    """The best of the ``reach`` rows on either side of each query in one ordering."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, done = None, 0
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            yield from search(held, done, len(held) - reach)
            done = max(done, len(held) - reach)
            cut = max(0, done - reach)
            held, done = held.iloc[cut:].reset_index(drop=True), done - cut
        if held is not None:
            yield from search(held, done, len(held))

    def search(held: pd.DataFrame, start: int, end: int) -> Iterator[pd.DataFrame]:
        ids = held["vec_id"].to_numpy()
        for at in np.flatnonzero(held["is_query"].to_numpy()[:max(end, 0)]):
            if at >= start:
                near = slice(max(0, at - reach), at + reach + 1)
                yield best_pairs(ids[at:at + 1], _matrix(held["vector"][at:at + 1]), ids[near], _matrix(held["vector"][near]),
                                 np.array([-2.0]), nearest)

    key = F.col("keys")[ordering].alias("key")
    return keyed.select(key, "vec_id", "vector", "is_query").repartitionByRange(
        _tasks(keyed), "key", "vec_id").sortWithinPartitions("key", "vec_id").mapInPandas(run, _PAIR_SCHEMA)


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows (vec_id, vector, least), in the order they come, into blocks with their mean direction and width."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                m = _matrix(part["vector"])
                unit = m / np.sqrt((m * m).sum(1))[:, None]
                mean = unit.mean(0)
                mean = mean / np.sqrt(mean @ mean) if mean.any() else unit[0]
                yield pd.DataFrame([{"ids": part["vec_id"].to_numpy(np.int64).tobytes(), "vectors": m.tobytes(),
                                     "least": part["least"].to_numpy(np.float64).tobytes(), "mean": mean.tobytes(),
                                     "width": float(np.arccos(np.clip(unit @ mean, -1, 1)).max())}])

    return rows.select("vec_id", "vector", "least").mapInPandas(
        run, "ids binary, vectors binary, least binary, mean binary, width double")


def ranked(pairs: DataFrame, nearest: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)


def search(embeddings: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other vectors of every query row: (query_id, rank, vec_id, score), rank from 1.

    ``embeddings`` has vec_id and embedding. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those of another length than most. Equal scores go to the smaller vec_id.
    """
    rows = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    keyed = write_and_read(with_keys(rows.where(F.size("vector") == width), width), "vector_keys")
    near = window_candidates(keyed, 0, nearest)
    for ordering in range(1, ORDERINGS):
        near = near.unionByName(window_candidates(keyed, ordering, nearest))
    near = write_and_read(ranked(near, nearest), "vector_windows")
    bounds = near.where(F.col("rank") == nearest).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    queries = keyed.where("is_query").join(bounds, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(-2.0)))
    query_blocks = write_and_read(in_blocks(queries, QUERY_BLOCK_ROWS), "query_blocks")
    sorted_rows = keyed.withColumn("key", F.col("keys")[0]).withColumn("least", F.lit(0.0)).repartitionByRange(
        _tasks(keyed), "key", "vec_id").sortWithinPartitions("key", "vec_id")
    blocks = write_and_read(in_blocks(sorted_rows, BLOCK_ROWS), "vector_blocks")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids, vectors = np.frombuffer(b.ids, np.int64), np.frombuffer(b.vectors).reshape(-1, width)
                query_ids, wanted = np.frombuffer(b.query_ids, np.int64), np.frombuffer(b.queries).reshape(-1, width)
                least = np.frombuffer(b.query_least)
                to_mean = wanted @ np.frombuffer(b.mean) / np.sqrt((wanted * wanted).sum(1))
                nearest_angle = np.maximum(0, np.arccos(np.clip(to_mean, -1, 1)) - b.width)
                open_ = np.cos(nearest_angle) >= least - SLACK
                if open_.any():
                    yield best_pairs(query_ids[open_], wanted[open_], ids, vectors, least[open_], nearest)

    pairs = blocks.select("ids", "vectors", "mean", "width").crossJoin(query_blocks.select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("least").alias("query_least")))
    found = pairs.repartition(_tasks(keyed)).mapInPandas(run, _PAIR_SCHEMA)
    return ranked(found.unionByName(near.select("query_id", "vec_id", "score")), nearest).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return search(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 50 == 0)
