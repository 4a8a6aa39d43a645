"""Document quality: countable rules first, then a calibrated n-gram classifier with a fixed threshold.

The classifier is a logistic regression over hashed word n-grams (one and two words) and character n-grams (three
bytes), trained on labelled documents and calibrated on labelled documents that it was not trained on.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, map_rows
from dnsgrid.sources.tables import read_table

BUCKET_BITS = 16
# Labelled documents used per class, chosen by a hash of doc_id; every fourth of them only calibrates.
SAMPLE_DOCS = 1000
KEEP_PROBABILITY = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LESS = np.uint64(64 - BUCKET_BITS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window which the text has more than once."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        window = (window ^ (window >> np.uint64(29))) * _ODD + ids[i:i + n]
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW_WORDS):
        covered[i:i + n] |= starts
    return int(covered.sum())


def buckets(data: bytes, words: list[bytes]) -> np.ndarray:
    """The hash bucket of every word, word pair and three-byte sequence of a text."""
    ids = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    pairs = ids[:-1] * np.uint64(31) + ids[1:] + np.uint64(1 << 40)
    chars = (raw[:-2] << np.uint64(16)) | (raw[1:-1] << np.uint64(8)) | raw[2:] | np.uint64(1 << 41)
    return (np.concatenate([ids, pairs, chars]) * _ODD >> _LESS).astype(np.int64)


@dataclass
class Model:
    """Weights by bucket, applied to the mean over a text's n-grams, and the line that turns it into log odds."""
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, found: np.ndarray) -> float:
        mean = float(self.weights[found].mean()) if len(found) else 0.0
        return 1 / (1 + np.exp(-np.clip(self.slope * mean + self.offset, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Train on ``labels`` (doc_id, quality 1 good or 0 poor); labels without a document or a value are left out.

    At most ``sample_docs`` documents of each class are used. With only one class, or none, every document gets the
    probability of that class (1 without labels).
    """
    by_hash = lambda q: labels.where(F.col("quality") == q).select("doc_id", "quality").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    chosen = by_hash(1).unionByName(by_hash(0))

    def work(doc_ids, qualities, texts):
        rows = []
        for doc, quality, text in zip(doc_ids, qualities, texts):
            data = (text or "").encode()
            found, counts = np.unique(buckets(data, data.split()), return_counts=True)
            if len(found):
                rows.append((doc, quality, found.tolist(), (counts / counts.sum()).tolist()))
        return rows

    rows = map_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text"),
                    work, "doc_id long, quality int, found array<int>, share array<float>").toPandas().sort_values("doc_id")
    share_good = {r["quality"]: r["count"] for r in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    if rows["quality"].nunique() < 2:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, -50.0 if (rows["quality"] == 0).any() else 50.0)
    calibrates = np.arange(len(rows)) % 4 == 3
    if rows[calibrates]["quality"].nunique() < 2:
        calibrates = np.ones(len(rows), bool)
        weights = _weights(rows)
    else:
        weights = _weights(rows[~calibrates])
    return _calibrated(weights, rows[calibrates], share_good)


def _weights(rows, steps: int = 120, rate: float = 0.5, shrink: float = 1e-4) -> np.ndarray:
    """Logistic regression by full-batch gradient steps scaled per bucket (Adam)."""
    sizes = rows["found"].map(len).to_numpy()
    at, share = np.concatenate(rows["found"].to_numpy()), np.concatenate(rows["share"].to_numpy()).astype(np.float64)
    good = rows["quality"].to_numpy(np.float64)
    starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes)
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(rows)
    w, mean, square = np.zeros(1 << BUCKET_BITS), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = np.add.reduceat(w[at] * share, starts)
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - good) * balance
        slope = np.bincount(at, error[row] * share, len(w)) + shrink * w / len(w)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def _calibrated(weights: np.ndarray, rows, counts: dict[int, int]) -> Model:
    """Fit log odds = slope * mean weight + offset (Platt scaling), weighted to the share of each class in all labels."""
    x = np.array([float(weights[f] @ np.asarray(s, np.float64)) for f, s in zip(rows["found"], rows["share"])])
    good = rows["quality"].to_numpy(np.float64)
    n_good, n_poor = good.sum(), len(good) - good.sum()
    weight = np.where(good == 1, counts.get(1, 1) / n_good, counts.get(0, 1) / n_poor)
    weight /= weight.mean()
    goal = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    spread = x.std() or 1.0
    data, line = np.stack([x / spread, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ line, -50, 50)))
        curve = (data * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ data + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, data.T @ (weight * (p - goal)) + 1e-3 * line), -2, 2)
    return Model(weights.astype(np.float32), float(line[0] / spread), float(line[1]))


def assess(docs: DataFrame, model: Model, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The rule figures and the verdict for each row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space. ``base_failed``: fewer than 10 words, or over 20 % of them in repeated
    five-word windows. ``kept``: not failed, and the probability of good quality reaches ``keep_probability``. A null
    text has no words and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(doc_ids, texts):
        rows, good = [], shared.value
        for doc, text in zip(doc_ids, texts):
            text = text or ""
            data = text.encode()
            words = data.split()
            lines = [x for x in data.split(b"\n") if x.strip()]
            repeated = repeated_words(words)
            failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
            p = float(good.probability(buckets(data, words)))
            rows.append((doc, len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated, failed, not failed and p >= keep_probability, p))
        return rows

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                    "base_failed boolean, kept boolean, good_probability double")


def labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", ["doc_id", "quality"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document with a model trained on the labelled ones."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return assess(docs, fit(docs, labelled_quality(spark, data_dir)))
