"""Passages that an earlier document already has, found by factoring every document against all others.

In a relative Lempel-Ziv parse a text becomes a row of factors, each the longest stretch that some reference text also
holds. Here all documents are reference text, indexed in blocks. A stretch of 13 words (a window) is filed under the
five-word sequence in it whose hash is smallest, its seed, so equal windows meet in one block whatever stands around
them; neighbouring windows mostly share a seed and travel together. A block tells for each window whether an earlier
document has it. A factor starts at the first such window and grows as long as the next one is known too. Every window
is looked up, also those that cross the end of a factor, so nothing depends on where the parse starts.

Every task first looks its own documents up among themselves and files each window only for the first document that
has it: a passage in a third of all documents costs one entry per task, not one per document. Windows are compared by
hashes of 64 bits within a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, map_rows
from dnsgrid.llm.near_duplicates import mix

WINDOW_WORDS = 13
SEED_WORDS = 5
# Words that a task looks up at once; longer texts are cut into overlapping parts.
PART_WORDS = 1 << 20
# Bytes of a window's hash that are stored besides that of its seed.
PRINT_BYTES = 5
ENTRIES = "block int, known boolean, docs binary, texts binary, starts binary, counts binary, seeds binary, prints binary"
RUNS = "doc_id long, text_crc long, start long, n long"


def word_parts(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Word hashes of a text in parts of at most PART_WORDS, each with the number of its first word.

    A part repeats the last words of the one before, so that every window lies whole in one of them.
    """
    words = (text or "").encode().split()
    step = PART_WORDS - WINDOW_WORDS + 1
    for at in range(0, max(1, len(words) - WINDOW_WORDS + 1), step):
        part = words[at:at + PART_WORDS]
        yield at, np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part))


def rolling(ids: np.ndarray, offsets: tuple[int, ...], size: int) -> np.ndarray:
    """One hash for every stretch of ``size`` items, made of the items at ``offsets``."""
    n = len(ids) - size + 1
    found = np.full(max(n, 0), size, np.uint64)
    for at in offsets if n > 0 else ():
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + ids[at:at + n])
    return found


def has_earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each item whether one with the same key belongs to a smaller document number."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.lexsort((docs, keys))
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    earliest = np.repeat(docs[order][first], np.diff(np.append(first, len(keys))))
    later = np.zeros(len(keys), bool)
    later[order] = docs[order] > earliest
    return later


def runs(chosen: np.ndarray, *groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of neighbouring chosen items that agree in all ``groups``."""
    at = np.flatnonzero(chosen)
    new = np.append(True, (np.diff(at) != 1) | np.logical_or.reduce([g[at][1:] != g[at][:-1] for g in groups]))[:len(at)]
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at)))


def index_part(doc_ids: list[int], crcs: list[int], starts: list[int], held: list[np.ndarray], blocks: int) -> list[tuple]:
    """Entries for every index block from the word hashes of some texts, and what is already known about them."""
    order = sorted(range(len(held)), key=lambda i: (doc_ids[i], starts[i]))
    sizes = np.array([len(held[i]) for i in order])
    ids = np.concatenate([held[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = rolling(ids, tuple(range(SEED_WORDS)), SEED_WORDS)
    seeds_inside = WINDOW_WORDS - SEED_WORDS + 1
    if len(grams) < seeds_inside:
        return []
    whole = owner[:len(ids) - WINDOW_WORDS + 1] == owner[WINDOW_WORDS - 1:]
    hashes = rolling(grams, (0, SEED_WORDS, seeds_inside - 1), seeds_inside)
    seed_at = np.arange(len(hashes)) + np.lib.stride_tricks.sliding_window_view(grams, seeds_inside).argmin(1)
    doc, crc, start = (np.array([c[i] for i in order], np.int64) for c in (doc_ids, crcs, starts))
    owner, place = owner[:len(hashes)], place[:len(hashes)]
    known = np.zeros(len(hashes), bool)
    known[whole] = has_earlier(hashes[whole], doc[owner[whole]])

    def entry(block: int, is_known: bool, first: np.ndarray, n: np.ndarray, seeds=b"", prints=b"") -> tuple:
        at = owner[first]
        return (block, is_known, np.diff(doc[at], prepend=0).tobytes(), crc[at].astype("<u4").tobytes(),
                (start[at] + place[first]).astype("<i4").tobytes(), n.astype("<i4").tobytes(), seeds, prints)

    out = []
    first, n = runs(known, owner)
    if len(first):
        out.append(entry(int(first[0]) % blocks, True, first, n))
    first, n = runs(whole & ~known, owner, seed_at)
    seeds = grams[seed_at[first]]
    block_of = (mix(seeds) % np.uint64(blocks)).astype(np.int64)
    short = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
    by_block = np.argsort(block_of, kind="stable")
    for part in np.split(by_block, np.flatnonzero(np.diff(block_of[by_block])) + 1):
        if len(part):
            out.append(entry(int(block_of[part[0]]), False, first[part], n[part], seeds[part].astype("<u8").tobytes(),
                             short[_stretches(first[part], n[part])].tobytes()))
    return out


def _stretches(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The indexes first, first + 1, ... of every run, one run after the other."""
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def look_up(rows: list[dict]) -> pa.RecordBatch:
    """Runs of windows of one index block that an earlier document has, from all its entries."""
    read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
    docs = np.concatenate([np.cumsum(d) for d in read("docs", "<i8")])
    texts, starts, counts = (np.concatenate(read(c, k)).astype(np.int64) for c, k in (("texts", "<u4"), ("starts", "<i4"), ("counts", "<i4")))
    found, sizes = [], [len(r["docs"]) // 8 for r in rows]
    known = np.repeat([r["known"] for r in rows], sizes)
    found.append((docs[known], texts[known], starts[known], counts[known]))
    docs, texts, starts, counts = docs[~known], texts[~known], starts[~known], counts[~known]
    if len(docs):
        prints = np.zeros((int(counts.sum()), 8), np.uint8)
        prints[:, :PRINT_BYTES] = np.concatenate(read("prints", np.uint8)).reshape(-1, PRINT_BYTES)
        entry = np.repeat(np.arange(len(docs)), counts)
        keys = mix(prints.view("<u8")[:, 0] + mix(np.concatenate(read("seeds", "<u8")))[entry])
        first, n = runs(has_earlier(keys, docs[entry]), entry)
        at = entry[first]
        found.append((docs[at], texts[at], starts[at] + first - (np.cumsum(counts) - counts)[at], n))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                      names=["doc_id", "text_crc", "start", "n"])


def known_windows(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Runs of windows that a document with a smaller doc_id has: (doc_id, text_crc, start, n), ``n`` windows from ``start``.

    ``text_crc`` tells texts with the same doc_id apart. Documents without a doc_id take no part. The index has as many
    ``blocks`` as the session has shuffle partitions by default.
    """
    blocks = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                for start, ids in word_parts(text):
                    if size + len(ids) > PART_WORDS and held:
                        yield packed(held)
                        held, size = [], 0
                    held.append((doc, crc32(text.encode()), start, ids))
                    size += len(ids)
        if held:
            yield packed(held)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        rows = index_part(*map(list, zip(*held)), blocks)
        kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 6]
        columns = zip(*rows) if rows else [[] for _ in kinds]
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                          names=[c.split()[0] for c in ENTRIES.split(", ")])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["block"] != held[0]["block"]:
                    yield look_up(held)
                    held = []
                held.append(row)
        if held:
            yield look_up(held)

    entries = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, ENTRIES)
    return entries.repartitionById(blocks, F.col("block")).sortWithinPartitions("block").mapInArrow(answer, RUNS)


def factors(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First word and length of the factors that runs of known windows (start, n) make up, in order."""
    out: list[list[int]] = []
    for start, n in sorted(windows):
        if out and start <= out[-1][1] - WINDOW_WORDS + 1:
            out[-1][1] = max(out[-1][1], start + n + WINDOW_WORDS - 1)
        else:
            out.append([start, start + n + WINDOW_WORDS - 1])
    return [(a, b - a) for a, b in out]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the words of windows that a document with a smaller doc_id has.

    One row per row of ``docs``: doc_id, n_words, n_removed, kept_text (the words left, joined by blanks) and ``factors``
    (first word and length of every known stretch). Words are runs without ASCII white space and compared as they are;
    windows are judged on the input. Null and empty texts have no words. Documents without a doc_id keep all their
    words and are no reference for others; nor are rows with the same doc_id for each other. Other columns are ignored.
    """
    found = known_windows(docs).groupBy("doc_id", "text_crc").agg(F.collect_list(F.struct("start", "n")).alias("windows"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "text_crc", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    joined = rows.join(found, ["doc_id", "text_crc"], "left").select("doc_id", "text", "windows.start", "windows.n")

    def cut(doc_ids, texts, starts, counts):
        out = []
        for doc, text, start, n in zip(doc_ids, texts, starts, counts):
            words = (text or "").encode().split()
            spans = factors(list(zip(start.tolist(), n.tolist())))
            kept, at = [], 0
            for first, size in spans:
                kept += words[at:first]
                at = max(at, first + size)
            kept += words[at:]
            out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode(), spans))
        return out

    return map_rows(joined, cut, "doc_id long, n_words long, n_removed long, kept_text string, "
                                 "factors array<struct<first_word: long, words: long>>")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest of its words."""
    return drop_repeated_passages(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
