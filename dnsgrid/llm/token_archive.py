"""Token ids stored as canonical, length-limited Huffman codes and read back through one lookup table.

Files: a Parquet folder ``blocks`` whose rows hold documents in ascending doc_id order, and ``codes`` with the code
length of every id. A block has the doc_ids and token counts of its documents, the packed code bits and, for every
CHECKPOINT_IDS ids of a document, the bit at which decoding can start. Blocks decode on their own, and all checkpoints
of a block decode in step. Spark writes and reads both folders, so any store that Spark knows will do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, map_rows, tokenizer_path
from dnsgrid.llm.token_pieces import cached_encoder
from dnsgrid.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Longest code: 2**16 table entries decode any id with one lookup, and up to 65,536 different ids fit.
MOST_BITS = 16
CHECKPOINT_IDS = 256
BLOCK_IDS = 1 << 20
# A character that is one token of its own between blanks.
SEPARATOR = "~"
WORD_AND_MARKS = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿА-я]+)([!-&(-/:-@\[-`{-~]*)")
BLOCK_SCHEMA = "run int, inner long, n long, doc_ids binary, n_tokens binary, checkpoints binary, bits binary"


def pieces(text: str) -> list[str]:
    """Pieces between blanks and line ends: the vocabulary drops white space and never joins tokens across it."""
    return [p for p in text.replace("\n", " ").split(" ") if p]


def word_and_marks(piece: str) -> tuple[str, ...]:
    """A word in lower case and the marks after it, or the piece as it is.

    The vocabulary ignores case and never joins letters and marks, except after an apostrophe. Other alphabets are left
    out, as some of their letters become several characters in lower case or when normalised.
    """
    found = WORD_AND_MARKS.fullmatch(piece)
    return (found[1].lower(), found[2]) if found else (piece,)


def split_halves(ids: np.ndarray) -> bytes:
    """The lower 16 bits of all ids, then the upper ones, which are mostly zero and so take no room compressed."""
    return ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def joined(halves: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(halves, "<u2").reshape(2, -1).T).view("<u4").ravel()


def encode_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Rows (doc_id, ids): the token ids of each whole text and then ``end_id``, as from ``split_halves``."""

    def work(doc_ids, texts):
        encoded = cached_encoder(tokenizer, pieces, word_and_marks, SEPARATOR)([t or "" for t in texts])
        return [(d, split_halves(np.append(i, end_id))) for d, i in zip(doc_ids, encoded)]

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, ids binary")


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(joined(ids))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    rows = encoded.select("ids").mapInPandas(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Best code lengths of at most ``most_bits`` for the ids that occur (package-merge); 0 for the others."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << most_bits:
        raise ValueError(f"{len(used)} different ids need codes of more than {most_bits} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(most_bits):
        merged = np.concatenate([single, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(single))
        merged = merged[by_weight]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(single) - 2
    for is_single in reversed(levels):  # an id gets one bit for each level at which it is among the lightest
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, order = np.zeros(len(lengths), np.uint64), np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        widths = np.left_shift(1, MOST_BITS - lengths[order].astype(np.int64))
        starts = np.cumsum(widths) - widths
        codes[order] = starts >> (MOST_BITS - lengths[order].astype(np.int64))
    return codes


def pack(held: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> list[tuple[bytes, bytes]]:
    """For each id array its code bits, most significant first, and the bit of every CHECKPOINT_IDS-th id."""
    counts = np.array([len(ids) for ids in held])
    ids = np.concatenate(held)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    firsts, lasts = np.cumsum(counts) - counts, np.cumsum(counts) - 1
    used = ends[lasts] - (ends - size)[firsts]
    begin = np.cumsum((used + 31) // 32 * 32) - (used + 31) // 32 * 32  # every array starts a new 32-bit word
    at = ends - size + np.repeat(begin - (ends - size)[firsts], counts)
    word = at >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(codes[ids] << (64 - (at & 31) - size).astype(np.uint64), first)  # bits never overlap
    words = np.zeros(int(begin[-1] + used[-1]) // 32 + 3, np.uint64)
    words[word[first]] += sums >> np.uint64(32)
    words[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    data = words.astype(">u4").tobytes()
    return [(data[b // 8:(b + u + 31) // 32 * 4], (at[f:l + 1:CHECKPOINT_IDS] - b).astype("<i8").tobytes())
            for b, u, f, l in zip(begin.tolist(), used.tolist(), firsts.tolist(), lasts.tolist())]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every MOST_BITS-bit window the id whose code starts it, and the length of that code."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = np.left_shift(1, MOST_BITS - lengths[order].astype(np.int64))
    ids = np.zeros(1 << MOST_BITS, np.uint32)
    filled = np.repeat(order, widths)
    ids[:len(filled)] = filled
    return ids, lengths[ids].astype(np.int64)


def unpack(bits: bytes, starts: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of a block: step by step the next id after every checkpoint; ``counts`` says how many each one has."""
    ids, sizes = table
    words = np.frombuffer(bits + bytes(8), ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    place = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint32)
    order = np.argsort(-counts, kind="stable")  # checkpoints that have ended are at the end
    at, place, left = starts[order], place[order], np.searchsorted(-counts[order], -np.arange(1, CHECKPOINT_IDS + 1), "right")
    for step, n in enumerate(left.tolist()):
        if not n:
            break
        at = at[:n]
        shift = (64 - MOST_BITS - (at & 31)).astype(np.uint64)
        window = ((pairs[at >> 5] >> shift) & np.uint64((1 << MOST_BITS) - 1)).astype(np.int64)
        out[place[:n] + step] = ids[window]
        at = at + sizes[window]
    return out


def write_archive(encoded: DataFrame, path: str, runs: int | None = None) -> None:
    """Write ``encoded`` (doc_id, ids as from encode_ids, stored) below ``path``, which must not exist yet.

    Documents are dealt into ``runs`` ranges of doc_id, by default as many as the session has shuffle partitions, and
    their bits, not their ids, are what is shuffled. ``inner`` counts the ids of a run before a block.
    """
    spark = encoded.sparkSession
    lengths = code_lengths(id_counts(encoded))
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)})
                          ).coalesce(1).write.parquet(f"{path}/codes")
    codes = canonical_codes(lengths)

    def packed(doc_ids, held):
        ids = [joined(h) for h in held]
        return [(d, len(i), *p) for d, i, p in zip(doc_ids, ids, pack(ids, lengths, codes))]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, run, inner = [], 0, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if held and (size >= BLOCK_IDS or row.run != run):
                    yield block(held, size, inner)
                    held, size, inner = [], 0, inner + size
                if row.run != run:
                    run, inner = row.run, 0
                held.append(row)
                size += row.n
        if held:
            yield block(held, size, inner)

    def block(held: list, size: int, inner: int) -> pd.DataFrame:
        begin = np.cumsum([0, *(len(h.bits) * 8 for h in held)])
        checkpoints = np.concatenate([np.frombuffer(h.checkpoints, "<i8") + b for h, b in zip(held, begin)])
        return pd.DataFrame([{"run": held[0].run, "inner": inner, "n": size,
                              "doc_ids": np.array([h.doc_id for h in held], "<i8").tobytes(),
                              "n_tokens": np.array([h.n for h in held], "<i8").tobytes(),
                              "checkpoints": checkpoints.astype("<i8").tobytes(), "bits": b"".join(h.bits for h in held)}])

    runs = runs or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = encoded.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs) if runs > 1 else []
    run = F.size(F.filter(F.lit(sorted({int(b) for b in bounds})).cast("array<long>"), lambda b: b < F.col("doc_id")))
    map_rows(encoded.select("doc_id", "ids"), packed, "doc_id long, n long, bits binary, checkpoints binary").withColumn(
        "run", run).repartitionById(runs, F.col("run")).sortWithinPartitions("run", "doc_id").mapInPandas(
        blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of an archive; ``start`` counts the ids of all documents before.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/codes").toPandas().sort_values("id")
    lengths = stored["bits"].to_numpy(np.uint8)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    totals = blocks.groupBy("run").agg(F.sum("n").alias("n")).toPandas().sort_values("run")  # one row per run
    before = dict(zip(totals["run"], totals["n"].cumsum() - totals["n"]))

    def rows(runs, inner, doc_ids, n_tokens, checkpoints, bits):
        out, table = [], decode_table(lengths)
        for run, ahead, docs, counts, starts, data in zip(runs, inner, doc_ids, n_tokens, checkpoints, bits):
            counts = np.frombuffer(counts, "<i8")
            ends, parts = np.cumsum(counts), -(-counts // CHECKPOINT_IDS)
            per_start = np.full(int(parts.sum()), CHECKPOINT_IDS)
            per_start[np.cumsum(parts) - 1] = counts - (parts - 1) * CHECKPOINT_IDS
            ids = unpack(data, np.frombuffer(starts, "<i8"), per_start, table).astype("<u4")
            first = int(before[run]) + ahead
            out += [(d, first + e - n, n, ids[e - n:e].tobytes())
                    for d, e, n in zip(np.frombuffer(docs, "<i8").tolist(), ends.tolist(), counts.tolist())]
        return out

    return map_rows(blocks.select("run", "inner", "doc_ids", "n_tokens", "checkpoints", "bits"), rows,
                    "doc_id long, start long, n_tokens long, ids binary")


def archive_round_trip(docs: DataFrame, tokenizer: str, path: str) -> DataFrame:
    """Write the token ids of ``docs`` to an archive at ``path`` and describe each document as read back from it.

    One row per row of ``docs``; null and empty texts hold the end id alone; documents of one doc_id follow each other.
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    spark, stored = docs.sparkSession, f"{path}/ids"
    encode_ids(docs, tokenizer).write.option("compression", "zstd").parquet(stored)
    write_archive(spark.read.parquet(stored), f"{path}/archive")
    return read_archive(spark, f"{path}/archive").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the token ids of every document and read them back."""
    return archive_round_trip(documents(spark, data_dir, "doc_id", "text"), tokenizer_path(VOCABULARY),
                              new_run_dir(spark, "token_archive"))
