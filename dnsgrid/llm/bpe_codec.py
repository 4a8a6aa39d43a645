"""Byte-level BPE encoding and decoding of whole texts, long texts by tree concatenation.

A long text is halved until its parts are short, the parts are encoded together, and neighbours are joined: the text
around a join is encoded again, in a growing window, until the window starts and ends with tokens that both sides
already have there. Tokens of BPE depend only on their neighbours, so the joined ids are those of the whole text.
The cuts may fall anywhere, also inside a run of a million characters without a blank.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, map_rows, tokenizer_path
from dnsgrid.llm.token_pieces import cached_encoder

VOCABULARY = "byte_bpe_50k.json"
LEAF_CHARS = 8192
# First window on each side of a join; longer than any special token.
WINDOW_CHARS = 48
# A blank after a character that is no white space always starts a new piece of the byte-level split pattern.
_CUT = re.compile(r"(?<=[^\s\x85])(?= )")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id: vocabulary entries through the byte alphabet, special tokens as their own text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    alphabet, entries = byte_alphabet(), spec["model"]["vocab"]
    table = [b""] * (max([*entries.values(), *special]) + 1)
    for token, i in entries.items():
        table[i] = special[i] if i in special else bytes(map(alphabet.__getitem__, token))
    for i, content in special.items():
        table[i] = content
    return table


class TreeEncoder:
    """Encodes texts of any length with the vocabulary file at ``path``."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.encode = cached_encoder(path, _CUT.split)
        self.bytes, self.leaf = token_bytes(path), leaf_chars
        self.lengths = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        parts = [self.halves(t) for t in texts]
        encoded = iter(self.encode([p for ps in parts for p in ps]))
        return [self.joined([(p, next(encoded)) for p in ps]) for ps in parts]

    def halves(self, text: str) -> list[str]:
        if len(text) <= self.leaf:
            return [text]
        return self.halves(text[:len(text) // 2]) + self.halves(text[len(text) // 2:])

    def joined(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """Join neighbours level by level until one part is left."""
        while len(parts) > 1:
            parts = [(parts[i][0] + parts[i + 1][0], self.join(*parts[i], *parts[i + 1])) if i + 1 < len(parts)
                     else parts[i] for i in range(0, len(parts), 2)]
        return parts[0][1]

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        window = WINDOW_CHARS
        while window < max(len(left), len(right)):
            tail, head = left[-window:].encode(), right[:window].encode()
            i = self.start_in(left_ids, tail)
            j = self.end_in(right_ids, head)
            if i is not None and j is not None:
                (start, skipped), (end, taken) = i, j
                middle = self.encode([(tail[skipped:] + head[:taken]).decode()])[0]
                if (len(middle) > 4 and np.array_equal(middle[:2], left_ids[start:start + 2])
                        and np.array_equal(middle[-2:], right_ids[end - 2:end])):
                    return np.concatenate([left_ids[:start], middle, right_ids[end:]])
            window *= 2
        return self.encode([left + right])[0]

    def start_in(self, ids: np.ndarray, tail: bytes) -> tuple[int, int] | None:
        """The first token that starts inside ``tail`` at a character: its index and offset in ``tail``."""
        ends = np.cumsum(self.lengths[ids[-len(tail):]][::-1])
        for back in range(int(np.searchsorted(ends, len(tail), "right")), 2, -1):
            at = len(tail) - int(ends[back - 1])
            if tail[at] & 0xC0 != 0x80:
                return len(ids) - back, at
        return None

    def end_in(self, ids: np.ndarray, head: bytes) -> tuple[int, int] | None:
        """The last token that ends inside ``head`` at a character: the index after it and its end in ``head``."""
        ends = np.cumsum(self.lengths[ids[:len(head)]])
        for n in range(int(np.searchsorted(ends, len(head), "right")), 2, -1):
            at = int(ends[n - 1])
            if at == len(head) or head[at] & 0xC0 != 0x80:
                return n, at
        return None


@lru_cache(maxsize=2)
def tree_encoder(path: str) -> TreeEncoder:
    return TreeEncoder(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, ids): the token ids of each whole text; a null text counts as empty."""
    def work(doc_ids, texts):
        return list(zip(doc_ids, tree_encoder(tokenizer)([t or "" for t in texts])))

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, ids, text): the text that the ids stand for, special tokens included."""
    def work(doc_ids, ids):
        table = token_bytes(tokenizer)
        return [(d, i, b"".join(map(table.__getitem__, i.tolist())).decode("utf-8", "replace")) for d, i in zip(doc_ids, ids)]

    return map_rows(encoded.select("doc_id", "ids"), work, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256`` the decoded text in UTF-8. One row per
    input row; null and empty texts have no tokens. Columns besides doc_id and text are ignored.
    """
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(documents(spark, data_dir, "doc_id", "text"), tokenizer_path(VOCABULARY))
