"""Tokenizing through a cache of pieces: the library encodes each distinct piece once per worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Encoding, Tokenizer

# Distinct pieces remembered by one worker (about 250 bytes each); the cache starts anew when it is full.
CACHE_PIECES = 800_000
# Longer pieces are rarely seen again.
CACHE_CHARS = 64
# So many new pieces are encoded as one text, which takes far less time than each on its own.
JOINED_PIECES = 100


class PieceEncoder:
    """Token ids of texts, given a rule that cuts a text only where the tokenizer itself always cuts.

    ``parts`` may cut new pieces further, into parts that are found in many of them. ``separator`` is a character that always
    is a single token between two blanks, if the tokenizer drops blanks and has such a character.
    """

    def __init__(self, path: str, cut: Callable[[str], Iterable[str]], parts: Callable[[str], tuple[str, ...]] | None = None,
                 separator: str | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut, self.parts, self.separator, self.known = cut, parts, separator, {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.cut(t) for t in texts]
        if len(self.known) > CACHE_PIECES:
            self.known = {}
        known = self.known
        missing = set(chain.from_iterable(cut)).difference(known)
        if self.parts:
            # Parts are found twice instead of kept: so many small tuples would set off costly garbage collections.
            parts = set(chain.from_iterable(map(self.parts, missing))).difference(known)
            known.update(self.encoded(parts))
            known.update({piece: b"".join(map(known.__getitem__, self.parts(piece))) for piece in missing})
            missing |= parts
        else:
            known.update(self.encoded(missing))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in cut]
        for piece in missing:
            if len(piece) > CACHE_CHARS:
                del known[piece]
        return ids

    def encoded(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of each piece as 32-bit integers."""
        alone = [p for p in pieces if not self.separator or self.separator in p or len(p) > CACHE_CHARS]
        found = dict(zip(alone, (array("i", e.ids).tobytes() for e in self.encode(alone))))
        together = [p for p in pieces if p not in found]
        if together:
            between = f" {self.separator} "
            texts = [between.join([*together[i:i + JOINED_PIECES], ""]) for i in range(0, len(together), JOINED_PIECES)]
            ids = np.array(list(chain.from_iterable(e.ids for e in self.encode(texts))), np.int32)
            [end], data = self.encode([self.separator])[0].ids, ids.tobytes()
            ends = (np.flatnonzero(ids == end) * 4).tolist()
            found.update((p, data[a:b]) for p, a, b in zip(together, [0, *(e + 4 for e in ends)], ends))
        return found

    def encode(self, texts: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=4)
def cached_encoder(path: str, cut: Callable[[str], Iterable[str]], parts: Callable[[str], tuple[str, ...]] | None = None,
                   separator: str | None = None) -> PieceEncoder:
    return PieceEncoder(path, cut, parts, separator)
