"""License notices in documents, found by how much each known notice helps to compress a passage.

Passages around license vocabulary are compressed with Zstandard, once plainly and once with each known notice as a raw
dictionary. Of the notices whose wording the passage really has around such a word, the one with the fewest differences is
reported, and among equals the one that saves most bytes in relation to what the notice itself takes.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, map_rows

_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
        "either version {} of the License, or (at your option) any later version")
# Standard wording of common public licenses: license name and notice. Each has a word of _VOCABULARY.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "released into the public domain under CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
)
_VOCABULARY = re.compile(r"licen[sc]|rights\s+reserved|permission\s+is|redistribution\s+and|public\s+domain", re.IGNORECASE)
_WORD = re.compile(r"\w+")
# A notice reaches at most so far from any of its words, with room for line ends, comment signs and added words.
_REACH = 3 * max(len(notice) for _, notice in NOTICES) // 2
# Share of a notice's words that may be missing or in between; words with a digit must all be there.
MOST_DIFFERENT = 0.05


@lru_cache(maxsize=1)
def _compressors() -> tuple[list, zstandard.ZstdCompressor]:
    plain = dict(level=19, write_content_size=False, write_checksum=False, write_dict_id=False)
    make = lambda **more: zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters.from_level(19, write_content_size=False), **more)
    known = []
    alone = make()
    for name, notice in NOTICES:
        data = notice.lower().encode()
        raw = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.append((name, [m.group() for m in _WORD.finditer(notice.lower())], make(dict_data=raw), len(alone.compress(data))))
    return known, alone


def wording_differences(notice: list[str], passage: list[str]) -> tuple[list[str], list[str], int, int]:
    """Words of the notice that the passage lacks, words it has in between, and the span of the match in the passage."""
    same = [b for b in SequenceMatcher(None, notice, passage, autojunk=False).get_matching_blocks() if b.size]
    if not same:
        return notice, [], 0, 0
    kept = {i for b in same for i in range(b.a, b.a + b.size)}
    used = {i for b in same for i in range(b.b, b.b + b.size)}
    start, end = same[0].b, same[-1].b + same[-1].size
    return ([w for i, w in enumerate(notice) if i not in kept], [passage[i] for i in range(start, end) if i not in used],
            start, end)


def notices_in(text: str) -> list[tuple[int, int, str, float, list[str], list[str]]]:
    """Notices of a text in order: start and end offset, license, share of the notice saved, missing and added words."""
    found, done = [], 0
    for hit in _VOCABULARY.finditer(text):
        if hit.start() < done:
            continue
        begin = max(done, hit.start() - _REACH)
        passage = text[begin:hit.end() + _REACH]
        words = list(_WORD.finditer(passage))
        lower = [w.group().lower() for w in words]
        at = next(i for i, w in enumerate(words) if begin + w.end() > hit.start())
        known, alone = _compressors()
        data, size, matches = passage.lower().encode(), None, []
        for name, notice, compressor, own in known:
            most = int(MOST_DIFFERENT * len(notice))
            low = max(0, at - len(notice) - most)
            missing, added, first, last = wording_differences(notice, lower[low:at + len(notice) + most])
            if (first + low <= at < last + low and len(missing) + len(added) <= most
                    and not any(re.search(r"\d", w) for w in missing + added)):
                size = size or len(alone.compress(data))
                share = (size - len(compressor.compress(data))) / own
                matches.append((len(missing) + len(added), -share, name, first + low, last + low, missing, added))
        if matches:
            _, share, name, first, last, missing, added = min(matches)
            done = begin + words[last - 1].end()
            found.append((begin + words[first].start(), done, name, float(-share), missing, added))
    return found


def scan(docs: DataFrame) -> DataFrame:
    """One row per notice: (doc_id, start, end, license, saved, missing_words, added_words).

    ``start`` and ``end`` are character offsets in the text. Documents without a notice, and null texts, give no row.
    """
    def work(doc_ids, texts):
        return [(d, *n) for d, t in zip(doc_ids, texts) for n in notices_in(t or "")]

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, start long, end long, license string, saved double, missing_words array<string>, "
                    "added_words array<string>")


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan(documents(spark, data_dir, "doc_id", "text"))
