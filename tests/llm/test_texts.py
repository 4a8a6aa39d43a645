"""Operators on texts against plain Python versions. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dnsgrid.llm import bpe_codec, language_id, license_notices, quality_rules, token_archive, token_pieces
from dnsgrid.session import new_run_dir

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.VOCABULARY)
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], token_archive.VOCABULARY)
ODD_TEXTS = [None, "", " ", "\n\n", "x", "a  b   c\n \n d", "l'été 漢字🙂 <|endoftext|> don't", "ab" * 20_000, "same", "same"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_tree_encoder_equals_library():
    library, rng = Tokenizer.from_file(BYTE_BPE), random.Random(3)
    parts = ["a", "th", "'s", "'", " ", "  ", "\n", "é", "漢字", "🙂", "12", "!!", "<|endoftext|>", " the", "　", "\x1c"]
    encoder = bpe_codec.TreeEncoder(BYTE_BPE, leaf_chars=40)
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 300)))
        assert encoder([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_digests(odd_docs):
    library = Tokenizer.from_file(BYTE_BPE)
    for row in bpe_codec.round_trip(odd_docs, BYTE_BPE).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_new_words_are_encoded_together():
    library, rng = Tokenizer.from_file(WORD_BPE), random.Random(4)
    encoder = token_pieces.PieceEncoder(WORD_BPE, token_archive.pieces, token_archive.word_and_marks, token_archive.SEPARATOR)
    encode, sent = encoder.encode, []
    encoder.encode = lambda texts: sent.extend(texts) or encode(texts)
    words = ["".join(rng.choices("abcdeÉß", k=9)) for _ in range(1000)]
    text = " ".join(w + mark for w in words for mark in ("", ",", ".\n"))
    assert encoder([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(sent) < 20
    parts = ["a", "É", "İ", "ß", "Σ", "'s", "'", "~", " ~ ", " ", "\n", "\u0301", "\u0338", "क़", "1", "²", ".", ",", "=", "Й", "<|endoftext|>", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    assert [i.tolist() for i in encoder(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_archive_returns_ids_in_order(spark, odd_docs):
    path, library = new_run_dir(spark, "test_archive"), Tokenizer.from_file(WORD_BPE)
    token_archive.archive_round_trip(odd_docs, WORD_BPE, path)
    before = 0
    for row in token_archive.read_archive(spark, f"{path}/archive").orderBy("doc_id").collect():
        ids = library.encode(ODD_TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (before, ids)
        before += len(ids)


def test_code_lengths_fill_the_code_space():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 1 << 40])
    lengths = token_archive.code_lengths(counts, most_bits=6)
    assert lengths[0] == 0 and lengths.max() <= 6 and (0.5 ** lengths[1:]).sum() == 1
    assert list(token_archive.code_lengths(np.array([0, 4]))) == [0, 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    path = new_run_dir(spark, "test_empty")
    assert token_archive.archive_round_trip(none, WORD_BPE, path).count() == 0
    assert bpe_codec.round_trip(none, BYTE_BPE).count() == 0
    assert language_id.predict(none, language_id.learn_profiles(none)).count() == 0
    assert license_notices.scan(none).count() == 0
    model = quality_rules.fit(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_rules.assess(none, model).count() == 0


def test_languages(spark, odd_docs):
    english, german = "the cat and the dog ran to the house with them ", "der Hund und die Katze liefen zu dem Haus mit ihnen "
    rows = [(i, (english if i % 2 else german) * (1 + i), "en" if i % 2 else "de") for i in range(8)] + [(9, None, "en"), (10, "x", None)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "with the house and them"), (2, "mit der Katze und dem Haus"), (3, None), (4, "12 !?")],
                                "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict(new, profiles).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    assert language_id.predict(odd_docs, profiles).count() == len(ODD_TEXTS)


def test_quality_rules(spark, odd_docs):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["river", "stone", "light", "green", "walks", "under", "seven", "old"], k=60)) for _ in range(60)]
    poor = [" ".join(rng.choices(["BUY!!", "$$$", "NOW!!", "###", "WIN!!", "FREE!!", "***", "CASH"], k=60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None), (999, 1)], "doc_id long, quality int")
    rows = quality_rules.assess(docs, quality_rules.fit(docs, labels)).where("doc_id % 2 = 1").collect()
    assert all((r["good_probability"] >= 0.5) == (r["doc_id"] < 60) for r in rows)
    repeated = quality_rules.repeated_words(b"a b c d e x a b c d e".split())
    assert repeated == 10 and quality_rules.repeated_words(b"a a a a a a".split()) == 6
    odd = {r["doc_id"]: r for r in quality_rules.assess(odd_docs, quality_rules.fit(docs, labels)).collect()}
    assert odd[0]["n_words"] == 0 and odd[0]["base_failed"] and len(odd) == len(ODD_TEXTS)


def test_license_notices():
    text = "Some words before.\nLicensed under the Apache  License, Version 2.0.\nWe need a licence to fish. All rights reserved."
    found = license_notices.notices_in(text)
    assert [f[2] for f in found] == ["Apache-2.0", "all-rights-reserved"]
    assert text[found[0][0]:found[0][1]] == "Licensed under the Apache  License, Version 2.0"
    assert not license_notices.notices_in("Licensed under the Apache License, Version 7.5")


def test_every_license_notice_of_a_passage():
    text = "licensed under the MIT License. The data files are licensed under the Apache License, Version 2.0"
    assert [f[2] for f in license_notices.notices_in(text)] == ["MIT", "Apache-2.0"]
    bsd = "Copyright (c) A. All rights reserved.\n\n" + next(n for name, n in license_notices.NOTICES if name == "BSD")
    assert [f[2] for f in license_notices.notices_in(bsd)] == ["all-rights-reserved", "BSD"]


def test_each_known_license_notice_is_found():
    for name, notice in license_notices.NOTICES:
        for before, after in (("", ""), ("some other words " * 60, " and more of them" * 60)):
            found = license_notices.notices_in(before + notice + after)
            assert [(f[2], f[0]) for f in found] == [(name, len(before))], notice
