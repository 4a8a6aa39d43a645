"""Repeated passages against a brute-force version. All texts are made up for the tests."""

import random

import pytest

from dnsgrid.llm import repeated_passages as RP


def brute_force(rows):
    """(n_words, kept text) per row: words in 13-word windows that a smaller doc_id also has are gone."""
    first = {}
    words = [(d, (t or "").encode().split()) for d, t in rows]
    for doc, found in words:
        for i in range(len(found) - 12 if doc is not None else 0):
            key = tuple(found[i:i + 13])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, found in words:
        gone = set()
        for i in range(len(found) - 12 if doc is not None else 0):
            if first[tuple(found[i:i + 13])] < doc:
                gone.update(range(i, i + 13))
        out.append((doc, len(found), len(gone), b" ".join(w for i, w in enumerate(found) if i not in gone).decode()))
    return sorted(out, key=str)


def texts(seed, n=150, vocabulary=40):
    chance = random.Random(seed)
    word = lambda: f"w{chance.randrange(vocabulary)}é"
    passages = [[word() for _ in range(chance.choice([12, 13, 14, 20, 60]))] for _ in range(12)]
    rows = []
    for doc in range(n):
        found = []
        for _ in range(chance.randrange(5)):
            found += chance.choice(passages) if chance.random() < 0.6 else [word() for _ in range(chance.randrange(30))]
        rows.append((doc * 3 - 50, chance.choice([" ", "\n", " \t "]).join(found)))
    rows += [(1000, "same " * 400), (7, "same " * 30), (1001, None), (1002, ""), (1003, " "), (1004, "x" * 10_000),
             (None, rows[5][1]), (1005, rows[5][1]), (1005, rows[5][1]), (1005, rows[9][1] + " end"), (1006, "a b " * 20)]
    chance.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = texts(seed)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_words int").repartition(5)
    found = RP.drop_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found), key=str) == brute_force(rows)
    assert all(sum(f.words for f in r.factors) >= r.n_removed for r in found)


def test_size_of_parts_does_not_matter(monkeypatch):
    rows = [(d, t) for d, t in texts(9, 60) if d is not None and d != 1005]
    for part in (40, 1 << 20):
        known = {}
        monkeypatch.setattr(RP, "PART_WORDS", part)
        held = [(d, 0, at, ids) for d, t in rows for at, ids in RP.word_parts(t)]
        entries = [e for h in (held[::2], held[1::2]) for e in RP.index_part(*map(list, zip(*h)), 4)]
        names = [c.split()[0] for c in RP.ENTRIES.split(", ")]
        for block in range(4):
            if mine := [dict(zip(names, e)) for e in entries if e[0] == block]:
                for r in RP.look_up(mine).to_pylist():
                    known.setdefault(r["doc_id"], []).append((r["start"], r["n"]))
        removed = {d: sum(n for _, n in RP.factors(w)) for d, w in known.items()}
        assert removed == {d: gone for d, _, gone, _ in brute_force(rows) if gone}


def test_empty_table(spark):
    assert RP.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
