"""The conversation trie against a brute-force version. All turns are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from dnsgrid.llm import conversation_trie as T


def expected(conversations):
    members, children = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
            if d:
                children.setdefault(turns[:d - 1], set()).add(turns[:d])
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children.get(node, ())]
        words = len(node[-1][1].encode().split()) if node else 0
        ends = sorted(c for c in members[node] if conversations[c] == node)
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                      sum(r[5] for r in below) or 1, sum(r[6] for r in below) + (len(members[node]) - 1) * words,
                      sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(rows.values(), key=str)


def conversations(seed, n=300):
    chance = random.Random(seed)
    turn = lambda: (chance.choice(["user", "assistant", ""]), chance.choice(["", "a", "a b", "é\n漢 c"]))
    found = {i * 7 % 1000: tuple(turn() for _ in range(chance.choice([1, 2, 3, 6]))) for i in range(n)}
    return found | {c: (("user", "hot start"), ("user", "same")) for c in range(1000, 1200)} | {
        c: tuple(("user", str(i % 5)) for i in range(60 + c % 2)) for c in range(1200, 1203)}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    found = conversations(seed)
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in found.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(6)
    assert sorted(map(tuple, T.trie_nodes(T.turn_lists(messages)).collect()), key=str) == expected(found)


def test_conversations_without_turns_and_none_at_all(spark):
    kind = "conv_id long, turns array<struct<key: binary, words: int>>"
    found = T.trie_nodes(spark.createDataFrame([(5, []), (3, []), (9, [(b"k" * 16, 4)])], kind)).collect()
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, found), key=str) == [(3, 0, None, 3, 1, 1, 0, digest("3,5")), (9, 1, 3, 1, 0, 1, 0, digest("9"))]
    assert T.trie_nodes(spark.createDataFrame([], kind)).count() == 0


def test_find_close():
    chance = random.Random(4)
    for _ in range(50):
        signs, open_nodes = [1], 1
        while open_nodes:
            signs.append(1 if chance.random() < 0.48 and len(signs) < 300 else -1)
            open_nodes += signs[-1]
        stack, closes = [], {}
        for i, sign in enumerate(signs):
            if sign == 1:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opens = np.array(sorted(closes))
        assert T.Parentheses(np.array(signs)).find_close(opens).tolist() == [closes[i] for i in opens]
