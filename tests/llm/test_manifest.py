"""The dataset manifest against a recursive version. All rows are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest

from dnsgrid.llm import dataset_manifest as M
from dnsgrid.session import new_run_dir

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root over ``nodes`` and for each of them its siblings up to there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf_at, i in enumerate(at):
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            paths[leaf_at] += [nodes[j] for j in run if j != i]
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: b"" if s is None else b"s" + s.encode())
    subs = {name: climb([leaf(r) for r in trees[name]]) for name in names}
    root, tops = climb([subs[name][0] for name in names])
    return sorted(((row[0], leaf(row), subs[name][0], root, path + top) for name, top in zip(names, tops)
                   for row, path in zip(trees[name], subs[name][1])), key=str)


def rows_of(sizes):
    rows = [(i * 7 % 1009, source, "en", None, f"text {i}\né", "clash") for source, n in sizes.items() for i in range(n)]
    return rows + [(None, "", None, None, None, None), (5, "", "", 0, "", ""), (5, "", "", 0, "", ""), (5, "", "", 1, "", "")]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 28, 82, 100])
def test_positions_are_the_order_of_completion(n):
    order = []

    def visit(level, place):
        if level:
            below = -(-n // 3 ** (level - 1))
            for child in range(3 * place, min(3 * place + 3, below)):
                visit(level - 1, child)
        order.append((level, place))
    visit(M.height(n), 0)
    assert [int(M.position(level, np.array([place]), n)[0]) for level, place in order] == list(range(len(order)))


@pytest.mark.parametrize("levels", [2, M.BUILDER_LEVELS])
def test_equals_recursive_version(spark, levels):
    rows = rows_of({None: 31, "b": 1, "é": 2, "a": 10, "Z": 9})
    docs, path = spark.createDataFrame(rows, DOCS).repartition(4), new_run_dir(spark, "test_manifest")
    M.write_manifest(docs, path, levels)
    found = M.check_documents(docs, path, levels).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found), key=str) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_and_missing_documents_fail(spark):
    rows = rows_of({"a": 40})
    docs, path = spark.createDataFrame(rows, DOCS), new_run_dir(spark, "test_manifest")
    M.write_manifest(docs, path)
    changed = docs.where("doc_id != 14 or doc_id is null").selectExpr(
        "doc_id", "source", "lang", "n_chars", "if(doc_id = 7, concat(text, ' '), text) text")
    found = {(r.doc_id, r.leaf): (r.verified, r.folded_root is None) for r in M.check_documents(changed, path).collect()}
    assert {d: v for (d, _), v in found.items() if not v[0]} == {7: (False, False), 14: (False, True)}
    assert len(found) == len(set(rows))


def test_one_document_and_none(spark):
    for rows in ([(1, "a", "en", 1, "x", "")], []):
        docs, path = spark.createDataFrame(rows, DOCS), new_run_dir(spark, "test_manifest")
        M.write_manifest(docs, path)
        found = M.check_documents(docs, path).collect()
        assert [(r.leaf, r.root, r.proof, r.verified) for r in found] == [(leaf(r), leaf(r), [], True) for r in rows]
