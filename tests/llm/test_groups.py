"""Duplicate search, mixing, vectors and web archives against plain Python versions. All rows are made up for the tests."""

import base64
import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from dnsgrid.llm import common, domain_mixing, near_duplicates, vector_search, web_archive
from dnsgrid.operators import groups
from dnsgrid.operators.geo import write_and_read
from dnsgrid.session import new_run_dir


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_connected_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 502), (502, 500), (7, 7)]
    got = dict(common.connected_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500, 502: 500}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(groups, "write_and_read", lambda df, label: stored.append(label) or write_and_read(df, label))
    got = groups.connected_groups(spark.range(1000).selectExpr("id a", "id + 1 b"))
    assert got.where("root = 0").count() == 1001
    assert stored.count("group_step") <= 5


def test_near_duplicate_classes(spark):
    rng = random.Random(1)
    base, other = _words(rng, 200), _words(rng, 200)
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 20)]
    rows = [(5, " ".join(base)), (6, " ".join(base).upper()), (7, " ".join(other)), (8, None), (9, ""), (10, ""), (11, "one two"),
            (12, "one  two"), (13, " ".join(base[:100] + other[:100]))] + [(20 + i, t) for i, t in enumerate(edited)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int")
    got = dict(near_duplicates.group_documents(docs).collect())
    assert got == {5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 11, 13: 13} | {20 + i: 5 for i in range(10)}
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    ones = np.ones(300)
    x, y = near_duplicates.signatures([near_duplicates.mix(a), near_duplicates.mix(b)], [ones, ones], registers=4096)
    assert abs((x == y).mean() - 0.5) < 0.04


def test_rates_meet_targets(spark):
    rng = random.Random(4)
    vocabulary = {"news": _words(rng, 30), "code": _words(rng, 30)}
    rows = [(i, " ".join(rng.choices(vocabulary["news" if i % 4 else "code"], k=50))) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "news" if i % 4 else "code") for i in range(80)] + [(81, None)], "doc_id long, domain string")
    out = domain_mixing.mix(docs, labelled, {"news": 0.5, "code": 0.5})
    news, code, least, n = out.select(F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[0]),
                                      F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[1]), F.min("rate"), F.count("*")).first()
    assert news == pytest.approx(5000, rel=0.01) and code == pytest.approx(5000, rel=0.01) and least >= 0 and n == 202
    held_out = out.where("doc_id between 100 and 199").select("doc_id", (F.col("p")[0] > 0.5).alias("news")).collect()
    assert all(r["news"] == bool(r["doc_id"] % 4) for r in held_out)
    assert domain_mixing.mix(docs.limit(0), labelled, {"news": 0.5, "code": 0.5}).count() == 0


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((400, 16)).round(3)
    vectors[100:200] = vectors[7]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.search(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.sqrt((vectors ** 2).sum(1))[:, None]
    for query in range(0, 400, 50):
        score = (unit @ unit[query]).round(12)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == best
    assert {r["query_id"] for r in got} == set(range(0, 400, 50))
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0


def test_web_archive_rebuilds_records(spark):
    rows = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (4, "http://c", ""), (5, "http://d", "z")]
    pages, path = spark.createDataFrame(rows, "page_id long, url string, html string"), new_run_dir(spark, "test_warc")
    web_archive.write_archive(pages, path)
    got = {r["page_id"]: r for r in web_archive.describe_records(spark, path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    records = dict(web_archive.read_records(spark, path).collect())
    for i, record in records.items():
        header, http, body = bytes(record).split(b"\r\n\r\n", 2)
        assert int(header.split(b"Content-Length: ")[1]) == len(http) + 4 + len(body) - 4 and body.endswith(b"\r\n\r\n")
    assert records[1].endswith("<p>é</p>\r\n\r\n".encode()) and b"\r\nX: y" not in records[3]


def test_link_search_tests_every_pair_of_a_bucket(spark):
    buckets = spark.range(600).select(F.lit(1).cast("long").alias("key"), F.col("id").alias("node"))
    got = common.linked_in_buckets(buckets, lambda pairs: pairs.where("(a = 123 and b = 456) or (a = 7 and b = 599)")).collect()
    assert dict(got) == {123: 123, 456: 123, 7: 7, 599: 7}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_impossible_pairs_are_not_compared(spark):
    buckets = spark.range(40).select(F.lit(1).cast("long").alias("key"), F.col("id").alias("node"))
    traits = buckets.select("node", (F.col("node") % 20).alias("traits"))
    seen = []

    def confirm(pairs):
        seen.extend(pairs.collect())
        return pairs

    got = dict(common.linked_in_buckets(buckets, confirm, traits, lambda a, b: a == b).collect())
    assert got == {i: i % 20 for i in range(40)} and {b - a for a, b in seen} == {20}


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    assert write_and_read(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").count() == 7
    until = time.monotonic() + 20
    while (left := {f for f in files() - before if f.endswith(".data")}) and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left) <= 1  # the count that reads the table has a shuffle of its own


def test_many_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(12)
    base, texts = _words(rng, 140), []
    for i in range(400):
        words = list(base[:140 - rng.choice([0, 0, 0, 1, 3])])
        for at in rng.sample(range(len(words)), i % 8):
            words[at] = _words(rng, 1)[0]
        texts.append(" ".join(words))
    sets = [set(near_duplicates.shingles(t)[0].tolist()) for t in texts]
    root = list(range(400))
    for b in range(400):
        for a in range(b):
            if root[a] != root[b] and (both := len(sets[a] & sets[b])) >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    compared, pairs = [], common._pairs

    def counted(*args):
        found = write_and_read(pairs(*args), "counted")
        compared.append(found.count())
        return found

    monkeypatch.setattr(common, "_pairs", counted)
    got = dict(near_duplicates.group_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert got == dict(enumerate(root)) and len(set(root)) > 50 and sum(compared) < 20_000
