"""Language identification by rank-order n-gram profiles.

The profile of a language lists its most frequent n-grams of one to three letters in order of frequency. A text gets
the language whose profile puts the text's own most frequent n-grams least out of place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents, map_rows

PROFILE_GRAMS = 300
# Labelled documents that profiles are learnt from, per language, chosen by a hash of doc_id.
SAMPLE_DOCS = 1000
UNDETERMINED = "und"
_CHUNK = 1 << 20
_EDGE = 1  # stands for everything between words; no letter has this code point


class _Letters:
    """Which code points are letters; built once per worker."""
    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        return cls.table


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text, packed into integers of 21 bits a letter, and how often each occurs."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = _Letters.get()[codes]
    codes = np.where(letters, codes, _EDGE)
    codes = codes[letters | np.concatenate([[True], letters[:-1]])] if len(codes) else codes
    codes = np.concatenate([[_EDGE], codes, [_EDGE]])
    found = []
    for at in range(0, len(codes) - 2, _CHUNK):  # chunks keep the sort of a very long text small
        a = codes[at:at + _CHUNK + 2]
        two = (a[:-1] << 21) | a[1:]
        found.append(np.unique(np.concatenate([a[1:-1][a[1:-1] != _EDGE], two[:-1], (two[:-1] << 21) | a[2:]]),
                               return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, at = np.unique(np.concatenate([g for g, _ in found] or [codes[:0]]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found] or [codes[:0]]), len(grams)).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int = PROFILE_GRAMS) -> np.ndarray:
    """The first ``n`` by falling count, then rising n-gram."""
    if len(grams) > n:
        least = np.partition(counts, -n)[-n]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:n]


def learn_profiles(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, np.ndarray]:
    """Profiles by language from ``labelled`` (doc_id, text, lang); rows without lang or letters teach nothing."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where("lang is not null").select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(
        F.col("nth") <= sample_docs).select("doc_id").distinct()
    texts = labelled.where("lang is not null").join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def work(langs, texts):
        by_lang: dict[str, list] = {}
        for lang, text in zip(langs, texts):
            by_lang.setdefault(lang, []).append(gram_counts(text))
        rows = []
        for lang, found in by_lang.items():
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in found]), len(grams))
            rows += [(lang, g, int(n)) for g, n in zip(grams.tolist(), counts)]
        return rows

    counts = map_rows(texts, work, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= PROFILE_GRAMS).toPandas()
    single = top[top["gram"] != _EDGE].sort_values(["lang", "rank"])
    return {lang: rows["gram"].to_numpy(np.int64) for lang, rows in single.groupby("lang") if len(rows)}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is 1 when the n-grams stand exactly where the profile has them and 0 when it has none of them. Texts
    that are null or hold no letter get ``und`` and 0; of equally near languages the first by name wins.
    """
    tables = []
    for lang in sorted(profiles):
        by_gram = np.argsort(profiles[lang])
        tables.append((lang, profiles[lang][by_gram], by_gram))

    def work(doc_ids, texts):
        rows = []
        for doc, text in zip(doc_ids, texts):
            grams = most_frequent(*gram_counts(text))
            if not tables or not (grams > _EDGE).any() or not any(map(str.isalpha, text or "")):
                rows.append((doc, UNDETERMINED, 0.0))
                continue
            place, best = np.arange(len(grams)), None
            for lang, known, rank in tables:
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                off = np.where(known[at] == grams, np.minimum(np.abs(rank[at] - place), PROFILE_GRAMS), PROFILE_GRAMS).sum()
                if best is None or off < best[0]:
                    best = off, lang
            rows.append((doc, best[1], 1 - float(best[0]) / (PROFILE_GRAMS * len(grams))))
        return rows

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The third of documents that profiles never see."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that are not held out."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
