"""Document rates that bring a corpus to target domain weights, with soft domain membership.

A classifier trained on a labelled table gives every document a probability for each domain. Its tokens count towards
all domains in these proportions. Projected gradient steps then fit nonnegative rates (how often to use a document) so
that the expected tokens of each domain meet the target. All steps are DataFrame operations; a gradient step sends one
number per domain to the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.llm.common import documents
from dnsgrid.operators.geo import write_and_read
from dnsgrid.sources.tables import read_table

# Labelled documents that the classifier learns from, chosen by a hash of doc_id, and terms that it looks at.
SAMPLE_DOCS = 6000
TERMS = 400
LEAST_TERM_DOCS = 5
MOST_STEPS = 40
CLOSE_ENOUGH = 1e-6
DOMAINS = ("good", "poor", "toxic")
TARGETS = {"good": 0.96, "poor": 0.02, "toxic": 0.02}


def words(text: Column) -> Column:
    """Blank-separated words in lower case; an empty array for null."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def terms(found: Column) -> Column:
    """What the classifier sees of a text: its distinct words, and its distinct word endings of two characters."""
    return F.array_union(found, F.transform(found, lambda w: F.concat(F.lit("~"), F.right(w, F.lit(2)))))


def learn(docs: DataFrame, labelled: DataFrame, domains: tuple[str, ...], sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Term weights: one row (term, w array<double>) per term, and one with a null term for the constant.

    ``labelled`` has rows (doc_id, domain). The terms are those whose documents spread over the domains least like
    all documents do (chi-square). With fewer than two domains among the labelled documents there is only the constant.
    """
    spark = docs.sparkSession
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    chosen = labelled.select("doc_id", index.cast("double").alias("label")).where("label >= 0").dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    sample = write_and_read(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", terms(words(F.col("text"))).alias("terms")), "labelled_terms")
    sizes = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    total = sum(sizes.values())
    schema = "term string, w array<double>"
    if len(sizes) < 2:
        constant = [20.0 if i in sizes else 0.0 for i in range(len(domains))]
        return spark.createDataFrame([(None, constant)], schema)
    seen = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == i).alias(f"n{i}") for i in sizes])
    distance = reduce(lambda a, b: a + b, [
        F.pow(F.col(f"n{i}") - F.col("n") * (size / total), F.lit(2)) / (F.col("n") * (size / total))
        for i, size in sizes.items()])
    best = [r["term"] for r in seen.where(F.col("n") >= LEAST_TERM_DOCS).orderBy(F.desc(distance), "term").limit(TERMS).collect()]
    if not best:
        constant = [float(np.log(sizes.get(i, 0) + 0.5)) for i in range(len(domains))]
        return spark.createDataFrame([(None, constant)], schema)
    vocabulary = F.array(*map(F.lit, best))
    present = F.transform(vocabulary, lambda t: F.array_contains("hits", t).cast("double"))
    hits = write_and_read(sample.select("label", F.array_intersect("terms", vocabulary).alias("hits")), "term_hits")
    rows = hits.select("label", array_to_vector(present).alias("features"))
    model = LogisticRegression(family="multinomial", regParam=0.003, maxIter=40).fit(rows)
    weights, constant = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    missing = len(domains) - len(constant)
    weights = np.pad(weights, ((0, missing), (0, 0)))
    constant = np.pad(constant, (0, missing))
    constant[[i for i in range(len(domains)) if i not in sizes]] = -50.0
    return spark.createDataFrame([(None, constant.tolist()), *zip(best, weights.T.tolist())], schema)


def memberships(docs: DataFrame, weights: DataFrame, n_domains: int) -> DataFrame:
    """Rows (row_id, doc_id, n_tokens, p): the words of each document and its probability for every domain.

    ``row_id`` tells rows of the same doc_id apart by their text.
    """
    table = weights.where("term is not null").select("term", *[F.col("w")[i].alias(f"w{i}") for i in range(n_domains)])
    constant = weights.where("term is null").first()["w"]
    found = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "doc_id", words(F.col("text")).alias("words"))
    each = found.select("row_id", "doc_id", F.size("words").cast("long").alias("n_tokens"),
                        F.explode_outer(terms(F.col("words"))).alias("term"))
    scores = each.join(F.broadcast(table), "term", "left").groupBy("row_id", "doc_id").agg(
        F.max("n_tokens").alias("n_tokens"), *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(n_domains)])
    odds = [F.col(f"s{i}") + constant[i] for i in range(n_domains)]
    top = F.greatest(*odds) if n_domains > 1 else odds[0]
    shares = [F.exp(o - top) for o in odds]
    whole = reduce(lambda a, b: a + b, shares)
    return scores.select("row_id", "doc_id", "n_tokens", F.array(*[s / whole for s in shares]).alias("p"))


def fit_rates(members: DataFrame, targets: list[float], growth: float = 1.0) -> DataFrame:
    """``members`` with the column ``rate``: the nonnegative rates nearest to the target tokens per domain.

    The targets are shares of ``growth`` times all tokens, and rates start at ``growth``. Each step goes down the
    gradient of the squared distance, weighted by the inverse overlap of the domains among documents still in use, and
    back to nonnegative rates; with this weighting a step of 1 fits any corpus.
    """
    n = len(targets)
    tokens = F.col("n_tokens").cast("double")
    total = float(members.agg(F.sum(tokens)).first()[0] or 0)
    if not total:
        return members.withColumn("rate", F.lit(float(growth)))
    goal, steps = np.array(targets) / sum(targets) * total * growth, []

    def rate() -> Column:
        down = lambda r, g: F.greatest(F.lit(0.0), r - reduce(lambda a, b: a + b, [F.col("p")[i] * g[i] for i in range(n)]))
        taken = F.array(*[F.array(*map(F.lit, s)) for s in steps])
        return F.aggregate(taken, F.lit(float(growth)), down) if steps else F.lit(float(growth))

    for _ in range(MOST_STEPS):
        p = [F.col("p")[i] for i in range(n)]
        sums = np.array(members.withColumn("rate", rate()).agg(
            *[F.sum(tokens * F.col("rate") * a) for a in p],
            *[F.sum(F.when(F.col("rate") > 0, tokens * a * b).otherwise(0.0)) for a in p for b in p]).first(), float)
        off = sums[:n] - goal
        if np.abs(off).max() <= CLOSE_ENOUGH * total:
            break
        overlap = sums[n:].reshape(n, n) + np.eye(n) * total * 1e-6
        steps.append(np.linalg.solve(overlap, off).tolist())
    return members.withColumn("rate", rate())


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], growth: float = 1.0) -> DataFrame:
    """Rows (row_id, doc_id, n_tokens, p, rate) for the distinct rows of ``docs`` (doc_id, text).

    ``p`` has the probabilities of the domains in the order of ``targets``. Documents without words count nothing and
    keep a rate like any other.
    """
    domains = tuple(targets)
    members = write_and_read(memberships(docs, learn(docs, labelled, domains), len(domains)), "memberships")
    return fit_rates(members, list(targets.values()), growth)


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents as (doc_id, domain): toxic, else poor or good by their quality; unlabelled ones are left out."""
    return read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]).select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
            F.col("quality") == 1, "good").alias("domain")).where("domain is not null")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every document that brings the corpus to TARGETS."""
    return mix(documents(spark, data_dir, "doc_id", "text"), labelled_domains(spark, data_dir), TARGETS).select(
        "doc_id", "n_tokens", *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(TARGETS)], "rate")
