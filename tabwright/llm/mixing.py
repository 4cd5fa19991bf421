"""Mixing a corpus to target shares of tokens by domain.

A classifier fitted on a labelled table gives every document a soft membership in each domain. Each
document then gets a rate, the number of times that it should appear, so that the expected tokens by
domain match the targets with rates as close to even as the projected gradient leaves them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.classifier import TRAINING_ROWS, TokenClassifier, bounded_sample
from tabwright.llm.staging import read_table, staged
from tabwright.llm.words import count_words, plain_words

#: Target shares of tokens for the four languages of the corpus.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


@dataclass
class Mixture:
    """A fitted mixture: the domain classifier and the gradient steps that lead to the rates.

    ``miss`` is how far the worst domain stays from its target, as a share of all tokens.
    """

    domains: list[str]
    classifier: TokenClassifier
    steps: list[list[float]]
    miss: float = 0.0

    def rate(self, membership: Column) -> Column:
        """The rate of a document with these domain probabilities: all steps in turn, none below zero."""
        rate = F.lit(1.0)
        for step in self.steps:
            change = sum((membership[i] * F.lit(x) for i, x in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(0.0), rate - change)
        return rate


def _fit_rates(members: DataFrame, mixture: Mixture, shares: list[float], tolerance: float, passes: int) -> None:
    """Projected gradient descent on the squared misses of the targets, each relative to its domain's tokens.

    A pass sums one number per domain over all documents. A document's step is its expected share of
    the misses, which keeps the descent stable for any memberships.
    """
    names = range(len(shares))

    def totals() -> list[float]:
        rate = mixture.rate(F.col("membership"))
        sums = members.withColumn("weight", F.col("tokens") * rate).select(
            *(F.coalesce(F.sum(F.col("weight") * F.col("membership")[i]), F.lit(0.0)).alias(str(i)) for i in names)
        )
        return list(sums.first())

    size = totals()
    target = [share * sum(size) / sum(shares) for share in shares]
    reached = size
    while True:
        miss = [reached[i] - target[i] for i in names]
        mixture.miss = max(map(abs, miss), default=0.0) / max(sum(size), 1.0)
        if mixture.miss <= tolerance or len(mixture.steps) == passes:
            return
        mixture.steps.append([miss[i] / size[i] if size[i] else 0.0 for i in names])
        reached = totals()


def fit_mixture(
    docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], text_col: str = "text", domain_col: str = "domain",
    tolerance: float = 1e-3, passes: int = 30,
) -> tuple[Mixture, DataFrame]:
    """Fit rates to ``docs`` for target token shares by domain.

    ``labelled`` holds texts with their domain; rows of other domains and NULLs are ignored. Returns
    the mixture, whose ``miss`` tells whether the targets were reached, and the documents' columns other than the text with ``tokens``, ``membership`` and
    ``rate``. The whole corpus keeps its expected number of tokens. A domain without documents stays
    short of its target. Without labelled rows every document belongs to all domains alike. A document without words has no tokens and a rate by its prior membership.
    """
    domains = list(shares)
    label = F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1
    examples = labelled.where(F.col(domain_col).isin(domains))
    text = F.col(f"`{text_col}`")
    classifier = TokenClassifier(plain_words(text), len(domains), features=1 << 14, penalty=1e-3, sparse=0.0, passes=20)
    mixture = Mixture(domains, classifier.fit(examples, label), [])
    slim = [c for c in docs.columns if c not in (text_col, "tokens", "membership", "rate")]
    scored = classifier.score(docs.withColumn("tokens", count_words(text)), "membership")
    members = staged(scored.select(*slim, "tokens", "membership"), "members")
    _fit_rates(members, mixture, list(shares.values()), tolerance, passes)
    return mixture, members.withColumn("rate", mixture.rate(F.col("membership")))


def copies(rate: Column, key: Column) -> Column:
    """Whole number of appearances for a rate: its fraction is decided by the key's hash."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def reviewed_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``(text, domain)`` of at most ``rows`` documents that a review found good, with their language as domain."""
    good = bounded_sample(labels.where("quality = 1").select("doc_id"), "doc_id", rows)
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(F.broadcast(good), "doc_id")


def mix_documents(docs: DataFrame, labels: DataFrame, shares: Mapping[str, float] | None = None) -> DataFrame:
    """The documents, with all their columns, each as often as the fitted mixture wants it."""
    mixture, _ = fit_mixture(docs.select("doc_id", "text"), reviewed_texts(docs, labels), shares or LANGUAGE_SHARES)
    times = copies(mixture.rate(F.col("_membership")), F.col("doc_id"))
    scored = mixture.classifier.score(docs, "_membership").withColumn("_times", times)
    return scored.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")).drop("_copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Domain membership, rate and number of appearances of every document, and how far the fit stays from its targets."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    mixture, rated = fit_mixture(docs.select("doc_id", "source", "text"), reviewed_texts(docs, labels), LANGUAGE_SHARES)
    probability = [F.round(F.col("membership")[i], 6).alias(f"p_{name}") for i, name in enumerate(mixture.domains)]
    return rated.select("doc_id", "source", "tokens", *probability, "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"), F.lit(mixture.miss).alias("target_miss"))
