"""Document quality from the text, its site and its section of the site.

A classifier gives each document's own evidence. Sites and their sections have rates of bad
documents of their own, which grouped aggregation estimates and shrinks: a section towards its site,
and a site towards the whole corpus, the more so the fewer documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.classifier import TRAINING_ROWS, TokenClassifier, bounded_sample
from tabwright.llm.staging import read_table, staged
from tabwright.llm.words import plain_words

#: Bounds on evidence, so that no single source of it decides beyond recall.
FLOOR = 1e-4
#: Characters at the beginning of a word that count as its stem.
STEM_LENGTHS = (4, 6)


def quality_tokens(text: Column) -> Column:
    """The text's words, their beginnings, and its share of shouted, symbol-laden and repeated words.

    Beginnings stand for stems, which matter where a language builds many forms of one word.
    """
    words = plain_words(text)
    distinct = F.array_distinct(words)
    size = F.greatest(F.size(words), F.lit(1))

    def grade(name: str, count: Column) -> Column:
        return F.concat(F.lit(f"<{name}>"), F.least(F.round(count * 8 / size), F.lit(8)).cast("int").cast("string"))

    body = F.coalesce(text, F.lit(""))
    shape = F.array(
        grade("shouted", F.regexp_count(body, F.lit(r"\p{Lu}{2,}"))),
        grade("symbols", F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s.,]+"))),
        grade("distinct", F.size(distinct)),
    )
    stems = [F.transform(distinct, lambda w, n=n: F.concat(F.lit("^"), F.left(w, F.lit(n)))) for n in STEM_LENGTHS]
    return F.concat(distinct, *stems, shape)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(FLOOR)), F.lit(1 - FLOOR))
    return F.ln(p / (1 - p))


def _site_rates(scored: DataFrame, prior_documents: float) -> DataFrame:
    """``(of_site, of_section, corpus, p_site)``: the corpus rate of bad documents, and each section's, shrunk twice."""
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p_text").alias("bad"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("bad").alias("site_bad"))
    corpus = sites.agg((F.sum("site_bad") / F.sum("site_n")).alias("corpus"))
    prior = F.lit(float(prior_documents))
    above = (F.col("site_bad") + prior * F.col("corpus")) / (F.col("site_n") + prior)
    sites = sites.join(F.broadcast(corpus)).select(F.col("site").alias("of_site"), "corpus", above.alias("above"))
    rate = (F.col("bad") + prior * F.col("above")) / (F.col("n") + prior)
    joined = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site")))
    return joined.select("of_site", F.col("section").alias("of_section"), "corpus", rate.alias("p_site"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, site: Column, section: Column, id_col: str = "doc_id", text_col: str = "text",
    prior_documents: float = 50.0, threshold: float = 0.5, training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Judge every document; returns one row per input row without its text.

    ``labels`` has ``(id_col, bad)`` with bad 0 or 1; NULL labels are ignored. The result has the id,
    ``text_hash``, ``site``, ``section``, ``p_text`` (the classifier's probability that the document
    is bad), ``p_site`` (the shrunken rate of its section), ``p_bad`` (both combined) and ``kept``
    (whether that lies below the threshold). A document without words has no evidence of its own and
    takes its section's rate. Documents without site or section form one of their own. Unless labels
    of both kinds exist, every document is kept, with NULL probabilities. An empty table gives an
    empty result.
    """
    known = labels.where("bad is not null").select(id_col, "bad")
    sample = bounded_sample(known, id_col, training_rows)
    text = F.col(f"`{text_col}`")
    examples = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
    slim = [F.col(id_col), F.xxhash64(text).alias("text_hash"), site.alias("site"), section.alias("section")]
    if known.select("bad").distinct().count() < 2 or examples.select("bad").distinct().count() < 2:
        unknown = [F.lit(None).cast("double").alias(name) for name in ("p_text", "p_site", "p_bad")]
        return docs.select(*slim, *unknown, F.lit(True).alias("kept"))
    classifier = TokenClassifier(quality_tokens(text)).fit(examples, F.col("bad"))
    empty = F.coalesce(F.trim(text), F.lit("")) == ""
    rows = docs.select(*slim, empty.alias("empty"), text)
    scored = staged(classifier.score(rows, "classes").select(*rows.columns[:-1], F.col("classes")[1].alias("p_text")), "scored")

    rates = _site_rates(scored, prior_documents)
    same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    own = F.when(F.col("empty"), 0.0).otherwise(_logit(F.col("p_text")) - _logit(F.col("corpus")))
    joined = scored.join(rates, same).withColumn("p_bad", 1 / (1 + F.exp(-(own + _logit(F.col("p_site"))))))
    return joined.select(id_col, "text_hash", "site", "section", "p_text", "p_site", "p_bad", (F.col("p_bad") < threshold).alias("kept"))


def reviewed_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, bad)`` from reviews: bad if of low quality or toxic, NULL if either is not known to be fine."""
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 0)
    return labels.select("doc_id", bad.alias("bad"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of documents with their source as site, and its part in one language as section."""
    return judge_quality(docs, reviewed_labels(labels), F.col("source"), F.col("lang"))


def remove_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the quality verdict keeps."""
    bad = judge_documents(docs, labels).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(bad.distinct(), same, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document, with the evidence that led to it."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("text_hash")
