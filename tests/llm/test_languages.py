"""Word languages: probabilities against sums over all labellings, and texts that switch languages."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm.label_chain import LabelChain, word_features
from tabwright.llm.languages import fit_languages, label_languages, predict_languages


def test_probabilities_equal_sums_over_all_labellings():
    draw = np.random.default_rng(2)
    model = LabelChain(["a", "b", "c"])
    model.transitions = draw.normal(size=(3, 3))
    sizes = [4, 0, 1, 6, 4]
    first = np.cumsum([0, *sizes])
    scores = draw.normal(size=(first[-1], 3)) * 2
    got = model.probabilities(scores, first)
    for low, high in zip(first, first[1:]):
        expected = np.zeros((high - low, 3))
        for labels in product(range(3), repeat=int(high - low)):
            total = sum(scores[low + i, label] for i, label in enumerate(labels)) + sum(model.transitions[x, y] for x, y in zip(labels, labels[1:]))
            for i, label in enumerate(labels):
                expected[i, label] += np.exp(total)
        if high > low:
            assert got[low:high] == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_equal_words_have_equal_features_wherever_they_stand():
    features, starts = word_features(["ab", "xyz", "ab", "b"])
    parts = np.split(features, starts[1:])
    assert (parts[0] == parts[2]).all() and not (parts[0][:3] == parts[3]).all()


def made_up_language(letters, seed, count):
    """Texts of invented words with the given letters."""
    draw = np.random.default_rng(seed)
    return [" ".join("".join(draw.choice(list(letters), draw.integers(2, 8))) for _ in range(60)) for _ in range(count)]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(t, lang) for lang, letters in (("xa", "abcdeimn"), ("xb", "abcdeopř"), ("xc", "дежзи")) for t in made_up_language(letters, len(lang + letters), 80)]
    return spark.createDataFrame([(i, t, lang, 0) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, share int")


def test_texts_that_switch_languages(spark, labelled):
    one, other = made_up_language("abcdeimn", 77, 1)[0], made_up_language("дежзи", 78, 1)[0]
    words = one.split()[:30] + other.split()[:20] + one.split()[30:40]
    row = label_languages(spark.createDataFrame([(1, " 12. ".join(words))], "doc_id long, text string"), fit_languages(labelled)).first()
    assert [tuple(s) for s in row.spans] == [(0, 30, "xa"), (30, 20, "xc"), (50, 10, "xa")] and row.n_words == 60
    assert [s.lang for s in row.shares[:2]] == ["xa", "xc"] and row.shares[0].share == pytest.approx(2 / 3, abs=0.02)


def test_held_out_documents_are_told_apart(labelled):
    held_out = F.col("doc_id") % 4 == 0
    rows = predict_languages(labelled, held_out).join(labelled.select("doc_id", "lang"), "doc_id").collect()
    known = [r.lang_pred == r.lang for r in rows if r.held_out]
    assert len(rows) == 240 and len(known) == 60 and np.mean(known) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    # Labels of documents that are held out do not matter.
    changed = labelled.withColumn("lang", F.when(held_out, "xd").otherwise(F.col("lang")))
    assert {(r.doc_id, r.lang_pred) for r in rows} == {(r.doc_id, r.lang_pred) for r in predict_languages(changed, held_out).collect()}


def test_odd_rows(spark, labelled):
    long = " ".join(made_up_language("abcdeopř", 5, 1) * 3000)
    rows = [(1, None), (1, ""), (None, "12 ½ _ ² ٣"), (2, long), (3, "ř"), (3, "DEB. " * 9)]
    docs = spark.createDataFrame([(i, t, "xa", 5) for i, t in rows], "doc_id long, text string, lang string, score int")
    model = fit_languages(labelled)
    found = sorted((r.doc_id or 0, r.n_words, r.shares[0].lang if r.shares else None, len(r.spans) > 0) for r in label_languages(docs, model).collect())
    assert found[:4] == [(0, 0, None, False), (1, 0, None, False), (1, 0, None, False), (2, 180_000, "xb", True)]
    assert [f[:2] for f in found[4:]] == [(3, 1), (3, 9)] and all(f[3] for f in found[4:])
    assert label_languages(docs.limit(0), model).count() == 0
    unlabelled = predict_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False)).collect()
    assert len(unlabelled) == 6 and {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    one = predict_languages(docs, F.lit(False)).collect()
    assert {r.lang_pred for r in one} == {"xa", "und"}
