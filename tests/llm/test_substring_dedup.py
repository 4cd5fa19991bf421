"""Removal of repeated passages against a scan with a set of all earlier windows."""

import random

import numpy as np

from tabwright.llm.fm_index import FMIndex
from tabwright.llm.substring_dedup import remove_repeats


def expected(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out[i] = (len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode())
    return out


def test_removed_words_equal_those_of_a_scan(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    passages = [draw.choices(words, k=n) for n in (19, 20, 21, 60, 60)]
    rows = []
    for i in range(80):
        text = draw.choices(words, k=draw.randrange(60))
        for passage in draw.choices(passages, k=draw.randrange(3)):
            at = draw.randrange(len(text) + 1)
            text[at:at] = passage
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(text)))
    rows += [(100, rows[7][1]), (101, "same " * 70), (102, None), (103, ""), (104, "Same " * 25), (105, "x" * 3_000_000 + " tail")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == expected(rows, 20)


def test_rows_without_text_at_the_beginning_stay(spark):
    for texts in ([None], [None, "", "a b c"]):
        rows = list(enumerate(texts))
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == expected(rows, 20)


def test_texts_that_share_an_id_are_judged_apart(spark):
    passage, tail = " ".join(f"p{i}" for i in range(25)), " ".join(f"t{i}" for i in range(30))
    rows = [(1, passage), (2, f"{tail} {passage}"), (2, "short text"), (2, "short text"), (3, " ".join(f"u{i}" for i in range(60)))]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_removed, r.text) for r in found.collect()) == [
        (1, 0, passage), (2, 0, "short text"), (2, 0, "short text"), (2, 25, tail), (3, 0, rows[4][1])
    ]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_counts_patterns():
    text = np.random.default_rng(1).integers(1, 4, 500)
    index = FMIndex(text, 4)
    patterns = np.array([[1, 2, 3, 1], [3, 3, 3, 3], [2, 1, 2, 1]])
    low, high = index.search(patterns)
    windows = np.lib.stride_tricks.sliding_window_view(text, 4)
    assert (high - low).tolist() == [int((windows == p).all(axis=1).sum()) for p in patterns]
