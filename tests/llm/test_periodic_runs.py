"""Periodic runs against a search that tries every period from every place."""

import hashlib
import random

from tabwright.llm.periodic_runs import collapse_runs, run_report


def every_run(words):
    """(start, length, period) of all runs, found by comparing all words that lie a period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    draw = random.Random(3)
    for _ in range(400):
        words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([1, 5, 6, 7, 30, 150]))]
        if draw.random() < 0.6:
            at = draw.randrange(len(words))
            period = draw.randrange(1, len(words) // 5 + 2)
            for i in range(at + period, len(words)):
                words[i] = words[i - period]
        yield words


def test_runs_and_the_text_left_equal_those_of_a_full_search(spark):
    texts = list(made_up_texts())
    docs = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows.values()) > 100
    for i, words in enumerate(texts):
        runs = every_run(words)
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].text == collapsed(words, runs)


def test_odd_rows(spark):
    long = " ".join(["start", *"xyz" * 60_000, "end"])
    rows = [(1, None, 0), (1, "", 1), (None, "a a a a a a a", 2), (2, "  é\té é é é é\x0b", 3), (3, long, 4), (4, "A a A a A a a", 5), (4, "b", 6)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    texts = sorted((r.doc_id or 0, r.n_words, r.text, len(r.runs)) for r in found.collect())
    assert texts == [(0, 7, "a", 1), (1, 0, "", 0), (1, 0, "", 0), (2, 6, "é", 1), (3, 180_002, "start x y z end", 1), (4, 1, "b", 0), (4, 7, "A a A a A a a", 0)]
    assert collapse_runs(found.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    words = "a a a a a a b c d c d c d c d e e e e e e e e".split()
    docs = spark.createDataFrame([(7, " ".join(words)), (8, "none here"), (9, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    first = rows[7]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 7, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,6,1\n7,8,2\n15,8,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d e").hexdigest()
    for row, text in ((rows[8], b"none here"), (rows[9], b"")):
        assert row.n_runs == 0 and row.start is row.length is row.period is row.exponent_milli is None
        assert row.runs_sha256 == hashlib.sha256(b"").hexdigest() and row.collapsed_sha256 == hashlib.sha256(text).hexdigest()
