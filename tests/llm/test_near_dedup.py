"""Near-duplicate groups against a comparison of all pairs."""

import random
from pathlib import Path

from tabwright.llm.near_dedup import near_duplicates, remove_near_duplicates
from tabwright.session import shared_root

WORDS = [f"w{i}" for i in range(400)]


def shingles(text, size):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def groups(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([2, 3, 5, 8, 30, 200]))) for _ in range(60)]
    for text in texts[:25]:
        for _ in range(6):
            words = text.split()
            for _ in range(draw.choice([0, 1, 1, 2, 6])):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts.append(" ".join(words))
    texts += ["", None, " \t\n ", "One", "one", "ÉTÉ", "été", "word " * 30_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (2, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle_words=size).collect()}
        assert found == groups(rows, size)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "a b c d", 1), (1, "a b c d", 1), (None, "a b c d", 1), (2, "a b c d", 1), (3, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    kept = remove_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 4


def test_small_sets_of_low_similarity_are_linked(spark):
    rows = [(2 * i + j, f"a{i} b{i} c{i} {'de'[j]}{i}") for i in range(200) for j in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, similarity=0.6, shingle_words=1).collect()}
    assert found == groups(rows, 1, 60)


def test_rows_that_share_an_id_are_removed_by_their_own_text(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l"), (2, None), (3, "g h i j k l m n o p q r")]
    kept = remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == set(rows) - {(2, "a b c d e f")}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_text_at_the_beginning_stay(spark):
    for texts in ([None], [None, "", "a b c"]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        assert sorted(r.doc_id for r in near_duplicates(docs).collect()) == list(range(len(texts)))


def test_intermediate_tables_take_less_room_than_the_texts(spark):
    draw = random.Random(8)
    texts = []
    for _ in range(400):
        words = draw.choices(WORDS, k=600)
        texts += [" ".join(words), " ".join(words[:-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def room():
        return sum(f.stat().st_size for f in Path(shared_root(spark).removeprefix("file:")).rglob("*.parquet"))

    before = room()
    found = near_duplicates(docs, shingle_words=2)
    assert room() - before < sum(map(len, texts)) / 2
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(len(texts))}
