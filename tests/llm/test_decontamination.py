"""Benchmark windows in documents."""

from tabwright.llm.decontamination import contamination, remove_contaminated

ITEM = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"


def measure(spark, docs, items):
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}


def test_windows_are_found_wherever_they_stand(spark):
    middle = " ".join(ITEM.split()[1:14])
    docs = [
        (1, f"before, {ITEM.upper()}! after"), (2, middle), (3, " ".join(ITEM.split()[:12])), (4, None), (5, ""),
        (6, "x " * 400 + middle), (7, f"{ITEM} {ITEM}"), (8, "shortÉ item"), (9, "shorté item"),
    ]
    found = measure(spark, docs, [(10, ITEM), (9, ITEM), (11, "ShortÉ ITEM"), (12, None), (13, "...")])
    assert found == {
        1: (17, 15, ["10", "9"], True), 2: (13, 13, ["10", "9"], True), 3: (12, 0, [], False), 4: (0, 0, [], False), 5: (0, 0, [], False),
        6: (413, 13, ["10", "9"], False), 7: (30, 30, ["10", "9"], True), 8: (2, 2, ["11"], True), 9: (2, 0, [], False),
    }


def test_repeated_rows_and_no_items(spark):
    docs = spark.createDataFrame([(1, ITEM, "x"), (1, ITEM, "x"), (None, ITEM, "y"), (2, "clean", "z")], "doc_id long, text string, items string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contamination(docs, items).where("contaminated").count() == 3
    assert [tuple(r) for r in remove_contaminated(docs, items).collect()] == [(2, "clean", "z")]
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert contamination(docs.limit(0), items).count() == 0
