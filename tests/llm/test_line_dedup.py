"""Near-duplicate lines."""

import random

from tabwright.llm.line_dedup import duplicate_lines

LONG = "The quick brown fox jumps over the lazy dog while seven other animals watch from behind an old wooden fence today"


def test_first_line_of_each_group_stays(spark):
    near = LONG.replace("today", "todays")
    docs = [(2, f"{LONG}\n\nunique line of two"), (1, f"own\n{near}"), (3, f"{LONG}\nown\n \n"), (4, None), (5, "")]
    found = duplicate_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): r.kept for r in found} == {
        (1, 0): True, (1, 1): True, (2, 0): False, (2, 2): True, (3, 0): False, (3, 1): False,
    }


def test_lines_without_blanks_are_compared_as_a_whole(spark):
    # Made up for the test.
    lines = [
        "https://www.example.org/rivers/longest-of-the-north", "https://www.example.com/cooking/bread-without-yeast",
        "我们今天在这里讨论的是河流和山脉的名称", "我们今天在这里讨论的是如何在家里烤好面包",
        "https://www.example.org/rivers/longest-of-the-north/", "  short\r", "short",
    ]
    found = duplicate_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    assert {r.line_no for r in found if r.kept} == {0, 1, 2, 3, 5}


def test_empty_table(spark):
    assert duplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    lines = ["".join(draw.choices("abcdefgh ijé", k=draw.choice([15, 60, 200, 400]))).strip() for _ in range(30)]
    for line in lines[:20]:
        for _ in range(5):
            at = draw.randrange(len(line))
            lines.append((line[:at] + draw.choice(["", "x", "yz"]) + line[at + draw.choice([0, 1, 8]) :]).strip())
    sets = [{line[i : i + 10] for i in range(max(len(line) - 9, 1))} for line in lines]
    group = list(range(len(lines)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            # Pairs close to the bound share a band with high probability only; these here all do.
            if 100 * len(one & other) >= 80 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    found = duplicate_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    together = {}
    for r in found:
        together.setdefault(r.component, set()).add(r.line_no)
    expected = {}
    for i, g in enumerate(group):
        expected.setdefault(g, set()).add(i)
    assert sorted(map(sorted, together.values())) == sorted(map(sorted, expected.values()))


def test_intermediate_tables_stay_small_beside_the_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tabwright.session.shared_root", lambda spark: str(tmp_path))
    draw = random.Random(4)
    lines = []
    for _ in range(20):
        line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=6000))
        for _ in range(12):
            # Changes in up to a quarter of the line, so that some copies are similar to each other and others are not.
            at, size = draw.randrange(4000), draw.randrange(1500)
            lines.append(line[:at] + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=size)) + line[at + size :])
    text = "\n".join(lines)
    duplicate_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    written = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < written < 3 * len(text)
