"""Nearest binary codes against a full comparison."""

import random

import pytest

from tabwright.llm.hamming_search import nearest_codes, sign_codes


def test_neighbours_equal_those_of_a_full_comparison(spark):
    draw = random.Random(9)
    codes = [(i, draw.getrandbits(64) - (1 << 63)) for i in range(300)]
    codes += [(i, codes[5][1]) for i in range(300, 330)] + [(i, codes[i - 330][1] ^ 1) for i in range(330, 360)]
    table = spark.createDataFrame([*codes, codes[0], (None, 5), (999, None)], "id long, code long")
    found = {}
    for r in nearest_codes(table, table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    for query, code in codes:
        if query % 20 == 0:
            others = sorted((((code ^ other) & ((1 << 64) - 1)).bit_count(), i) for i, other in codes if i != query)
            assert found.pop(query) == others[:10]
    assert not found


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0, -1.0] * 32), (2, None), (3, []), (4, [float("nan"), 1.0])]
    found = {r.id: r.code for r in sign_codes(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()}
    assert found == {1: int("10" * 32, 2) - (1 << 64), 2: None, 3: 0, 4: 1 << 62}


def test_vectors_wider_than_a_code_are_refused(spark):
    with pytest.raises(Exception, match="100 values"):
        sign_codes(spark.createDataFrame([(1, [1.0] * 100)], "id long, v array<double>"), "id", "v").collect()
