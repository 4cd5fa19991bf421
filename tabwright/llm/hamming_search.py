"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each segment has an index of its values. Two codes within distance
``segments * (r + 1) - 1`` agree in some segment up to ``r`` bits, so a search that grows ``r`` may
stop as soon as its k-th best distance is not above that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.staging import read_table, staged

SEGMENTS = 4
SEGMENT_BITS = 16
#: Distinct codes, and distinct queries, that one task compares.
BLOCK_CODES = 1 << 18
BLOCK_QUERIES = 1 << 12


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, code)``: a 64-bit code of the signs of a vector's values; NULL without a vector.

    A vector of more than 64 values is an error, as its code would stand for a part of it only. Missing values of a shorter vector, and NULL or NaN values, count as not positive.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.zeros((len(frame), 64), bool)
            for row, vector in zip(bits, frame["vector"], strict=True):
                if vector is not None:
                    values = np.asarray(vector, float)
                    if len(values) > 64:
                        raise ValueError(f"a code has 64 bits, but a vector has {len(values)} values")
                    row[: len(values)] = values > 0
            codes = pd.Series(np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64), dtype="Int64")
            yield pd.DataFrame({"id": frame["id"], "code": codes.mask(frame["vector"].isna().to_numpy())})

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInPandas(run, f"id {kind}, code bigint")


def _flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.uint64)
    return values[np.bitwise_count(values) == radius]


def search_block(queries: np.ndarray, codes: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` nearest codes, ties by smaller id, as (query number, code, distance)."""
    codes, queries = codes.astype(np.int64).view(np.uint64), queries.astype(np.int64).view(np.uint64)
    mask = np.uint64((1 << SEGMENT_BITS) - 1)
    shifts = [np.uint64(SEGMENT_BITS * i) for i in range(SEGMENTS)]
    orders, starts = [], []
    for shift in shifts:
        segment = (codes >> shift) & mask
        orders.append(np.argsort(segment, kind="stable"))
        starts.append(np.searchsorted(segment[orders[-1]], np.arange((1 << SEGMENT_BITS) + 1, dtype=np.uint64)))
    flips = {}
    out = []
    for number, query in enumerate(queries):
        found = np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            if radius not in flips:
                flips[radius] = _flips(radius)
            near = [found]
            for shift, order, start in zip(shifts, orders, starts, strict=True):
                values = (((query >> shift) & mask) ^ flips[radius]).astype(np.int64)
                low, count = start[values], start[values + 1] - start[values]
                low, count = low[count > 0], count[count > 0]
                ends = np.cumsum(count)
                near.append(order[np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + count, count)])
            found = np.unique(np.concatenate(near))
            distance = np.bitwise_count(codes[found] ^ query)
            if len(found) >= k and np.partition(distance, k - 1)[k - 1] < SEGMENTS * (radius + 1):
                break
        best = np.lexsort((ids[found], distance))[:k]
        found, distance = found[best], distance[best]
        out.append((np.full(len(found), number), codes[found].view(np.int64), distance.astype(np.int64)))
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other rows nearest to each query in Hamming distance, ties by smaller id.

    Both tables have ``(id, code)``. Returns ``(query_id, rank, neighbour_id, distance)`` with ranks
    from 1; a query never finds its own id. Rows with a NULL id or code are ignored, and fewer than
    ``k`` other rows give fewer results. Rows that repeat id and code count once. Equal codes are
    searched as one and bring their ``k + 1`` smallest ids, which is as many as a result can need.
    """
    rows = codes.where("id is not null and code is not null").distinct()
    order = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    ids = staged(rows.withColumn("place", order).where(F.col("place") <= k + 1), "codes")
    asked = staged(queries.where("id is not null and code is not null").distinct(), "queries")
    distinct, questions = ids.groupBy("code").agg(F.min("id").alias("id")), asked.groupBy("code").agg(F.min("id").alias("id"))
    parts, turns = -(-distinct.count() // BLOCK_CODES) or 1, -(-questions.count() // BLOCK_QUERIES) or 1

    def share(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        number = F.pmod(F.xxhash64("code"), F.lit(n)).cast("int").alias(own)
        return df.select("code", "id", number, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        query = left["code"].to_numpy(np.int64)
        number, code, distance = search_block(query, right["code"].to_numpy(np.int64), right["id"].to_numpy(), k + 1)
        return pd.DataFrame({"question": query[number], "code": code, "distance": distance})

    found = share(questions, "turn", turns, "part", parts).groupBy("part", "turn").cogroup(
        share(distinct, "part", parts, "turn", turns).groupBy("part", "turn")
    ).applyInPandas(search, "question bigint, code bigint, distance bigint")
    found = staged(found, "found")
    best = Window.partitionBy("question").orderBy("distance", "neighbour_id")
    near = found.join(ids.select("code", F.col("id").alias("neighbour_id")), "code").withColumn("place", F.row_number().over(best))
    near = near.where(F.col("place") <= k + 1).drop("code", "place")
    own = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    pairs = near.join(asked.select(F.col("id").alias("query_id"), F.col("code").alias("question")), "question")
    ranked = pairs.where("query_id <> neighbour_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their values, of every embedding whose id is divisible by 20."""
    codes = staged(sign_codes(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), "codes")
    return nearest_codes(codes, codes.where("id % 20 = 0"))
