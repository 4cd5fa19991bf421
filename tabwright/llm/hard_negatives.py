"""Hard negatives for contrastive training: rows of another label that are nearly as close as the positives.

Each row stores its angles to a few reference directions. By the triangle inequality on the sphere these
angles bound the angle between two rows, and with their lengths also their inner product. Only rows
whose bounds overlap the range of scores that an anchor looks for are multiplied with it. Anchors meet
all rows in blocks, which stay where they were written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.staging import staged

#: Reference directions to which angles are stored.
REFERENCES = 8
#: Components of all vectors in a block, for anchors and for the rows that they meet.
ANCHOR_COMPONENTS = 1 << 16
ROW_COMPONENTS = 1 << 19
#: Length from which a vector is too long for 64-bit scores.
LONGEST = 2.0**28
#: Radians by which rounding may falsify an angle at most.
SLACK = 1e-6
#: Scores below this are exact in floating point.
EXACT = 2.0**53


@dataclass
class Block:
    """Vectors of whole numbers, sorted by their angle to the first reference."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    wanted: list | None = None

    @classmethod
    def read(cls, block: pa.Scalar) -> Block:
        parts = {name: block[name].values for name in ("id", "label", "values", "norm", "angles")}
        ids, labels, values, norms, angles = (p.to_numpy(zero_copy_only=False) for p in parts.values())
        wanted = block["wanted"].as_py() if "wanted" in block else None
        return cls(ids, labels, values.reshape(len(ids), -1).astype(float), norms, angles.reshape(len(ids), -1), wanted)

    def scores(self, rows: np.ndarray | slice, other: Block, others: slice) -> np.ndarray:
        """Inner products of some vectors with some of another block, as exact whole numbers."""
        own, values = self.values[rows], other.values[others]
        if self.norms.max() * other.norms.max() < EXACT:
            return (own @ values.T).astype(np.int64)
        return own.astype(np.int64) @ values.T.astype(np.int64)


def _prepared(vectors: DataFrame, references: np.ndarray, width: int, scale: float, kind: str) -> DataFrame:
    """``(id, label, values, norm, angles)`` with whole components, filled up with zeros to one width."""
    unit = references / np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(np.asarray(lists.offsets))
            raw = np.zeros((batch.num_rows, width))
            raw[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            values = np.floor(raw * scale)
            norms = np.linalg.norm(values, axis=1)
            fits = norms < LONGEST
            values, norms = values[fits], norms[fits]
            angles = np.arccos(np.clip(values @ unit.T / np.maximum(norms, 1e-300)[:, None], -1, 1))
            grid = [np.arange(len(norms) + 1, dtype=np.int32) * n for n in (width, len(unit))]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i).filter(pa.array(fits)) for i in (0, 1)),
                    pa.ListArray.from_arrays(pa.array(grid[0]), pa.array(values.ravel().astype(np.int32))),
                    pa.array(norms),
                    pa.ListArray.from_arrays(pa.array(grid[1]), pa.array(angles.ravel())),
                ],
                ["id", "label", "values", "norm", "angles"],
            )

    return vectors.mapInArrow(run, f"{kind}, values array<int>, norm double, angles array<double>")


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``(low, high, rows)``: the rows in blocks of at most ``size`` that cover few labels and few angles each."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["label", F.col("angles")[0], "id"]
    names = rows.columns

    def whole(column: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                piece = batch.slice(at, size)
                labels = piece.column(names.index("label"))
                first_angle = pc.list_element(piece.column(names.index("angles")), 0)
                piece = piece.take(pc.sort_indices(first_angle))
                columns = [whole(piece.column(c).flatten() if c in ("values", "angles") else piece.column(c)) for c in names]
                yield pa.RecordBatch.from_arrays([labels[:1], labels[-1:], pa.StructArray.from_arrays(columns, names)], ["low", "high", "rows"])

    label = rows.schema["label"].dataType.simpleString()
    kinds = [(c, rows.schema[c].dataType.simpleString()) for c in names]
    lists = ", ".join(f"{c}: {kind if c in ('values', 'angles') else f'array<{kind}>'}" for c, kind in kinds)
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return placed.mapInArrow(run, f"low {label}, high {label}, rows struct<{lists}>")


def _meetings(anchors: DataFrame, rows: DataFrame, condition: Column) -> DataFrame:
    """Every block of anchors beside every block of rows that it has to meet."""
    return anchors.select(F.col("rows").alias("anchors"), F.struct("low", "high").alias("a")).join(
        rows.select("rows", F.struct("low", "high").alias("b")), condition
    ).select("anchors", "rows")


def first_of_label(anchors: Block, rows: Block, count: int) -> Iterator[tuple]:
    """(anchor, row, score) of the best ``count`` other rows with each anchor's label, ties by smaller id."""
    for label in np.intersect1d(anchors.labels, rows.labels):
        own, mates = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        mates = mates[np.argsort(rows.ids[mates], kind="stable")]
        ids = rows.ids[mates]
        scores = anchors.scores(own, rows, mates)
        for anchor, score in zip(anchors.ids[own], scores, strict=True):
            other = ids != anchor
            near, score = ids[other], score[other]
            if len(score) > count:
                reach = score >= np.partition(score, -count)[-count]
                near, score = near[reach], score[reach]
            best = np.argsort(-score, kind="stable")[:count]
            yield from zip([anchor] * len(best), near[best], score[best], strict=True)


def reachable(anchors: Block, rows: Block, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor the first and last row, by angle, that may score from ``low`` to ``high``.

    A row at angle ``t`` to the anchor scores ``|a| |x| cos t``, and ``t`` lies between the difference and
    the sum of both angles to any reference.
    """
    most, least = anchors.norms * rows.norms.max(), anchors.norms * rows.norms.min()
    with np.errstate(divide="ignore", invalid="ignore"):
        widest = np.where(low > 0, np.arccos(np.clip(low / most, -1, 1)), np.pi)
        closest = np.where(least > high, np.arccos(np.clip(high / least, -1, 1)), 0.0)
    begin = np.maximum(anchors.angles - widest[:, None], closest[:, None] - anchors.angles) - SLACK
    end = anchors.angles + widest[:, None] + SLACK
    possible = ((end >= rows.angles.min(axis=0)) & (begin <= rows.angles.max(axis=0))).all(axis=1)
    possible &= (low <= high) & (low <= most * (1 + SLACK))
    first = np.searchsorted(rows.angles[:, 0], begin[:, 0])
    last = np.searchsorted(rows.angles[:, 0], end[:, 0], side="right")
    return np.where(possible, first, 0), np.where(possible, last, 0)


def window_negatives(anchors: Block, rows: Block, low: float, high: float, count: int) -> Iterator[tuple]:
    """(anchor, positive's rank, row, score) of the best ``count`` rows of other labels in each positive's range."""
    scores = [np.array([p["score"] for p in positives], np.int64) for positives in anchors.wanted]
    ranges = [(-(-round(low * 100) * s // 100), round(high * 100) * s // 100) for s in scores]
    bottom = np.array([b[b <= t].min(initial=2**62) for b, t in ranges])
    top = np.array([t[b <= t].max(initial=-(2**62)) for b, t in ranges])
    first, last = reachable(anchors, rows, bottom, top)
    for i in np.flatnonzero(last > first):
        window = slice(first[i], last[i])
        score = anchors.scores([i], rows, window)[0]
        near = np.flatnonzero((score >= bottom[i]) & (score <= top[i]) & (rows.labels[window] != anchors.labels[i]))
        ids, score = rows.ids[window][near], score[near]
        order = np.lexsort((ids, -score))
        ids, score = ids[order], score[order]
        for positive, least, most in zip(anchors.wanted[i], *ranges[i], strict=True):
            at = np.searchsorted(-score, -most)
            for place in range(at, min(at + count, len(score))):
                if score[place] >= least:
                    yield anchors.ids[i], positive["rank"], ids[place], score[place]


def _searched(meetings: DataFrame, search, schema: str) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.column(0).type.field("id").type.value_type
            for anchors, rows in zip(*batch.columns, strict=True):
                found = list(search(Block.read(anchors), Block.read(rows)))
                if found:
                    columns = zip(names, zip(*found, strict=True), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, id_type if n.endswith("_id") else pa.int64()) for n, c in columns], names)

    return meetings.mapInArrow(run, schema)


def _best(found: DataFrame, keys: list[str], row: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), row)
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: float = 256.0,
    positives: int = 5,
    negatives: int = 3,
    low: float = 0.5,
    high: float = 0.95,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows that ``anchors`` picks.

    A score is the inner product of two vectors of whole numbers, ``floor(scale * x)`` for every component.
    An anchor's positives are the best rows of its own label. The negatives of a positive are the best
    rows of other labels that score from ``low`` to ``high`` (in hundredths) times as much as it does.
    Ties go to the smaller id. Rows with a NULL id, label or vector, or with a NULL, NaN or infinite
    component take no part, and neither do vectors of a scaled length of 2**28 or more, whose scores
    would not fit 64 bits. Shorter vectors count as filled up with zeros. Of rows that share an id, the
    one with the smallest label and vector counts. Fewer rows, or none, give fewer results.
    """
    columns = [F.col(f"`{c}`") for c in (id_col, label_col, vector_col)]
    known = vectors.select(columns[0].alias("id"), columns[1].alias("label"), columns[2].cast("array<double>").alias("vector"), anchors.alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    known = known.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    known = staged(known, "vectors")
    typical = known.groupBy("label").agg(F.count("*").alias("n"), F.min_by("vector", "id").alias("vector"), F.max(F.size("vector")).alias("width"))
    chosen = typical.orderBy(F.col("n").desc(), "label").limit(REFERENCES).select("vector").collect()
    width = known.agg(F.max(F.size("vector"))).first()[0] or 1
    references = np.zeros((max(len(chosen), 1), width))
    for direction, row in zip(references, chosen, strict=False):
        direction[: len(row.vector)] = row.vector

    types = {c: known.schema[c].dataType.simpleString() for c in ("id", "label")}
    kind = f"id {types['id']}, label {types['label']}"
    row_blocks = staged(_blocks(_prepared(known.select("id", "label", "vector"), references, width, scale, kind), max(ROW_COMPONENTS // width, 1)), "blocks")
    own = staged(_prepared(known.where("anchor").select("id", "label", "vector"), references, width, scale, kind), "anchors")
    size = max(ANCHOR_COMPONENTS // width, 1)

    same_label = (F.col("a.low") <= F.col("b.high")) & (F.col("b.low") <= F.col("a.high"))
    found = _searched(
        _meetings(staged(_blocks(own, size), "anchors"), row_blocks, same_label),
        lambda a, b: first_of_label(a, b, positives),
        f"anchor_id {types['id']}, positive_id {types['id']}, score bigint",
    )
    best = staged(_best(found, ["anchor_id"], "positive_id", positives), "positives")

    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("rank"), "score"))).alias("wanted"))
    other_label = (F.col("a.low") != F.col("a.high")) | (F.col("b.low") != F.col("b.high")) | (F.col("a.low") != F.col("b.low"))
    found = _searched(
        _meetings(staged(_blocks(own.join(wanted, "id"), size), "anchors"), row_blocks, other_label),
        lambda a, b: window_negatives(a, b, low, high, negatives),
        f"anchor_id {types['id']}, positive bigint, negative_id {types['id']}, score bigint",
    )
    last = _best(staged(found, "negatives"), ["anchor_id", "positive"], "negative_id", negatives)
    last = last.select("anchor_id", F.col("positive").alias("place"), F.col("place").alias("rank"), "negative_id", F.col("score").alias("negative_score"))
    return last.join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every embedding whose id is divisible by 50."""
    return hard_negatives(embeddings, F.col("vec_id") % 50 == 0)
