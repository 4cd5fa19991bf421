"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` / ``percentile_disc`` keep every distinct value of a column in one
aggregation buffer, so their final merge runs in a single task whose memory grows with the data;
a high-accuracy ``percentile_approx`` sketch has the same problem in a global aggregate with many
partitions. Exact order statistics are found here by histogram refinement instead, with only
counts, minima and maxima in the aggregation buffers:

1. One aggregate gives each column's count, minimum and maximum.
2. One grouped count splits each column's range into ``buckets`` equal-width buckets (combined
   map-side; at most ``buckets`` rows per column reach the driver). The cumulative counts show
   which bucket holds each wanted rank and how many values lie below it.
3. A bucket that holds a single value answers; any other is split again over its own minimum and
   maximum. The bucket expression is monotone, so the rows between these two are the bucket's rows.

Each level is one pass for all columns and ranks together; two to four passes are typical.
Infinities are counted apart, as they have no place in a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import present

DEFAULT_BUCKETS = 4096


@dataclass
class _Node:
    """The values of one column from ``lo`` to ``hi``, to be split into buckets of equal width."""

    nid: int
    column: str
    lo: float
    hi: float
    width: float


@dataclass
class _Target:
    tid: int
    column: str
    rank: int  # 1-based rank within the node
    node: int
    value: float | None = None
    done: bool = False


def _finite(df: DataFrame, column: str) -> Column:
    value = present(df, column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _width(lo: float, hi: float, buckets: int) -> float:
    return max(hi / buckets - lo / buckets, 5e-324) if hi > lo else 1.0


def _bucket(value: Column, lo: Column, width: Column, buckets: int) -> Column:
    raw = F.floor((value - lo) / width)
    return F.least(F.greatest(raw, F.lit(0).cast("long")), F.lit(buckets - 1).cast("long")).cast("int")


def _bucket_counts(df: DataFrame, nodes: list[_Node], buckets: int) -> DataFrame:
    """Count, minimum and maximum of every filled bucket of the nodes: ``(nid, b, cnt, lo, hi)``.

    The nodes are a small table that the values are joined with, so the generated code stays the same
    size however many there are. Code with an expression for each node outgrows what the JVM compiles.
    """
    columns = sorted({n.column for n in nodes})
    ranges = df.sparkSession.createDataFrame(
        [(n.nid, columns.index(n.column), n.lo, n.hi, n.width) for n in nodes],
        "nid int, pos int, lo double, hi double, width double",
    )
    values = df.select(F.posexplode(F.array(*[_finite(df, c) for c in columns])).alias("pos", "v"))
    return (
        values.join(F.broadcast(ranges), "pos")
        .where(F.col("v").between(F.col("lo"), F.col("hi")))
        .groupBy("nid", _bucket(F.col("v"), F.col("lo"), F.col("width"), buckets).alias("b"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    )


def order_statistics(df: DataFrame, wanted: list[tuple[str, int]], ranges: dict,
                     buckets: int = DEFAULT_BUCKETS) -> dict[tuple[str, int], float | None]:
    """Exact values at 1-based ranks ``wanted = [(column, rank), ...]`` of the finite values.

    ``ranges`` holds each column's least and greatest finite value.
    """
    nodes: dict[int, _Node] = {}
    targets: list[_Target] = []
    for c in sorted({c for c, _ in wanted}):
        lo, hi = ranges[c]
        nodes[len(nodes)] = _Node(len(nodes), c, lo, hi, _width(lo, hi, buckets))
    node_of = {n.column: n.nid for n in nodes.values()}
    for tid, (c, rank) in enumerate(wanted):
        lo, hi = ranges[c]
        t = _Target(tid, c, rank, node_of[c])
        if lo == hi:
            t.value, t.done = lo, True
        targets.append(t)
    while active := {t.node for t in targets if not t.done}:
        by_node: dict[int, list] = {}
        for r in _bucket_counts(df, [nodes[nid] for nid in sorted(active)], buckets).collect():
            by_node.setdefault(r["nid"], []).append((r["b"], r["cnt"], r["lo"], r["hi"]))
        for t in targets:
            if t.done:
                continue
            n = nodes[t.node]
            below = 0
            for b, cnt, blo, bhi in sorted(by_node.get(t.node, [])):
                if below + cnt >= t.rank:
                    if blo == bhi:
                        t.value, t.done = blo, True
                    elif (blo, bhi) == (n.lo, n.hi):
                        raise ArithmeticError(f"values of {n.column} between {blo!r} and {bhi!r} cannot be told apart")
                    else:
                        child = next((m for m in nodes.values() if (m.column, m.lo, m.hi) == (n.column, blo, bhi)), None)
                        if child is None:
                            child = _Node(len(nodes), n.column, blo, bhi, _width(blo, bhi, buckets))
                            nodes[child.nid] = child
                        t.node, t.rank = child.nid, t.rank - below
                    break
                below += cnt
    return {key: t.value for t, key in zip(targets, wanted)}


def _exact_rank(p: float, n: int) -> int:
    """1-based rank of the smallest value with at least ``p * n`` values at or below it."""
    return max(1, math.ceil(Fraction(repr(p)) * n))


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    interpolate: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> dict[str, dict]:
    """Exact quantiles of each column over its non-missing values (NULL and NaN excluded).

    With ``interpolate=False`` ``q_p`` is the smallest observed value ``v`` with at least ``p*n``
    values ``<= v``. With ``interpolate=True`` it is ``s_floor(p(n-1))`` plus the fraction of
    ``p(n-1)`` times the gap to the next sorted value (the linear rule of box plots).

    Returns ``{column: {"n": n, p: value, ...}}``; values are None when ``n`` is 0.
    """
    return _exact_quantiles(df.select(*columns), columns, probs, interpolate, buckets)


def _exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], interpolate: bool, buckets: int):
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        finite = _finite(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.min(finite).alias(f"lo{i}"), F.max(finite).alias(f"hi{i}"),
                 F.count_if(v == -math.inf).alias(f"below{i}"), F.count(finite).alias(f"finite{i}")]
    row = df.agg(*aggs).first()
    counts = {c: row[f"n{i}"] or 0 for i, c in enumerate(columns)}
    ranges = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}
    wanted: list[tuple[str, int]] = []
    plan: dict[str, dict] = {}
    for c in columns:
        n = counts[c]
        plan[c] = {}
        if n == 0:
            continue
        for p in probs:
            if interpolate:
                pos = Fraction(repr(p)) * (n - 1)
                k1 = math.floor(pos) + 1
                k2 = min(k1 + 1, n)
                plan[c][p] = (k1, k2, float(pos - math.floor(pos)))
                ranks = (k1, k2)
            else:
                k = _exact_rank(p, n)
                plan[c][p] = (k,)
                ranks = (k,)
            for k in ranks:
                if (c, k) not in wanted:
                    wanted.append((c, k))
    values, inner = {}, {}
    for c, k in wanted:
        i = columns.index(c)
        place = k - row[f"below{i}"]
        if 1 <= place <= row[f"finite{i}"]:
            inner[c, place] = (c, k)
        else:
            values[c, k] = -math.inf if place < 1 else math.inf
    found = order_statistics(df, list(inner), ranges, buckets) if inner else {}
    values |= {inner[key]: value for key, value in found.items()}
    out: dict[str, dict] = {}
    for c in columns:
        out[c] = {"n": counts[c]}
        for p in probs:
            spec = plan[c].get(p)
            if spec is None:
                out[c][p] = None
            elif interpolate:
                k1, k2, frac = spec
                v1, v2 = values[(c, k1)], values[(c, k2)]
                out[c][p] = v1 + frac * (v2 - v1) if frac and v1 != v2 else v1
            else:
                out[c][p] = values[(c, spec[0])]
    return out


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], relative_error: float = 0.01
) -> dict[str, dict]:
    """Quantiles from Spark's mergeable sketch, each within ``relative_error * n`` in rank.

    ``percentile_approx`` with accuracy ``1 / relative_error`` is the SQL form of
    ``DataFrame.approxQuantile(col, probs, relative_error)``; all columns share one pass.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for i, c in enumerate(columns):
        value = present(df, c).cast("double")
        aggs.append(F.count(value).alias(f"n{i}"))
        aggs.append(F.percentile_approx(value, list(probs), accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        qs = row[f"q{i}"]
        out[c] = {"n": row[f"n{i}"]}
        for j, p in enumerate(probs):
            out[c][p] = qs[j] if qs is not None and row[f"n{i}"] else None
    return out
