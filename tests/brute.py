"""Brute-force computations in pandas and NumPy for comparing with the Spark jobs."""

from __future__ import annotations

import bisect
import hashlib
import math

import numpy as np
import pandas as pd

FEATURES = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
            "population", "households", "median_income"]


def values(series: pd.Series) -> np.ndarray:
    """Non-missing values (NULL and NaN dropped) as sorted doubles."""
    v = pd.to_numeric(series, errors="coerce").astype("float64").to_numpy()
    return np.sort(v[~np.isnan(v)])


def lower_quantile(sorted_values: np.ndarray, p: float) -> float | None:
    """Smallest value with at least p*n values at or below it."""
    n = len(sorted_values)
    if n == 0:
        return None
    k = max(1, math.ceil(p * n - 1e-12))
    return float(sorted_values[k - 1])


def linear_quantile(sorted_values: np.ndarray, p: float) -> float:
    n = len(sorted_values)
    pos = p * (n - 1)
    i = math.floor(pos)
    frac = pos - i
    nxt = sorted_values[min(i + 1, n - 1)]
    return float(sorted_values[i] + frac * (nxt - sorted_values[i])) if frac else float(sorted_values[i])


def mode(sorted_values: np.ndarray):
    if len(sorted_values) == 0:
        return None, 0
    uniq, counts = np.unique(sorted_values, return_counts=True)
    best = np.flatnonzero(counts == counts.max())[0]
    return float(uniq[best]), int(counts[best])


def keyed_unit(seed: int, key) -> float:
    digest = hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    return int(digest[:8], 16) / 2**32


def frequency_codes(labels: pd.Series) -> dict:
    counts = labels.dropna().value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return {label: float(i) for i, (label, _) in enumerate(ordered)}


def clean(raw: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    """The exact cleaning: truncated mean fill, frequency codes, exact Tukey capping."""
    out = raw.copy()
    beds = pd.to_numeric(out["total_bedrooms"]).astype("float64")
    fill = math.trunc(beds.dropna().mean())
    out["total_bedrooms"] = beds.fillna(fill)
    codes = frequency_codes(out["ocean_proximity"])
    out["ocean_proximity_encoded"] = out["ocean_proximity"].map(codes).astype("float64")
    fences = {}
    for c in FEATURES:
        col = pd.to_numeric(out[c]).astype("float64")
        col = col.where(~np.isnan(col))
        s = values(col)
        q1, q3 = lower_quantile(s, 0.25), lower_quantile(s, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        fences[c] = (q1, q3, lo, hi)
        out[c] = col.where(~(col < lo), lo).where(~(col > hi), hi)
    cols = ["block_id"] + FEATURES + ["median_house_value", "ocean_proximity_encoded"]
    return out[cols], {"fill": fill, "codes": codes, "fences": fences}


def histogram(sorted_values: np.ndarray, bins: int) -> list[tuple[int, float, float, int]]:
    lo, hi = float(sorted_values[0]), float(sorted_values[-1])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins)] + [hi]
    counts = [0] * bins
    inner = edges[:bins]
    for x in sorted_values:
        counts[bisect.bisect_right(inner, x) - 1] += 1
    return [(i, edges[i], edges[i + 1], counts[i]) for i in range(bins)]
