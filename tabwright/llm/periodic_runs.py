"""Periodic runs: stretches in which a text says the same few words again and again.

A run with period ``p`` that repeats at least four times covers a place of every grid of width ``3 p``,
from which it reaches ``p`` words further. So all such grids together, a harmonic number of places,
give every candidate, and a grammar of the text tells exactly how far each one extends both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.run_grammar import agreement, build_levels
from tabwright.llm.words import WordHasher, join_words, mix, small_batches

#: Repetitions, and words, that a run has at least.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Grid places that are looked at together.
PLACES = 1 << 21


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) of all grid places, in portions."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_REPEATS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = (LEAST_REPEATS - 1) * period
    places = (sizes[text] - 1 - period) // width + 1
    ends = np.cumsum(places)
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + PLACES)))
        part = np.repeat(np.arange(low, high), places[low:high])
        number = np.arange(len(part)) - (ends - places)[part] + (ends - places)[low]
        yield text[part], number * width[part], period[part]
        low = high


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs, in this order, in texts given by their word hashes.

    ``first`` holds each text's first word, and the number of all words at its end.
    """
    sizes = np.diff(first)
    # A symbol of its own stands before, between and behind the texts, so that no run leaves its text.
    line = np.empty(len(words) + len(first), np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    line[np.arange(len(words)) + text + 1] = words
    line[first + np.arange(len(first))] = mix(~np.arange(len(first), dtype=np.uint64))
    levels = build_levels(line)
    back = [level.mirrored() for level in levels]
    found = [np.zeros((0, 4), np.int64)]
    for owner, place, period in _grid(sizes):
        at = first[owner] + owner + 1 + place
        same = line[at] == line[at + period]
        owner, place, period, at = owner[same], place[same], period[same], at[same]
        after = agreement(levels, at, at + period)
        before = agreement(back, len(line) - at - period, len(line) - at)
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        runs = np.stack([owner, place - before, length, period], axis=1)[long]
        found.append(np.unique(runs, axis=0) if len(runs) else runs)
    runs = np.concatenate(found)
    # A multiple of a run's period finds the same stretch; its smallest period sorts first.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, text)`` per row: its periodic runs, and its text with each run said only once.

    ``runs`` lists ``(start, length, period)`` by start, counted in words from 0. A run is a stretch of
    at least six words and four repetitions of its smallest period that no neighbouring word continues.
    The text left joins by blanks the words that no run contains after its first period. Words are
    separated by ASCII white space and compared unchanged. A NULL text has no words and gives an empty
    one; rows that share an id are treated each by itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in small_batches(batches, text=1):
            words, first = hasher.hashes(batch.column(1))
            owner, start, length, period = find_runs(words, first).T
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, first[owner] + start + period, 1)
            np.add.at(repeated, first[owner] + start + length, -1)
            kept = np.cumsum(repeated)[:-1] == 0
            counts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(counts), runs), join_words(*hasher.spans(batch.column(1)), kept)],
                [id_col, "n_words", "runs", "text"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs it has, its longest one, and digests of all runs and of the text left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).select("doc_id", "runs", "text", longest.alias("longest"))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
