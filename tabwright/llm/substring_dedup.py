"""Removal of passages that repeat across or within documents.

Every window of consecutive words has an anchor, the smallest hash among the short word runs in it.
Equal windows have equal anchors, so the stretches of text around one anchor are all that must be
compared with each other. They are dealt into shards by anchor, and each shard searches its stretches
in a compressed full-text index of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.fm_index import FMIndex
from tabwright.llm.staging import read_table, staged
from tabwright.llm.words import WordHasher, mix, small_batches

#: Words in the runs from which anchors are drawn.
ANCHOR_WORDS = 8
#: Stretches that one shard indexes, in expectation.
SHARD_STRETCHES = 40_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def anchored_stretches(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, content hash) of every maximal run of windows with one anchor."""
    wide = window - ANCHOR_WORDS + 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[: -window + 1] == text[window - 1 :]) if len(words) >= window else np.zeros(0, np.int64)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 5
    up, down = _powers(_BASE, len(words)), _powers(_BASE_INVERSE, len(words))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)))
    runs = mix((sums[ANCHOR_WORDS:] - sums[:-ANCHOR_WORDS]) * down[: len(words) - ANCHOR_WORDS + 1])
    place = np.lib.stride_tricks.sliding_window_view(runs, wide).argmin(axis=1)[whole] + whole
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    start, count = whole[begins], np.diff(begins, append=len(whole))
    content = mix((sums[start + count + window - 1] - sums[start]) * down[start])
    owner = text[start]
    return owner, start - first[owner], count, runs[place[begins]].view(np.int64), content.view(np.int64)


def _stretches(docs: DataFrame, kind: str, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in small_batches(batches, text=1):
            owner, *columns = anchored_stretches(*hasher.hashes(batch.column(1)), window)
            document = [batch.column(i).take(pa.array(owner)) for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([*document, *map(pa.array, columns)], ["id", "version", "at", "windows", "anchor", "content"])

    return docs.mapInArrow(run, f"id {kind}, version bigint, at bigint, windows bigint, anchor bigint, content bigint")


def _contents(docs: DataFrame, kind: str, window: int) -> DataFrame:
    """The word hashes of the stretches that column ``wanted`` lists for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in small_batches(batches, text=1):
            words, first = hasher.hashes(batch.column(1))
            wanted = batch.column(3)
            flat, counts = wanted.flatten(), np.diff(np.asarray(wanted.offsets))
            at, size, anchor = (np.asarray(flat.field(i)) for i in range(3))
            begin = np.repeat(first[:-1], counts) + at
            parts = [words[b : b + n + window - 1].tobytes() for b, n in zip(begin.tolist(), size.tolist(), strict=True)]
            owner = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(2).take(owner), pa.array(at), pa.array(anchor), pa.array(parts, pa.binary())],
                ["id", "version", "at", "anchor", "words"],
            )

    return docs.mapInArrow(run, f"id {kind}, version bigint, at bigint, anchor bigint, words binary")


def repeated_windows(stretches: pd.DataFrame, window: int) -> pd.DataFrame:
    """``(id, version, start, end)``: words in windows that also occur earlier, by id, version and place, in other stretches."""
    parts = [np.frombuffer(w, np.uint64) for w in stretches["words"]]
    sizes = np.array([len(p) for p in parts])
    begin = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    owner = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(sizes.sum()) + owner
    text[inside] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    offset = inside - begin[owner]
    starts = offset + window <= sizes[owner]
    owner, offset, inside = owner[starts], offset[starts], inside[starts]

    place = stretches["at"].to_numpy()[owner] + offset
    age = np.full(len(text) + 1, len(text), np.int64)
    ids, versions = pd.factorize(stretches["id"], sort=True)[0], stretches["version"].to_numpy()
    age[inside[np.lexsort((place, versions[owner], ids[owner]))]] = np.arange(len(inside))
    index = FMIndex(text, window)
    low = np.concatenate([
        np.stack(index.search(np.lib.stride_tricks.sliding_window_view(text, window)[inside[i : i + 200_000]])) for i in range(0, len(inside), 200_000)
    ], axis=1)
    (found, which) = np.unique(low, axis=1, return_inverse=True)
    oldest = np.minimum.reduceat(np.append(age[index.places], len(text)), found.T.ravel())[::2]
    late = oldest[which.ravel()] < age[inside]
    found = owner[late]
    return pd.DataFrame({"id": stretches["id"].to_numpy()[found], "version": versions[found], "start": place[late], "end": place[late] + window})


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """``(id, version, spans)``: for each document with repeats, the word ranges in windows that occur earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Words are separated
    by ASCII white space and compared unchanged. Rows with a NULL id or text have no repeats, and rows
    that share id and text count as one. Different texts under one id are documents of their own, in the
    order of ``version``, the text's hash.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null and text is not null")
    texts = texts.withColumn("version", F.xxhash64("text"))
    place = F.struct("id", "version", "at")
    every = staged(_stretches(texts, kind, window), "stretches")
    shared = every.join(every.groupBy("anchor").count().where("count > 1"), "anchor", "left_semi")
    shared = staged(shared, "shared")
    key = ["anchor", "content", "windows"]
    kinds = staged(shared.groupBy(*key).agg(F.min(place).alias("origin")), "kinds")
    copied = shared.join(kinds, key).where(place > F.col("origin"))
    copied = copied.select("id", "version", F.col("at").alias("start"), (F.col("at") + F.col("windows") + window - 1).alias("end"))

    several = kinds.groupBy("anchor").count().where("count > 1")
    contested = kinds.join(several, "anchor", "left_semi").groupBy("origin.id", "origin.version").agg(
        F.collect_list(F.struct("origin.at", "windows", "anchor")).alias("wanted")
    )
    wanted = texts.join(contested, ["id", "version"]).select("id", "text", "version", "wanted")
    contents = staged(_contents(wanted, kind, window).dropDuplicates(["id", "version", "at", "anchor"]), "contents")
    shards = -(-contents.count() // SHARD_STRETCHES) or 1
    found = contents.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(
        lambda part: repeated_windows(part, window), f"id {kind}, version bigint, start bigint, end bigint"
    )
    return copied.unionAll(found).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """``(id, n_words, n_removed, text)`` per row, where the text is the words left, joined by blanks.

    A word goes if any window that covers it occurs earlier in the corpus (see ``repeated_spans``). The
    first occurrence stays. A NULL text gives an empty one. Rows that share an id are each judged by their own text.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    spans = repeated_spans(docs, id_col, text_col, window).withColumnRenamed("id", "_id")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.join(spans, (F.col("id") == F.col("_id")) & (F.xxhash64("text") == F.col("version")), "left").select("id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in small_batches(batches, text=1):
            data, start, end, first = hasher.spans(batch.column(1))
            lists = batch.column(2)
            counts = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))
            flat, base = lists.flatten(), np.repeat(first[:-1], counts)
            cover = np.zeros(len(start) + 1, np.int64)
            np.add.at(cover, base + np.asarray(flat.field(0)), 1)
            np.add.at(cover, base + np.asarray(flat.field(1)), -1)
            kept = np.cumsum(cover)[:-1] == 0
            total = np.concatenate(([0], np.cumsum(kept)))[first]
            raw, left = data.tobytes(), np.flatnonzero(kept)
            words = [raw[a:b] for a, b in zip(start[left].tolist(), end[left].tolist(), strict=True)]
            texts = [b" ".join(words[a:b]).decode() for a, b in zip(total[:-1].tolist(), total[1:].tolist(), strict=True)]
            size = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(size - np.diff(total)), pa.array(texts, pa.string())], [id_col, "n_words", "n_removed", "text"]
            )

    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat earlier text, with a digest of the words left."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
