"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document keeps its ``k`` smallest hash values. Inverted
lists of the kept values propose pairs, the sketch of a pair's union estimates their similarity, and
the full shingle sets decide. Documents with equal shingle sets are one class from the start, so
copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.linking import link_lists
from tabwright.llm.staging import read_table, staged
from tabwright.llm.words import WordHasher, mix, small_batches

#: Retained hash values per document.
SKETCH_SIZE = 100
#: Similar sets surely share a pair of neighbouring values above this similarity, and below it only single ones.
PAIRED_ABOVE = 2 / 3
#: Bits in which the ids of wanted texts leave a mark; they take 4 MB for any number of ids.
MARKS = 1 << 25
#: Standard deviations by which a sketch may understate a pair's similarity.
SLACK = 5.0


def _shingle_sets(texts: pa.Array, hasher: WordHasher, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text has one shingle, all its words."""
    words, first = hasher.hashes(texts)
    count = max(len(words) - size + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for i in range(size):
        shingles = mix(shingles + words[i : i + count])
    shingles = shingles.view(np.int64)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= size:
            own = np.sort(shingles[low : high - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif high > low:
            whole = reduce(lambda x, w: mix(x + w), words[low:high, None], np.full(1, high - low, np.uint64))
            yield whole.view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _lists(arrays: list[np.ndarray], short: bool = False) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.zeros(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((values >> 32).astype(np.int32) if short else values))


def shingle_sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, k: int, short: bool = False) -> DataFrame:
    """``(doc_id, n_shingles, s1, s2, sketch)`` per row: set size, a 128-bit sum of the set, and its k smallest hashes.

    ``short`` keeps the upper half of those hashes, which has the same order in half the room.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in small_batches(batches, text=1):
            sets = list(_shingle_sets(batch.column(1), hasher, shingle_words))
            sums = [
                [int(mix(s.view(np.uint64) ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                for seed in (0x1234567, 0xABCDEF01)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(s, pa.int64()) for s in sums), _lists([s[:k] for s in sets], short)],
                ["doc_id", "n_shingles", "s1", "s2", "sketch"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, s1 bigint, s2 bigint, sketch array<{'int' if short else 'bigint'}>"
    )


def _full_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in small_batches(batches, text=1):
            sets = list(_shingle_sets(batch.column(1), hasher, shingle_words))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets)], ["id", "full"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, full array<bigint>")


def _wanted_texts(docs: DataFrame, id_col: str, text_col: str, ids: DataFrame) -> DataFrame:
    """``(id, text)`` of the documents that the table ``ids`` names in its column ``id``.

    Marks in a bitmap of fixed size first rule out most others where they are read, so that only
    few texts move to meet the ids.
    """
    def mark(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS))

    position = F.bitmap_bit_position(mark("id"))
    marks = ids.groupBy(F.bitmap_bucket_number(mark("id")).alias("bucket")).agg(F.bitmap_construct_agg(position).alias("marks"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    byte = F.conv(F.hex(F.substr("marks", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    likely = texts.withColumn("bucket", F.bitmap_bucket_number(mark("id"))).join(F.broadcast(marks), "bucket").where(marked)
    # Spark would move a semi join ahead of the marks.
    return likely.select("id", "text").join(ids.distinct(), "id")


def _similar_texts(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, similarity: float) -> Callable[[DataFrame], DataFrame]:
    """Keeps the pairs ``(a, b)`` whose whole shingle sets are similar.

    The texts travel to their pairs and not the sets, which take several times the room.
    """
    percent = round(similarity * 100)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in small_batches(batches, text=3):
            sets = zip(*(_shingle_sets(batch.column(i), hasher, shingle_words) for i in (2, 3)), strict=True)
            near = [len(np.intersect1d(x, y, assume_unique=True)) * (100 + percent) >= (len(x) + len(y)) * percent for x, y in sets]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    def linked(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b"))
        # Dealt by id alone, the texts need not move again to meet their pairs.
        wanted = _wanted_texts(docs, id_col, text_col, ids).repartition("id").dropDuplicates()
        both = pairs.join(wanted.toDF("a", "one"), "a").join(wanted.toDF("b", "other"), "b")
        return both.select("a", "b", "one", "other").mapInArrow(run, f"a {kind}, b {kind}")

    return linked


def _least_shared(k: int, similarity: float) -> Column:
    """How many listed values a sketch shares at least with that of any similar document.

    Every value that only one of two sets holds parts at most two neighbours. Where all similar sets
    fit into their sketches, the share of such values is known; elsewhere the sketch estimates it.
    """
    size = F.least("n", F.lit(k))
    if similarity <= PAIRED_ABOVE:
        whole, part = F.ceil(F.round(similarity * size, 6)), F.floor(size * similarity - SLACK * F.sqrt(size * similarity * (1 - similarity)))
        return F.greatest(F.lit(1), F.when(F.col("n") <= similarity * k, whole).otherwise(part))
    exact = F.ceil(F.round((2 * similarity - 1) * size, 6)) - 1
    apart = size * (1 - similarity) + SLACK * F.sqrt(size * similarity * (1 - similarity))
    return F.greatest(F.lit(1), F.when(F.col("n") <= similarity * k, exact).otherwise(F.floor(size - 2 * apart) - 1))


def _postings(classes: DataFrame, k: int, similarity: float) -> DataFrame:
    """``(value, rep, n, typical)``: inverted lists of neighbouring pairs of kept values, without needless ones.

    Low similarities need lists of single values. Similar sketches share at least ``c`` listed values, so each may leave its ``c - 1`` most frequent
    ones out and still meets the other in a list. Passages that many documents quote so drop out.
    """
    later = F.slice("sketch", F.lit(2), F.greatest(F.size("sketch") - 1, F.lit(0)))
    pairs = F.filter(F.zip_with("sketch", later, lambda x, y: F.when(y.isNotNull(), F.xxhash64(x, y))), lambda v: v.isNotNull())
    kept = classes.select("rep", "n", F.explode(pairs if similarity > PAIRED_ABOVE else "sketch").alias("value"))
    # Counted over a window, the values move once; a join with their counts would move them twice.
    counted = kept.withColumn("df", F.count("*").over(Window.partitionBy("value"))).where("df > 1")
    shared = counted.groupBy("rep", "n").agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
    needed = F.greatest(F.size("shared") - _least_shared(k, similarity) + 1, F.lit(0)).cast("int")
    typical = F.aggregate("shared", F.lit(0).cast("long"), lambda total, s: total + s["df"]) / F.least("n", F.lit(k))
    lists = shared.select("rep", "n", typical.alias("typical"), F.explode(F.slice("shared", F.lit(1), needed)).alias("s"))
    return lists.select("s.value", "rep", "n", "typical")


def _union_filter(classes: DataFrame, k: int, similarity: float) -> Callable[[DataFrame], DataFrame]:
    """Keeps the pairs ``(a, b)`` that the sketch of their union allows to be similar."""
    sketches = classes.select("rep", "n", "sketch")

    def likely(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("rep")).unionAll(pairs.select("b")).distinct()
        wanted = sketches.join(ids, "rep", "left_semi")
        both = pairs.join(wanted.toDF("a", "na", "sa"), "a").join(wanted.toDF("b", "nb", "sb"), "b")
        union = F.sort_array(F.array_union("sa", "sb"))
        both = both.withColumn("union", F.when(F.greatest("na", "nb") <= k, union).otherwise(F.slice(union, 1, k)))
        size = F.size("union")
        shared = F.size(F.array_intersect(F.array_intersect("union", "sa"), "sb"))
        # Two values of a set may agree in the half that a short sketch keeps, and then count as one.
        slack = F.when(F.greatest("na", "nb") <= k, 1.0).otherwise(SLACK * F.sqrt(size * similarity * (1 - similarity)))
        comparable = F.least("na", "nb") >= F.greatest("na", "nb") * F.lit(similarity)
        return both.where(comparable & (shared >= size * similarity - slack)).select("a", "b")

    return likely


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    shingle_words: int = 5,
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Group documents whose word-shingle sets have at least the given Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the row itself). Words are separated by ASCII
    white space and compared with A-Z in lower case; a text of fewer words than a shingle is one
    shingle. Rows without words, or without an id, are linked with nothing and kept. Rows that share
    an id count as one document in links. An empty table gives an empty result; other columns are ignored.
    """
    # Lists of neighbouring values tell halves of hashes apart as well; lists of single ones need whole hashes.
    rows = staged(shingle_sketches(docs, id_col, text_col, shingle_words, k, short=similarity > PAIRED_ABOVE), "sketches")
    key = ["n_shingles", "s1", "s2"]
    known = rows.where("n_shingles > 0 and doc_id is not null")
    reps = known.groupBy(*key).agg(F.min("doc_id").alias("rep"))
    classes = staged(
        known.join(reps, key).where("doc_id = rep").dropDuplicates(["rep", *key]).select("rep", F.col("n_shingles").alias("n"), "sketch", *key[1:]),
        "classes",
    )
    postings = staged(_postings(classes, k, similarity), "postings")

    def full(wanted: DataFrame) -> DataFrame:
        return _full_sets(_wanted_texts(docs, id_col, text_col, wanted), "id", "text", shingle_words).repartition("id").dropDuplicates()

    linked = _similar_texts(docs, id_col, text_col, shingle_words, similarity)
    groups = link_lists(postings, full, similarity, linked, _union_filter(classes, k, similarity))
    placed = classes.join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    named = placed.withColumnRenamed("n", "n_shingles")
    named = named.groupBy(*key).agg(F.min("component").alias("component"))
    out = rows.drop("sketch").join(named, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The documents, with all their columns, that are the first of their near-duplicate group."""
    # Rows may share an id; the text's hash tells them apart, so that each is judged by its own text.
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash")))
    named = docs.select("*", row.alias("_row"))
    later = near_duplicates(named, "_row", shingle_words=shingle_words).where("not kept").select(F.col("doc_id").alias("_row")).distinct()
    return named.join(later, "_row", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles and a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
