"""Benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words. A document can only hold a window if
it holds the window's rarest word, so only the places of those words are joined with the windows,
and each such place is then compared with the whole window.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.staging import read_table, staged
from tabwright.llm.words import count_words, plain_words

#: Windows that are broadcast at once (about 300 bytes each); more are searched for in further passes.
WINDOWS_PER_PASS = 200_000


def item_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """``(item, window)``: every run of ``window_words`` item words, or the whole of a shorter item."""
    words = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), plain_words(F.col(text_col)).alias("words"))
    last = F.greatest(F.size("words") - window_words, F.lit(0)) + 1
    starts = words.where(F.size("words") > 0).select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("start"))
    return starts.select("item", F.slice("words", F.col("start"), window_words).alias("window")).distinct()


def _rarest_words(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``(word, at, item, window)``: each window with its rarest word in the corpus and that word's place.

    A window with a word that no document holds cannot occur, and is left out.
    """
    places = windows.select("item", "window", F.posexplode("window").alias("at", "word"))
    wanted = F.broadcast(places.select("word").distinct())
    counts = texts.select(F.explode_outer("words").alias("word")).join(wanted, "word").groupBy("word").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")
    rarest = places.join(counts, "word", "left").groupBy("item", "window").agg(F.min(rarity).alias("r"))
    return rarest.where("r.count > 0").select("r.word", "r.at", "item", "window")


def _occurrences(texts: DataFrame, rarest: DataFrame) -> DataFrame:
    """``(doc, item, start, length)`` of every occurrence of a window."""
    start = F.col("pos") - F.col("at")
    found = F.when(start >= 0, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    places = texts.select("doc", "words", F.posexplode_outer("words").alias("pos", "word"))
    return places.join(F.broadcast(rarest), "word").where(found).select(
        "doc", "item", start.alias("start"), F.size("window").alias("length")
    )


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window_words: int = 13, hit_share: float = 0.05,
) -> DataFrame:
    """Measure how much of each document consists of benchmark windows.

    Returns one row per input row: its id, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids, as strings, of the items that occur) and
    ``contaminated`` (at least one hit, and hits make up ``hit_share`` of the words). A word is a run
    of letters, digits and non-ASCII characters, with A-Z in lower case. A NULL text has no words and
    is clean; so is every document if there are no items. An item without an id goes by the empty
    string. Other columns are ignored.
    """
    text = F.col(f"`{text_col}`")
    doc = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash")).alias("doc")
    texts = docs.select(doc, plain_words(text).alias("words"))
    windows = staged(item_windows(items, item_id_col, item_text_col, window_words), "windows")
    passes = ceil(windows.count() / WINDOWS_PER_PASS)
    part = F.pmod(F.xxhash64("item", "window"), F.lit(max(passes, 1)))
    found = [_occurrences(texts, staged(_rarest_words(texts, windows.where(part == i)), "rarest")) for i in range(passes)]
    sizes = docs.select(doc, F.lit(None).cast("string").alias("item"), F.lit(-1).alias("start"), count_words(text).alias("length"))
    spans = F.collect_set(F.when(F.col("start") >= 0, F.struct("start", "length")))
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    whole = F.col("start") < 0
    measured = reduce(DataFrame.unionAll, found, sizes).groupBy("doc").agg(
        F.max(F.when(whole, F.col("length"))).cast("long").alias("n_words"),
        F.count(F.when(whole, 1)).cast("int").alias("copies"),
        spans.alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    return measured.select(
        F.col("doc.id").alias(id_col), "doc.text_hash", "n_words", F.size(hit).cast("long").alias("n_hit"), "items",
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy").withColumn("contaminated", _too_much(hit_share))


def _too_much(share: float) -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(str(share)).cast("decimal(6,5)"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated by the benchmark items."""
    bad = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(bad.distinct(), same, "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark table, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items",
    )
