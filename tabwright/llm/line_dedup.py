"""Near-duplicate lines across a corpus by MinHash.

A line's shingles are the characters from each of its positions, so every character counts, also in
lines without blanks. Each shingle is hashed once, and that hash under several masks gives the minima of
a signature. Lines that agree in most minima of a band are candidates, and their whole shingle sets decide.
"""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.linking import link_lists, similar_sets
from tabwright.llm.staging import read_table, staged

#: Characters in a shingle.
SHINGLE_CHARACTERS = 10
#: Bands of the signature, minima in each, and how many of these must agree: 99.9 % of line pairs with a similarity of
#: 0.8 do so in a band, and of unrelated lines, whose number of pairs grows with the square of the corpus, next to none.
BANDS, BAND_ROWS, AGREEING = 4, 4, 3
#: Each mask gives the shingles' hashes another order. As their upper bits differ, the minima are drawn from different
#: parts of a long line's hashes.
MASKS = [i << 59 | random.Random(i).getrandbits(59) for i in range(BANDS * BAND_ROWS)]


def _wide(line: Column) -> Column:
    """The line without the white space around it, in four bytes a character.

    A shingle is so found without counting characters from the line's beginning.
    """
    return F.encode(F.btrim(line, F.lit(" \t\r\x0b\x0c")), "UTF-32")


def _starts(wide: Column) -> Column:
    """Where the shingles of an encoded line begin; a line shorter than a shingle has one."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(wide) - 4 * SHINGLE_CHARACTERS + 1, F.lit(1)), F.lit(4))


def _shingle(wide: Column, start: Column) -> Column:
    return F.xxhash64(F.substr(wide, start, F.lit(4 * SHINGLE_CHARACTERS)))


def _shingles(line: Column) -> Column:
    """Distinct shingle hashes of a line."""
    # Inside a function of an array's element the encoded line is a value, which is not worked out for each shingle.
    hashes = F.transform(F.array(_wide(line)), lambda wide: F.transform(_starts(wide), lambda start: _shingle(wide, start)))
    return F.array_distinct(hashes[0])


def _shared_values(named: DataFrame) -> DataFrame:
    """``(value, rep, df)``: what different lines of ``(line_id, line)`` agree in, and how many lines do."""
    each = named.select("line_id", _wide(F.col("line")).alias("wide"))
    each = each.select("line_id", "wide", F.explode(_starts(F.col("wide"))).alias("start"))
    each = each.select("line_id", _shingle(F.col("wide"), F.col("start")).alias("s"))
    signatures = each.groupBy("line_id").agg(*(F.min(F.col("s").bitwiseXOR(F.lit(mask))).alias(f"m{i}") for i, mask in enumerate(MASKS)))
    agreeing = [c for b in range(BANDS) for c in combinations(range(b * BAND_ROWS, (b + 1) * BAND_ROWS), AGREEING)]
    values = F.array(*(F.xxhash64(F.lit(i), *(f"m{m}" for m in c)) for i, c in enumerate(agreeing)))
    members = signatures.select(F.explode(values).alias("value"), F.col("line_id").alias("rep"))
    # Counted over a window, the values move once; a join with their counts would move them twice.
    return members.withColumn("df", F.count("*").over(Window.partitionBy("value"))).where("df > 1")


def corpus_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, line_no, line)`` of all lines with anything but white space, numbered from 0."""
    lines = docs.select(F.col(f"`{id_col}`").alias("doc"), F.posexplode_outer(F.split(f"`{text_col}`", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Group equal and similar lines and keep the first of each group.

    Returns one row per line that is not blank: the document's id, ``line_no``, ``component`` (the
    number of its group) and ``kept`` (whether it is the group's first, by document id and line
    number). Blank lines separate paragraphs and are never duplicates; NULL texts have no lines.
    Copies of a row with the same id keep the same lines.
    """
    lines = corpus_lines(docs, id_col, text_col)
    named = lines.select("doc", "line_no", F.xxhash64("line").alias("line_id"), "line")
    shared = staged(_shared_values(named), "shared")
    typical = shared.groupBy(F.col("rep").alias("line_id")).agg(F.sum("df").cast("double").alias("typical"))
    texts = named.select("line_id", "line").join(typical, "line_id").groupBy("line_id", "typical").agg(F.min("line").alias("line"))
    texts = staged(texts.withColumn("n", F.size(_shingles(F.col("line"))).cast("long")), "texts")
    postings = staged(shared.join(texts.withColumnRenamed("line_id", "rep"), "rep").select("value", "rep", "n", "typical"), "postings")
    texts = texts.select("line_id", "n", "line")

    def full(wanted: DataFrame) -> DataFrame:
        return texts.select(F.col("line_id").alias("id"), F.col("line").alias("full")).join(wanted, "id", "left_semi")

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "na", "one"), "a").join(texts.toDF("b", "nb", "other"), "b")
        near = similar_sets(_shingles(F.col("one")), _shingles(F.col("other")), F.col("na") + F.col("nb"), similarity)
        return both.where(near).select("a", "b")

    # A line takes an eighth of the room of its shingles' hashes, so the lines travel and not the sets.
    groups = link_lists(postings, full, similarity, linked, as_set=_shingles).withColumnRenamed("rep", "line_id")
    placed = staged(named.drop("line").join(groups, "line_id", "left").select("doc", "line_no", F.coalesce("component", "line_id").alias("component")), "lines")
    firsts = placed.groupBy("component").agg(F.min(F.struct("doc", "line_no")).alias("first"))
    return placed.join(firsts, "component").select(
        F.col("doc").alias(id_col), "line_no", "component", (F.struct("doc", "line_no") == F.col("first")).alias("kept")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Group and verdict of every line of the corpus."""
    return duplicate_lines(read_table(spark, folder, "documents"))
