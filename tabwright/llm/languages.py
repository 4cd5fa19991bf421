"""Languages of texts, word by word, so that texts which switch between languages are told apart.

A chain model (see ``label_chain``) is fitted on passages of labelled documents. Each training text joins
passages of several documents, from which the model learns how rarely the language changes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.label_chain import LabelChain, word_features
from tabwright.llm.staging import read_table
from tabwright.llm.words import small_batches

#: The model is fitted on this many documents of each language at most, chosen by a hash of their ids,
DOCUMENTS = 400
#: on this many passages of each,
PASSAGES = 3
#: which are so many characters long.
PASSAGE_LENGTH = 160
#: Passages that a training text joins.
JOINED = 4
UNKNOWN = "und"


#: Letters, and numbers such as fractions that are no decimal digits.
_WORD = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """The lower-cased words of a text that have a letter."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


def _passages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> list:
    rows = labelled.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.where("id is not null and lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= DOCUMENTS)
    room = F.greatest(F.length("text") - PASSAGE_LENGTH, F.lit(0))
    cuts = [F.substring("text", (1 + room * i / max(PASSAGES - 1, 1)).cast("int"), F.lit(PASSAGE_LENGTH)) for i in range(PASSAGES)]
    # Only the passages travel to the join, not the texts.
    cut = rows.select("id", "lang", F.array_distinct(F.array(*cuts)).alias("cuts")).join(chosen.select("id", "lang"), ["id", "lang"])
    return cut.groupBy("id", "lang").agg(F.min("cuts").alias("cuts")).orderBy("lang", "id").collect()


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LabelChain:
    """A model of the languages in ``lang_col``, fitted on a bounded sample of the labelled rows.

    The sample is set by ``DOCUMENTS``, ``PASSAGES`` and ``PASSAGE_LENGTH``. Rows with a NULL id, text or
    language are ignored. A language whose texts hold no letters is not learned.
    """
    found = []
    for row in _passages(labelled, id_col, text_col, lang_col):
        for number, cut in enumerate(row.cuts):
            words = letter_words(cut)
            words = words[1:-1] if len(cut) == PASSAGE_LENGTH and len(words) > 2 else words
            if words:
                found.append((crc32(f"{row.id}:{number}".encode()), row.lang, words))
    model = LabelChain(sorted({lang for _, lang, _ in found}))
    if len(model.labels) < 2:
        return model
    found.sort()
    parts = [found[i : i + JOINED] for i in range(0, len(found), JOINED)]
    texts = [[w for _, _, words in part for w in words] for part in parts]
    labels = [np.concatenate([np.full(len(words), model.labels.index(lang)) for _, lang, words in part]) for part in parts]
    return model.fit(texts, labels)


def label_languages(docs: DataFrame, model: LabelChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, shares, spans)`` per row: which languages its words are in.

    ``shares`` lists ``(lang, share)``, the expected share of the words in each language, largest first.
    ``spans`` lists ``(start, words, lang)``, the stretches of words of one language. Words are runs of
    letters, numbered from 0. Without letters, or with a model that knows no language, both lists are
    empty; a NULL text is such a case. Rows that share an id are treated each by itself.
    """
    names = pa.array(model.labels, pa.string())

    def lists(ends: np.ndarray, **fields: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text=1):
            known: dict[str, int] = {}
            split = [letter_words(text) for text in batch.column(1).to_pylist()]
            first = np.cumsum([0, *map(len, split)])
            sizes = np.diff(first)
            words = np.fromiter((known.setdefault(w, len(known)) for text in split for w in text), np.int64, first[-1])
            own = np.zeros((0, max(len(names), 1)))
            if len(words) and len(names):
                own = model.probabilities(model.evidence(*word_features(list(known)))[words], first)
            filled = np.flatnonzero(sizes) if len(own) else np.zeros(0, np.int64)
            total = np.add.reduceat(own, first[filled], axis=0, dtype=float) / sizes[filled, None] if len(filled) else own
            order = np.argsort(-total, axis=1, kind="stable")
            share = np.minimum(np.take_along_axis(total, order, axis=1), 1.0)
            best = own.argmax(axis=1)
            begins = np.diff(best, prepend=-1) != 0
            begins[first[filled]] = True
            start = np.flatnonzero(begins)
            ends = np.append(0, np.cumsum(np.where(sizes > 0, len(names), 0) if len(filled) else sizes * 0))
            spans = np.searchsorted(start, first) if len(filled) else first * 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    lists(ends, lang=names.take(pa.array(order.ravel())), share=pa.array(share.ravel())),
                    lists(spans, start=pa.array(start - np.repeat(first[:-1], np.diff(spans))), words=pa.array(np.diff(start, append=len(own))), lang=names.take(pa.array(best[start]))),
                ],
                [id_col, "n_words", "shares", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = "n_words bigint, shares array<struct<lang:string,share:double>>, spans array<struct<start:bigint,words:bigint,lang:string>>"
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def predict_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``: each document's main language and its share of the words.

    The model learns from the labelled rows that are not held out. Documents without letters, and all
    documents if no language is known, are ``und`` with a score of 0.
    """
    model = fit_languages(docs.where(~held_out))
    main = F.get("shares", F.lit(0))
    return label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(main["share"], F.lit(0.0)).alias("score")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return predict_languages(read_table(spark, folder, "documents"), held_out)
