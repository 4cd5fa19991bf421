"""Logistic regression over hashed tokens of texts, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a fit uses at most, in expectation.
TRAINING_ROWS = 10_000


def even_share(draw: Column, rows: int, total: int) -> Column:
    """Whether a 64-bit hash falls into the share that picks ``rows`` of ``total`` rows, however many those are."""
    return draw < F.lit(min(-(1 << 63) + (rows << 64) // max(total, 1), (1 << 63) - 1))


def bounded_sample(labels: DataFrame, key_col: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """All labels if there are at most ``rows``, else an even share of that size picked by key hash.

    The same keys are picked at every run and in every partitioning.
    """
    total = labels.count()
    return labels if total <= rows else labels.where(even_share(F.xxhash64(F.col(key_col), F.lit("sample")), rows, total))


class TokenClassifier:
    """Class probabilities of rows from the presence of tokens.

    Classes are numbered from 0. One without examples gets no probability, and without any example all
    classes are equally likely.
    """

    def __init__(self, tokens: Column, classes: int = 2, features: int = 1 << 15, penalty: float = 1e-3, sparse: float = 1.0, passes: int = 60):
        self.tokens, self.classes = tokens, classes
        self.hashing = HashingTF(numFeatures=features, binary=True, inputCol="_tokens", outputCol="_features")
        self.regression = LogisticRegression(
            featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
            predictionCol="_prediction", regParam=penalty, elasticNetParam=sparse, maxIter=passes, standardization=False,
        )
        self.model: PipelineModel | None = None

    def fit(self, examples: DataFrame, label: Column, weight: Column | None = None) -> TokenClassifier:
        """Fit to rows whose label is a class number from 0, all of the same weight if none is given."""
        rows = examples.select(self.tokens.alias("_tokens"), label.cast("double").alias("_label"), *([] if weight is None else [weight.alias("_weight")]))
        rows = rows.where("_label is not null")
        if weight is not None:
            self.regression.setWeightCol("_weight")
        if rows.isEmpty():
            return self
        self.model = PipelineModel([self.hashing, self.regression.fit(self.hashing.transform(rows))])
        return self

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """The rows with an array column ``name`` that holds each class's probability."""
        if self.model is None:
            return rows.withColumn(name, F.array_repeat(F.lit(1.0 / self.classes), self.classes))
        scored = self.model.transform(rows.withColumn("_tokens", self.tokens))
        padded = F.concat(vector_to_array("_probability"), F.array_repeat(F.lit(0.0), self.classes))
        return scored.withColumn(name, F.slice(padded, 1, self.classes)).drop(
            "_tokens", "_features", "_raw", "_probability", "_prediction"
        )
