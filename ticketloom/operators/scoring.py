"""Text scoring with a classifier that is published as plain tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once, total
from ticketloom.functions.vectors import (
    SparseRows,
    to_list_array,
    to_matrix,
    top_k_indices,
)
from ticketloom.operators.tfidf import with_buckets

# Fallback label that the live views use for texts with no tokens.
UNCLASSIFIED = "Other"

# The weights are broadcast to every executor and take 128 MB at this limit.
MAX_WEIGHTS = 2**24


class TableClassifier:
    """A softmax classifier loaded from the tables (label, intercept, coefs) and (bucket_no, idf).

    Tokens are hashed in the JVM, and each Arrow batch is scored as one sparse matrix product.
    Scoring needs no shuffle or label column, preserves every row, and supports streaming.
    """

    def __init__(self, model: DataFrame, idf: DataFrame):
        weight_count = model.agg(total(F.size("coefs"))).first()[0]
        if not 0 < weight_count <= MAX_WEIGHTS:
            raise ValueError(
                f"A model needs 1 to {MAX_WEIGHTS} weights, not {weight_count}."
            )
        classes = model.toArrow().sort_by("label")
        coefs = to_matrix(classes["coefs"])
        self.labels: list[str] = classes["label"].to_pylist()
        self._buckets = coefs.shape[1]

        idf_table = idf.filter(
            F.col("bucket_no").between(0, self._buckets - 1)
        ).toArrow()
        idf_vector = np.zeros(self._buckets)
        idf_vector[idf_table["bucket_no"].to_numpy()] = idf_table["idf"].to_numpy()
        parameters = ((coefs * idf_vector).T, classes["intercept"].to_numpy())
        content = b"".join(
            [repr(self.labels).encode(), *(part.tobytes() for part in parameters)]
        )
        self.fingerprint = hashlib.sha256(content).hexdigest()
        self._parameters = model.sparkSession.sparkContext.broadcast(parameters)

    def rank(self, tickets: DataFrame, top_k: int) -> DataFrame:
        """Add `ranking`: the `top_k` most likely (label, probability) structs, ties by label."""
        parameters, labels = self._parameters, self.labels

        @F.arrow_udf("array<struct<label: string, probability: double>>")
        def rank_labels(buckets: pa.Array) -> pa.Array:
            logits = _compute_logits(buckets, *parameters.value)
            top_indices = top_k_indices(logits, top_k)
            probabilities = np.take_along_axis(_softmax(logits), top_indices, axis=1)
            entries = pa.StructArray.from_arrays(
                [
                    pa.array(labels).take(top_indices.ravel()),
                    pa.array(probabilities.ravel()),
                ],
                ["label", "probability"],
            )
            return pa.ListArray.from_arrays(to_list_array(top_indices).offsets, entries)

        ranked_df = self._hashed(tickets).withColumn(
            "ranking", evaluate_once(rank_labels("_buckets"))
        )
        return ranked_df.drop("_buckets")

    def predict(
        self, tickets: DataFrame, fallback_label: str | None = None
    ) -> DataFrame:
        """Add `predicted_category` and its probability as `confidence`.

        Texts with no tokens are scored from the intercepts alone. If `fallback_label` is set, they
        get that label and a null confidence instead.
        """
        category = F.col("ranking")[0].label
        confidence = F.col("ranking")[0].probability
        if fallback_label is not None:
            has_tokens = F.size("tokens") > 0
            category = F.when(has_tokens, category).otherwise(fallback_label)
            confidence = F.when(has_tokens, confidence)
        prediction_cols = {"predicted_category": category, "confidence": confidence}
        return self.rank(tickets, 1).withColumns(prediction_cols).drop("ranking")

    def distribution(self, tickets: DataFrame) -> DataFrame:
        """Add the `probability` array, in the order of `labels`, and its argmax as `prediction`."""
        parameters = self._parameters

        @F.arrow_udf("struct<prediction: int, probability: array<double>>")
        def score_batch(buckets: pa.Array) -> pa.Array:
            logits = _compute_logits(buckets, *parameters.value)
            return pa.StructArray.from_arrays(
                [
                    pa.array(logits.argmax(axis=1), pa.int32()),
                    to_list_array(_softmax(logits)),
                ],
                ["prediction", "probability"],
            )

        scored_df = self._hashed(tickets).withColumn(
            "_outcome", evaluate_once(score_batch("_buckets"))
        )
        return scored_df.select(*tickets.columns, "_outcome.*")

    def _hashed(self, tickets: DataFrame) -> DataFrame:
        return with_buckets(tickets, self._buckets, "_buckets")


def _compute_logits(
    buckets: pa.StructArray, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    # A model that was fitted to a single class has an infinite intercept.
    return np.nan_to_num(SparseRows.from_arrow(buckets).times(weights) + intercepts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
