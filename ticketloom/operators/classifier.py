"""The category classifier: multinomial logistic regression over hashed TF-IDF or embeddings."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal
from ticketloom.functions.hashing import TEST_FRACTION
from ticketloom.functions.vectors import to_list_array
from ticketloom.operators.examples import DeduplicatedExamples, deduplicate_examples
from ticketloom.operators.scoring import MAX_WEIGHTS
from ticketloom.operators.small_tables import collect_bounded, table_from_columns
from ticketloom.operators.tfidf import (
    CLASSIFIER_BUCKETS,
    MIN_DOCUMENTS,
    fit_text_features,
    get_text_feature_idf,
)

# L2 regularisation strength and maximum number of optimiser iterations.
PENALTY = 0.01
ITERATIONS = 20


@dataclass(frozen=True)
class ClassifierSettings:
    """Hash bucket count, minimum document frequency, L2 penalty and test split fraction."""

    buckets: int = CLASSIFIER_BUCKETS
    min_docs: int = MIN_DOCUMENTS
    penalty: float = PENALTY
    test_fraction: float = TEST_FRACTION


def fit_classifier(
    train: DataFrame,
    buckets: int = CLASSIFIER_BUCKETS,
    penalty: float = PENALTY,
    iterations: int = ITERATIONS,
    min_documents: int = MIN_DOCUMENTS,
) -> PipelineModel:
    """Fit a classifier that predicts `label` from `tokens`.

    The result is a standard MLlib pipeline whose only input is `tokens`. It has no label indexer,
    which would drop or reject tickets with unseen categories.
    """
    examples = deduplicate_examples(train, ["label", "tokens"])
    feature_stages = fit_text_features(
        examples.rows, buckets, "_features", min_documents
    )
    return _fit_softmax(examples, feature_stages, buckets, penalty, iterations)


def fit_embedding_classifier(
    train: DataFrame, penalty: float = PENALTY, iterations: int = ITERATIONS
) -> PipelineModel:
    """Fit a classifier that predicts `label` from `embedding`.

    The model expects input prepared by `with_embedding_features`.
    """
    examples = deduplicate_examples(train, ["label", "embedding"])
    num_features = examples.rows.select(F.size("embedding")).first()[0]
    with_features = replace(examples, rows=with_embedding_features(examples.rows))
    return _fit_softmax(with_features, [], num_features, penalty, iterations)


def with_embedding_features(tickets: DataFrame) -> DataFrame:
    """Add `_features`, the `embedding` array converted to an MLlib vector."""
    return tickets.withColumn("_features", array_to_vector(F.col("embedding")))


def _fit_softmax(
    examples: DeduplicatedExamples,
    feature_stages: list[Transformer],
    num_features: int,
    penalty: float,
    iterations: int,
) -> PipelineModel:
    classes = examples.rows.select("label").distinct()
    labels = sorted(
        row.label
        for row in collect_bounded(classes, MAX_WEIGHTS // num_features, "labels")
    )
    label_index = (
        F.array_position(complex_literal(labels, "array<string>"), F.col("label")) - 1
    )
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
    indexed = examples.rows.select(
        "*", label_index.cast("double").alias("_class", metadata=metadata)
    )
    regression = LogisticRegression(
        family="multinomial",
        featuresCol="_features",
        labelCol="_class",
        weightCol="copies",
        regParam=penalty * examples.penalty_factor,
        maxIter=iterations,
    ).fit(PipelineModel(feature_stages).transform(indexed))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=labels
    )
    return PipelineModel([*feature_stages, regression, label_decoder])


def get_classifier_labels(model: PipelineModel) -> list[str]:
    """Return the class labels of a fitted classifier, in code point order."""
    return list(model.stages[-1].getLabels())


def classify(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add `predicted_category` and its probability as `confidence`."""
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(tickets).select(
        *tickets.columns, "predicted_category", confidence
    )


def export_classifier_tables(
    spark: SparkSession, model: PipelineModel
) -> dict[str, DataFrame]:
    """Export a fitted classifier as the coefficient and IDF tables used by `TableClassifier`."""
    buckets, idf_by_bucket = get_text_feature_idf(model.stages)
    labels = get_classifier_labels(model)
    regression = model.stages[-2]
    coefs = np.zeros((len(labels), buckets))
    idf = np.zeros(buckets)
    coefs[:, list(idf_by_bucket)] = regression.coefficientMatrix.toArray()
    idf[list(idf_by_bucket)] = list(idf_by_bucket.values())
    intercepts = regression.interceptVector.toArray()
    tables = {
        "served_model": {
            "label": labels,
            "intercept": intercepts,
            "coefs": to_list_array(coefs),
        },
        "served_idf": {"bucket_no": np.arange(buckets), "idf": idf},
    }
    return {
        name: table_from_columns(spark, columns) for name, columns in tables.items()
    }
