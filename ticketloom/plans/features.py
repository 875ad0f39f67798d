"""Jobs that expose the models' text features as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.operators.tfidf import (
    CLASSIFIER_BUCKETS,
    MIN_DOCUMENTS,
    REGRESSOR_BUCKETS,
    bucket_counts,
    term_counts,
    with_buckets,
    with_tfidf,
)
from ticketloom.operators.tokens import terms
from ticketloom.project import Project


def tfidf_hashed(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    buckets: int = CLASSIFIER_BUCKETS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute TF-IDF weights for each ticket's hashed token buckets."""
    corpus = Project(spark, data_dir, workspace).corpus(labels=False)
    return with_tfidf(
        bucket_counts(corpus, buckets, "unique_key"), "bucket", min_documents
    )


def tfidf_terms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute TF-IDF weights for each ticket's terms, which are readable and collision-free."""
    corpus = Project(spark, data_dir, workspace).corpus(labels=False)
    return with_tfidf(term_counts(corpus, "unique_key"), "term", min_documents)


def token_buckets(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List each token's hash bucket in both models and how many other tokens collide with it."""
    occurrences = terms(Project(spark, data_dir, workspace).corpus(labels=False)).toDF(
        "token"
    )
    tokens = occurrences.groupBy("token").agg(F.count("*").alias("occurrences"))
    tokens = tokens.withColumn("tokens", F.array("token"))
    buckets_per_model = {
        "classifier": CLASSIFIER_BUCKETS,
        "regressor": REGRESSOR_BUCKETS,
    }
    for model, num_buckets in buckets_per_model.items():
        hashed = with_buckets(tokens, num_buckets)
        tokens = hashed.withColumn(f"{model}_bucket", F.col("buckets.indices")[0]).drop(
            "buckets"
        )
    collisions = {
        f"{model}_collisions": F.count("*").over(Window.partitionBy(f"{model}_bucket"))
        - 1
        for model in buckets_per_model
    }
    return tokens.drop("tokens").withColumns(collisions)
