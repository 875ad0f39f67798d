"""Document quality classification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Its roughly 3,000 weights are
serialized in the task closure, so scoring a corpus takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.byte_network import ByteNetwork, NetworkSettings
from ticketloom.llm.storage import materialize
from ticketloom.llm.text import utf8
from ticketloom.operators.small_tables import table_from_columns
from ticketloom.session import configure_session

# Below 0.5 because dropping a good document costs more than keeping a poor one.
DEFAULT_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier that scores documents using only their text."""

    network: ByteNetwork

    def score(
        self, documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add a full-text `score` in [0, 1] and `predicted`, which is 1 if score >= `threshold`.

        Every row is scored, including duplicates and rows with null or empty text.
        """
        configure_session(documents.sparkSession)
        network = self.network

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(texts.to_pylist()))

        # Mark the UDF nondeterministic, or Catalyst inlines it in score filters and runs it twice.
        scored = documents.withColumn(
            "score", predict_probability.asNondeterministic()(utf8())
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the documents scoring at least `threshold`, with their columns unchanged."""
        packed = documents.select("text", F.struct("*").alias("row"))
        return self.score(packed, threshold).filter("predicted = 1").select("row.*")


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    texts_per_class: int = 2_000,
    bytes_per_class: int = 16 * 2**20,
    settings: NetworkSettings = NetworkSettings(),
) -> QualityClassifier:
    """Train on the documents whose `doc_id` is labelled 0 or 1; other labels are ignored.

    Sampling is by text hash, so duplicates count once. Each class is capped at `texts_per_class`
    untruncated texts and `bytes_per_class` bytes. The class prior is estimated from all labelled
    texts. If either class has no examples, every text is scored at the prior.
    """
    checksum = F.xxhash64(utf8())
    metadata = documents.select(
        "doc_id", checksum.alias("checksum"), F.length(utf8()).alias("size")
    )
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    labelled = materialize(
        metadata.join(valid_labels.distinct(), "doc_id").drop("doc_id").distinct()
    )

    positive_keys, negative_keys = (
        _sample_checksums(
            labelled.filter(F.col("label") == label), texts_per_class, bytes_per_class
        )
        for label in (1, 0)
    )
    sampled_keys = table_from_columns(
        documents.sparkSession,
        {"checksum": pa.array(sorted({*positive_keys, *negative_keys}), pa.int64())},
    )
    texts = documents.select(checksum.alias("checksum"), utf8().alias("text"))
    text_by_checksum = dict(
        texts.join(F.broadcast(sampled_keys), "checksum", "semi").distinct().collect()
    )

    class_counts = dict(labelled.groupBy("label").count().collect())
    network = ByteNetwork(settings)
    network.fit(
        [text_by_checksum[key] for key in positive_keys],
        [text_by_checksum[key] for key in negative_keys],
        prior_odds=(class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1),
    )
    return QualityClassifier(network)


def _sample_checksums(metadata: DataFrame, max_texts: int, max_bytes: int) -> list[int]:
    """Return the checksums of a sample of at most `max_texts` texts and `max_bytes` total bytes."""
    checksums = []
    for row in metadata.orderBy("checksum").limit(max_texts).collect():
        if row.size <= max_bytes:
            max_bytes -= row.size
            checksums.append(row.checksum)
    return checksums
