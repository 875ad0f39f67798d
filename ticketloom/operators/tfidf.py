"""Term counts and TF-IDF weights, by term or by hashed bucket."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once, total
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.ranking import descending_order, top_rows
from ticketloom.operators.tokens import term_frequencies

# Widths of the hashed feature spaces, and the fewest documents that give a term any weight.
CLASSIFIER_BUCKETS = 16_384
REGRESSOR_BUCKETS = 4_096
MIN_DOCUMENTS = 10


def with_buckets(tickets: DataFrame, buckets: int, name: str = "buckets") -> DataFrame:
    """Add struct(indices, values): the buckets of each row's `tokens` and the count in each.

    SQL's `hash` treats a word's last bytes differently from standard MurmurHash3, so this has to go
    through MLlib to agree with training and with serving code in other languages.
    """
    hashed = HashingTF(
        inputCol="tokens", outputCol=name, numFeatures=buckets
    ).transform(tickets)
    return hashed.withColumn(name, F.unwrap_udt(name))


def bucket_counts(tickets: DataFrame, buckets: int, *carried: str) -> DataFrame:
    """One row (carried, position, bucket, tf) per ticket and bucket. `position` counts from 0."""
    pairs = F.arrays_zip("buckets.indices", "buckets.values")
    hashed = with_buckets(tickets, buckets)
    return hashed.select(
        *carried, F.posexplode(pairs).alias("position", "pair")
    ).select(
        *carried,
        "position",
        F.col("pair.indices").alias("bucket"),
        F.col("pair.values").cast("int").alias("tf"),
    )


def term_counts(tickets: DataFrame, *carried: str) -> DataFrame:
    """One row (carried, position, term, tf) per ticket and different token.

    Counts are the runs in a ticket's sorted tokens, which takes neither a row id nor a shuffle.
    """
    ordered = F.col("ordered")
    ends = F.filter(
        F.transform(ordered, lambda _, index: index + 1),
        lambda end: ~F.get(ordered, end).eqNullSafe(ordered[end - 1]),
    )
    runs = (
        tickets.select(*carried, evaluate_once(F.sort_array("tokens")).alias("ordered"))
        .withColumn("ends", evaluate_once(ends))
        .select("*", F.posexplode("ends").alias("position", "end"))
    )
    start = F.coalesce(F.get("ends", F.col("position") - 1), F.lit(0))
    term = ordered[F.col("end") - 1]
    return runs.select(
        *carried, "position", term.alias("term"), (F.col("end") - start).alias("tf")
    )


def compute_idf(
    counts: DataFrame,
    key: str,
    min_documents: int = MIN_DOCUMENTS,
    weight: Column | None = None,
) -> DataFrame:
    """(key, df, idf) from `term_counts` or `bucket_counts`. Rare keys get an idf of 0."""
    weight = F.lit(1) if weight is None else weight
    # Every document has exactly one row at position 0, so the same pass counts the documents.
    frequencies = counts.groupBy(key).agg(
        F.sum(weight).alias("df"),
        F.sum(F.when(F.col("position") == 0, weight)).alias("firsts"),
    )
    frequencies = frequencies.checkpoint()
    documents = frequencies.agg(total("firsts")).first()[0]
    idf = F.when(
        F.col("df") >= min_documents, F.log((documents + 1) / (F.col("df") + 1))
    )
    return frequencies.select(key, "df", idf.otherwise(0.0).alias("idf"))


def with_tfidf(
    counts: DataFrame, key: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Add `df` and `weight` to `term_counts` or `bucket_counts`."""
    weighted = join_lookup(counts, compute_idf(counts, key, min_documents), [key])
    return weighted.withColumn("weight", F.col("tf") * F.col("idf")).drop(
        "position", "idf"
    )


def fit_text_features(
    examples: DataFrame, buckets: int, output: str, min_documents: int = MIN_DOCUMENTS
) -> list[Transformer]:
    """Pipeline stages from `tokens` to TF-IDF, for examples that each stand for `copies` tickets.

    Buckets with an idf of 0 are cut out. They could never get a weight, and without them an
    optimiser has far less to send to the executors in each iteration.
    """
    counts = bucket_counts(examples, buckets, "copies")
    frequencies = compute_idf(counts, "bucket", min_documents, F.col("copies"))
    used = sorted(
        frequencies.filter(F.col("idf") > 0).select("bucket", "idf").collect()
    )
    indices, idf = zip(*(used or [(0, 0.0)]))
    return [
        HashingTF(inputCol="tokens", outputCol="_counts", numFeatures=buckets),
        VectorSlicer(inputCol="_counts", outputCol="_used", indices=list(indices)),
        ElementwiseProduct(
            inputCol="_used", outputCol=output, scalingVec=Vectors.dense(idf)
        ),
    ]


def get_text_feature_idf(stages: list[Transformer]) -> tuple[int, dict[int, float]]:
    """From `fit_text_features`: the number of buckets, and the idf of each feature's bucket."""
    hashing, slicer, scaler = stages[:3]
    idf = scaler.getScalingVec().toArray().tolist()
    return hashing.getNumFeatures(), dict(zip(slicer.getIndices(), idf))


def vocabulary(
    tickets: DataFrame,
    size: int,
    min_documents: int = MIN_DOCUMENTS,
    weight: Column | None = None,
) -> DataFrame:
    """The most used terms among those that enough tickets hold, numbered from 0."""
    common = term_frequencies(tickets, weight).filter(
        F.col("documents") >= min_documents
    )
    return top_rows(common, descending_order("occurrences", "term"), size).select(
        "term", (F.col("rank") - 1).alias("term_index"), "occurrences", "documents"
    )
