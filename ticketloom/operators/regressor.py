"""Linear regression model for resolution time, using text, categorical and time features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal
from ticketloom.operators.examples import deduplicate_examples
from ticketloom.operators.joins import join_lookup, estimate_table_bytes
from ticketloom.operators.small_tables import table_from_columns
from ticketloom.operators.tfidf import (
    REGRESSOR_BUCKETS,
    fit_text_features,
    get_text_feature_idf,
    with_buckets,
)

# L2 regularisation strength and maximum number of optimiser iterations.
REG_PARAM = 0.1
ITERATIONS = 50

CATEGORICAL_FEATURES = ("agency", "borough")
NUMERIC_FEATURES = ("hour_of_day", "day_of_week")

# Cap the model size because every executor gets a copy, including all category values.
MAX_MODEL_BYTES = 256 * 2**20
_BYTES_PER_WEIGHT = 64


class RegressionData:
    """Training data, deduplicated and profiled once for reuse by models with the same target."""

    def __init__(
        self,
        train_df: DataFrame,
        target: str,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    ):
        self._target = target
        self._examples = deduplicate_examples(
            train_df, ["tokens", *categorical_cols, *NUMERIC_FEATURES], target
        )
        self._text = fit_text_features(self._examples.rows, REGRESSOR_BUCKETS, "_text")
        unpivoted_df = self._examples.rows.unpivot(
            "copies", list(categorical_cols), "feature", "value"
        ).dropna()
        size_bytes = F.sum(F.octet_length("value") + _BYTES_PER_WEIGHT)
        distinct_values_df = unpivoted_df.drop("copies").distinct()
        feature_stats = (
            distinct_values_df.groupBy("feature")
            .agg(F.min("value"), size_bytes)
            .collect()
        )
        _check_model_size(sum(size_bytes for _, _, size_bytes in feature_stats))
        self._first_values = {feature: value for feature, value, _ in feature_stats}

    def fit(
        self,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
        penalty: float = REG_PARAM,
        iterations: int = ITERATIONS,
    ) -> PipelineModel:
        """Fit a standard MLlib pipeline. Null and unseen categories contribute 0 to predictions."""
        index_cols = [f"_{name}_index" for name in categorical_cols]
        one_hot_cols = [f"_{name}_flags" for name in categorical_cols]
        # The encoder needs at least one value, even for an all-null column.
        filled_df = self._examples.rows.fillna(
            {name: self._first_values.get(name, "none") for name in categorical_cols}
        )
        indexer = StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ).fit(filled_df)
        encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
        stages = [
            *self._text,
            indexer,
            encoder.fit(indexer.transform(self._examples.rows)),
            VectorAssembler(
                inputCols=["_text", *one_hot_cols, *NUMERIC_FEATURES],
                outputCol="_features",
            ),
        ]
        regression = LinearRegression(
            featuresCol="_features",
            labelCol=self._target,
            weightCol="copies",
            solver="l-bfgs",
            regParam=penalty * self._examples.penalty_factor,
            maxIter=iterations,
        ).fit(PipelineModel(stages).transform(self._examples.rows))
        return PipelineModel([*stages, regression])


def predict(model: PipelineModel, tickets: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as `output_col`."""
    return model.transform(tickets).select(
        *tickets.columns, F.col("prediction").alias(output_col)
    )


def regressor_to_tables(
    spark: SparkSession, model: PipelineModel
) -> dict[str, DataFrame]:
    """Export a fitted regressor as two tables.

    `text_weights` has one (bucket_no, idf, weight) row per bucket. `feature_weights` has one
    (feature, value, weight) row per category value, plus a row with a null value for each numeric
    feature and for the intercept.
    """
    num_buckets, idf = get_text_feature_idf(model.stages)
    indexer = model.stages[3]
    regression = model.stages[-1]
    weights = [*regression.coefficients.toArray().tolist(), regression.intercept]
    weight_by_bucket = dict(zip(idf, weights))
    categories = zip(indexer.getInputCols(), indexer.labelsArray)
    features = [(name, value) for name, values in categories for value in values]
    features += [(name, None) for name in (*NUMERIC_FEATURES, "intercept")]
    tables = {
        "text_weights": {
            "bucket_no": range(num_buckets),
            "idf": [idf.get(bucket, 0.0) for bucket in range(num_buckets)],
            "weight": [
                weight_by_bucket.get(bucket, 0.0) for bucket in range(num_buckets)
            ],
        },
        "feature_weights": {
            "feature": [name for name, _ in features],
            "value": [value for _, value in features],
            "weight": weights[len(idf) :],
        },
    }
    return {
        name: table_from_columns(spark, columns) for name, columns in tables.items()
    }


def predict_from_tables(
    text_weights: DataFrame,
    feature_weights: DataFrame,
    tickets: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add the same prediction as `predict`, using only the output of `regressor_to_tables`."""
    _check_model_size(estimate_table_bytes(text_weights))
    bucket_rows = sorted(text_weights.collect())
    bucket_weights = complex_literal(
        [row.idf * row.weight for row in bucket_rows], "array<double>"
    )
    products = F.zip_with(
        "_text.indices", "_text.values", lambda bucket, tf: bucket_weights[bucket] * tf
    )
    prediction = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    features_df = with_buckets(tickets, len(bucket_rows), "_text")

    numeric_weight = F.max(F.when(F.isnull("value"), F.col("weight")))
    for feature, weight in sorted(
        feature_weights.groupBy("feature").agg(numeric_weight).collect()
    ):
        if weight is None:
            lookup_df = feature_weights.filter(F.col("feature") == feature).select(
                "value", "weight"
            )
            features_df = join_lookup(
                features_df, lookup_df.toDF(feature, f"_{feature}_weight"), [feature]
            )
            prediction += F.zeroifnull(f"_{feature}_weight")
        else:
            prediction += weight * (1 if feature == "intercept" else F.col(feature))
    return features_df.select(*tickets.columns, prediction.alias(output_col))


def _check_model_size(model_bytes: int) -> None:
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"The regressor would take more than {MAX_MODEL_BYTES // 2**20} MB."
        )
