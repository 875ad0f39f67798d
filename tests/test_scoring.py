"""Tests for scoring from model tables, baseline models and evaluation metrics."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.support import to_row_tuples
from ticketloom.operators import metrics
from ticketloom.operators.baselines import extract_label_keywords, predict_by_keywords
from ticketloom.operators.scoring import TableClassifier
from ticketloom.plans.audit import serve_batch_report
from ticketloom.plans.triage import serve_text_report
from ticketloom.sources.tables import SCHEMAS

NOISE_BUCKET = 7582


def make_tokens_df(spark, *token_lists):
    return spark.createDataFrame(
        [(list(tokens),) for tokens in token_lists], "tokens array<string>"
    )


@pytest.fixture
def model(spark):
    def make_coefs(weight):
        return [weight if bucket == NOISE_BUCKET else 0.25 for bucket in range(16_384)]

    classes = [
        ("b", 0.0, make_coefs(0.0)),
        ("a", 0.0, make_coefs(0.0)),
        ("Racket", -1.0, make_coefs(1.0)),
    ]
    return TableClassifier(
        spark.createDataFrame(classes, SCHEMAS["served_model"]),
        spark.createDataFrame([(NOISE_BUCKET, 2.0)], SCHEMAS["served_idf"]),
    )


def test_ranking_breaks_ties_by_label_and_is_numerically_stable(spark, model):
    tickets_df = make_tokens_df(spark, [], ["unlisted"], ["noise"], ["noise"] * 5_000)
    empty_ranking, oov_ranking, short_ranking, long_ranking = (
        row.ranking for row in model.rank(tickets_df, 5).collect()
    )
    assert [entry.label for entry in empty_ranking] == ["a", "b", "Racket"]
    assert oov_ranking == empty_ranking
    assert short_ranking[0] == ("Racket", pytest.approx(math.e / (math.e + 2)))
    assert long_ranking == [("Racket", 1.0), ("a", 0.0), ("b", 0.0)]


def test_distribution_is_in_code_point_order(spark, model):
    row = model.distribution(make_tokens_df(spark, [])).first()
    assert (model.labels, row.prediction) == (["Racket", "a", "b"], 1)
    assert row.probability == pytest.approx(
        [p / (2 + 1 / math.e) for p in (1 / math.e, 1, 1)]
    )


def test_predict_uses_fallback_label_for_empty_tokens(spark, model):
    assert to_row_tuples(model.predict(make_tokens_df(spark, []), "Other")) == [
        ((), "Other", None)
    ]


def test_keyword_baseline_breaks_ties_by_label_frequency(spark):
    rows = [
        ("small", ["x", "y"]),
        ("large", ["y", "z"]),
        ("large", ["z"]),
        ("alike", ["x"]),
    ]
    keywords = extract_label_keywords(
        spark.createDataFrame(rows, "label string, tokens array<string>")
    )
    tickets_df = make_tokens_df(spark, "xy", "y", "xxxz", "x", "q", "")
    assert [
        row[1:] for row in to_row_tuples(predict_by_keywords(tickets_df, keywords))
    ] == [
        ("small", 2),
        ("large", 1),
        ("large", 1),
        ("alike", 1),
        ("large", 0),
        ("large", 0),
    ]


def test_macro_f1_penalises_minority_class_errors_more_than_weighted_f1(spark):
    rows = [(0.0, 0.0)] * 8 + [(1.0, 0.0), (0.0, 2.0)]
    predictions_df = spark.createDataFrame(
        rows, "label double, predicted_category double"
    )
    actual = metrics.overall_metrics(metrics.confusion_counts(predictions_df)).first()
    evaluator = MulticlassClassificationEvaluator(predictionCol="predicted_category")
    assert tuple(actual) == pytest.approx(
        (10, 0.8, 8 / 27, evaluator.evaluate(predictions_df))
    )


def test_r2_is_zero_when_target_has_zero_variance(spark):
    df = spark.createDataFrame(
        [(0.1, 3.1), (0.1, -3.9)], "resolution_hours double, guess double"
    )
    errors = df.agg(*metrics.regression_errors("guess")).first()
    assert tuple(errors) == pytest.approx((3.5, math.sqrt(12.5), 0.0))


def test_batch_report_samples_a_raw_table(spark, small_data):
    table_path = f"{small_data}/tickets_historic.parquet"
    report = serve_batch_report(
        spark, small_data, table=table_path, sample_size=200
    ).first()
    assert report.rows_scored == 200
    assert report.accuracy > 0.7


def test_text_report_for_a_single_text(spark, small_data):
    [report] = serve_text_report(
        spark, small_data, text="Stereo blaring all night"
    ).collect()
    assert report.label_1.startswith("Racket")
    assert report.probability_1 >= report.probability_2 >= report.probability_3


@pytest.mark.parametrize("job", [serve_batch_report, serve_text_report])
def test_missing_model_error_includes_table_name(spark, small_data, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="served_model"):
        job(spark, small_data, model_dir=str(tmp_path))
