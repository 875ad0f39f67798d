"""Tests for trained models: parity with plain MLlib fits, held-out performance and export."""

import json
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.regression import LinearRegression

from tests.support import macro_f1, newest, read, to_row_tuples, run_sql, versions
from ticketloom.operators import regressor
from ticketloom.operators.classifier import (
    ClassifierSettings,
    export_classifier_tables,
    classify,
    fit_classifier,
)
from ticketloom.operators.regressor import (
    RegressionData,
    predict,
    predict_from_tables,
    regressor_to_tables,
)
from ticketloom.operators.scoring import TableClassifier
from ticketloom.plans import (
    classification,
    classification_sql,
    regression,
    regression_sql,
)
from ticketloom.plans.common_sql import SPLIT_EXPR, labelled
from ticketloom.plans.resolution_sql import RESOLUTION_HOURS

COLUMNS = (
    "label string, tokens array<string>, agency string, borough string, hour_of_day int, "
    "day_of_week int, hours double"
)


@pytest.fixture(scope="module")
def examples(spark):
    """Build noisy training examples with nulls, a third of which are duplicates of one row."""
    rng, rows = np.random.default_rng(5), []
    for _ in range(600):
        class_id, hour = int(rng.integers(3)), int(rng.integers(3))
        tokens = [
            f"word{class_id + rng.integers(3)}" for _ in range(rng.integers(1, 4))
        ]
        agency = [None, "north", "south"][rng.integers(3)]
        rows.append(
            (
                f"kind{class_id}",
                tokens,
                agency,
                None,
                hour,
                2,
                class_id + hour + rng.normal(),
            )
        )
    rows += [rows[0]] * 300 + [("kind0", ["typo"], "north", None, 1, 2, 1.0)]
    return spark.createDataFrame(rows, COLUMNS).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def trained(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trained"))


def test_classifier_on_deduplicated_rows_matches_mllib_pipeline(examples):
    reference_model = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="index"),
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=64),
            IDF(inputCol="counts", outputCol="features", minDocFreq=10),
            LogisticRegression(labelCol="index", regParam=0.01, maxIter=100),
        ]
    ).fit(examples)
    expected = [
        max(row.probability) for row in reference_model.transform(examples).collect()
    ]
    scored_df = classify(fit_classifier(examples, buckets=64, iterations=100), examples)
    assert [row.confidence for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_regressor_on_deduplicated_rows_matches_mllib_fit_and_export(spark, examples):
    model = RegressionData(examples, "hours").fit()
    features_df = PipelineModel(model.stages[:-1]).transform(examples)
    reference_estimator = LinearRegression(
        featuresCol="_features", labelCol="hours", regParam=0.1, solver="l-bfgs"
    )
    expected = reference_estimator.fit(features_df).coefficients.toArray()
    assert model.stages[-1].coefficients.toArray() == pytest.approx(expected, abs=1e-4)

    unseen_rows = [
        ("x", ["word1", "word1", "new"], "west", "Far", 5, 7, 0.0),
        ("x", [], None, None, 0, 1, 0.0),
    ]
    tickets_df = examples.limit(50).union(spark.createDataFrame(unseen_rows, COLUMNS))
    tables = regressor_to_tables(spark, model).values()
    rows = predict_from_tables(
        *tables, predict(model, tickets_df, "own"), "exported"
    ).collect()
    assert len(rows) == 52
    assert [row.exported for row in rows] == pytest.approx([row.own for row in rows])


def test_high_cardinality_agency_gets_one_weight_per_value(spark, monkeypatch):
    rows = [
        ("x", [], f"agency{n}", None, 1, 1, float(n % 100)) for n in range(1_200)
    ] * 2
    tickets_df = spark.createDataFrame(rows, COLUMNS).coalesce(1).checkpoint()
    model = RegressionData(tickets_df, "hours").fit()
    tables = regressor_to_tables(spark, model)
    assert tables["feature_weights"].filter("feature = 'agency'").count() == 1_200
    scored_df = predict_from_tables(
        *tables.values(), predict(model, tickets_df, "own"), "exported"
    )
    assert all(
        abs(row.own - row.hours) + abs(row.exported - row.hours) < 1
        for row in scored_df.collect()
    )
    monkeypatch.setattr(regressor, "MAX_MODEL_BYTES", 10_000)
    with pytest.raises(ValueError, match="would take more"):
        RegressionData(tickets_df, "hours")


def test_settings_are_applied_and_each_model_is_fitted_once(
    spark, medium_data, workspace
):
    rows = classification.compare_classifier_settings(
        spark, medium_data, workspace
    ).collect()
    runs = {row.run: row for row in rows}
    default = runs.pop("default")
    split_sizes = Counter(
        row[2]
        for row in to_row_tuples(
            run_sql(medium_data, classification_sql.CLASSIFIER_SPLIT)
        )
    )
    assert default[1:7] == (
        16_384,
        10,
        0.01,
        0.2,
        split_sizes["train"],
        split_sizes["test"],
    )
    assert [row[name] for name, row in runs.items()] == [4_096, 50, 0.1, 0.3]
    assert all(
        row.macro_f1 >= 0.75 and row.train_rows + row.test_rows == split_sizes.total()
        for row in rows
    )
    assert (
        runs["min_docs"].active_buckets
        < default.active_buckets
        != runs["buckets"].active_buckets
    )
    assert (
        runs["penalty"].mean_confidence
        < default.mean_confidence
        != runs["min_docs"].mean_confidence
    )
    assert runs["test_fraction"].test_rows > 1.3 * default.test_rows

    versions_before = versions(workspace)
    settings = ClassifierSettings(buckets=4_096)
    classification.export_classifier(spark, medium_data, workspace, settings=settings)
    assert versions(workspace) - versions_before == {"classifier_export": 1}
    assert len(read(newest(workspace, "classifier_export"), "served_idf")) == 4_096


def test_embedding_classifier_predicts_category_of_held_out_tickets(
    spark, medium_data, workspace
):
    source = labelled("ticket_vectors")
    sql = f"SELECT unique_key, label, {SPLIT_EXPR} FROM ({source}) WHERE label IS NOT NULL"
    tickets = to_row_tuples(run_sql(medium_data, sql))
    label_counts = Counter(label for _, label, _ in tickets)
    top_labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))[
        :20
    ]
    held_out = Counter(
        row[:2] for row in tickets if row[1] in top_labels and row[2] == "test"
    )
    for _ in range(2):
        rows = to_row_tuples(
            classification.train_embedding_classifier(spark, medium_data, workspace)
        )
    assert (
        Counter(row[:2] for row in rows) == held_out
        and max(versions(workspace).values()) == 1
    )
    assert np.mean([label == predicted for _, label, predicted, _ in rows]) >= 0.75
    summary = json.loads(
        (newest(workspace, "embedding_classifier_report") / "summary.json").read_text()
    )
    assert summary["macro_f1"] == pytest.approx(macro_f1(row[1:3] for row in rows))


def test_classifier_handles_single_class_with_no_frequent_terms(spark):
    df = spark.createDataFrame(
        [("only", ["word"])], "label string, tokens array<string>"
    )
    exported_model = TableClassifier(
        *export_classifier_tables(spark, fit_classifier(df)).values()
    )
    assert to_row_tuples(exported_model.predict(df)) == [
        ("only", ("word",), "only", 1.0)
    ]


def test_classifier_beats_both_baselines_on_held_out_tickets(spark, odd_data, trained):
    split_rows = to_row_tuples(run_sql(odd_data, classification_sql.CLASSIFIER_SPLIT))
    predictions = to_row_tuples(
        classification.train_category_classifier(spark, odd_data, trained)
    )
    held_out = Counter(
        (key, label) for key, label, split in split_rows if split == "test"
    )
    assert Counter(row[:2] for row in predictions) == held_out
    assert all(1 / 20 <= confidence <= 1 for *_, confidence in predictions)

    keyword_rows = to_row_tuples(run_sql(odd_data, classification_sql.KEYWORD_BASELINE))
    expected = {
        "classifier": macro_f1(row[1:3] for row in predictions),
        "keyword": macro_f1(row[1:3] for row in keyword_rows),
        "majority": to_row_tuples(
            run_sql(odd_data, classification_sql.MAJORITY_BASELINE)
        )[0][3],
    }
    assert expected["classifier"] > max(0.75, expected["keyword"], expected["majority"])
    for row in classification.baseline_comparison(spark, odd_data, trained).collect():
        assert row.macro_f1 == pytest.approx(expected[row.model])
        assert row.lift_over_keyword == pytest.approx(
            expected[row.model] - expected["keyword"]
        )

    per_class = classification.trained_class_metrics(spark, odd_data, trained).collect()
    assert statistics.mean(row.f1 for row in per_class) == pytest.approx(
        expected["classifier"]
    )
    summary = json.loads(
        (newest(trained, "classifier_report") / "summary.json").read_text()
    )
    assert (summary["rows"], summary["test_rows"]) == (
        len(split_rows),
        len(predictions),
    )
    assert (len(summary["classes"]), set(summary["models"])) == (20, set(expected))


def test_exported_classifier_matches_model_scores(spark, odd_data, trained):
    rows = classification.export_classifier(spark, odd_data, trained).collect()
    assert rows
    assert all(row.exported_category == row.model_category for row in rows)
    assert all(
        abs(row.exported_confidence - row.model_confidence) < 1e-9 for row in rows
    )


@pytest.fixture(scope="module")
def timed(odd_data):
    """Return training resolution hours by label and the held-out (key, label, hours) rows."""
    train, test = defaultdict(list), []
    for key, label, hours, *_, split in to_row_tuples(
        run_sql(odd_data, regression_sql.REGRESSION_SPLIT)
    ):
        (
            train[label].append(hours)
            if split == "train"
            else test.append((key, label, hours))
        )
    return train, test


def assert_beats_mean_baseline(rows, prediction_col, train):
    mean = statistics.mean(
        math.log1p(hours) for values in train.values() for hours in values
    )
    actual = np.log1p([row.resolution_hours for row in rows])
    predicted = np.array([row[prediction_col] for row in rows])
    assert predicted.min() >= 0.01
    assert (
        np.abs(np.log1p(predicted) - actual).mean()
        <= 0.7 * np.abs(mean - actual).mean()
    )


def test_regressors_beat_mean_baseline_and_report_correct_metrics(
    spark, odd_data, trained, timed
):
    train, test = timed
    rows = regression.train_resolution_regressor(spark, odd_data, trained).collect()
    assert Counter(row[:3] for row in rows) == Counter(test)
    medians = {label: statistics.median_low(hours) for label, hours in train.items()}
    assert all(row.baseline_hours == medians[row.label] for row in rows)
    assert_beats_mean_baseline(rows, "v1_hours", train)
    assert_beats_mean_baseline(rows, "v2_hours", train)

    def mae(records, model):
        return statistics.mean(
            abs(row.resolution_hours - row[f"{model}_hours"]) for row in records
        )

    for row in regression.regression_comparison(spark, odd_data, trained).collect():
        improvement_pct = 100 * (1 - mae(rows, row.model) / mae(rows, "baseline"))
        assert (row.test_rows, row.improvement_pct) == (
            len(rows),
            pytest.approx(improvement_pct),
        )
        assert row.target_met == (improvement_pct >= 10)
    errors_by_label = regression.error_by_category(spark, odd_data, trained).collect()
    assert sum(row.support for row in errors_by_label) == len(rows)
    for row in errors_by_label:
        label_rows = [ticket for ticket in rows if ticket.label == row.label]
        median = statistics.median(ticket.resolution_hours for ticket in label_rows)
        assert row[2:5] == pytest.approx(
            (median, mae(label_rows, "v2"), mae(label_rows, "baseline"))
        )


def test_exported_regressor_matches_model_predictions(spark, odd_data, trained, timed):
    train, test = timed
    medians = {label: statistics.median_low(hours) for label, hours in train.items()}
    rows = regression.export_regressor(spark, odd_data, trained).collect()
    assert len(rows) == len(test)
    assert all(
        math.isclose(row.exported_hours, row.model_hours, rel_tol=1e-9) for row in rows
    )
    assert all(row.exported_median_hours == medians[row.label] for row in rows)


def test_predicted_category_changes_hours_only_when_misclassified(
    spark, odd_data, trained, timed
):
    rows = regression.regress_on_predicted_category(spark, odd_data, trained).collect()
    assert len(rows) == len(timed[1])
    for row in rows:
        is_correct = row.predicted_category == row.label
        assert (row.hours_from_prediction == row.hours_from_label) == is_correct
    assert_beats_mean_baseline(rows, "hours_from_prediction", timed[0])


def test_raw_hours_model_beats_mean_baseline(spark, medium_data, workspace):
    stats_sql = f"SELECT avg(resolution_hours), count(*) FROM ({RESOLUTION_HOURS}) GROUP BY {SPLIT_EXPR}"
    (_, test_rows), (train_mean, _) = to_row_tuples(
        run_sql(medium_data, f"{stats_sql} ORDER BY {SPLIT_EXPR}")
    )
    rows = regression.regress_raw_hours(spark, medium_data, workspace).collect()
    mae = statistics.mean(
        abs(row.resolution_hours - row.predicted_hours) for row in rows
    )
    assert len(rows) == test_rows
    assert mae < statistics.mean(abs(row.resolution_hours - train_mean) for row in rows)
    summary = json.loads(
        (newest(workspace, "raw_hours_report") / "summary.json").read_text()
    )
    assert summary["mae"] == pytest.approx(mae)
