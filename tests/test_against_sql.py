"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from tests.support import assert_same_rows, run_sql
from ticketloom.plans import (
    audit,
    audit_sql,
    classification,
    classification_sql,
    clusters,
    clusters_sql,
    downloads,
    downloads_sql,
    features,
    features_sql,
    geography,
    geography_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    preprocess,
    preprocess_sql,
    regression,
    regression_sql,
    resolution,
    resolution_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
    trends,
    trends_sql,
    triage,
    triage_sql,
)

SQL = {
    downloads.consolidate_export_pages: downloads_sql.CONSOLIDATED_PAGES,
    downloads.pages_to_refetch: downloads_sql.PAGES_TO_REFETCH,
    downloads.download_outcomes: downloads_sql.DOWNLOAD_OUTCOMES,
    downloads.append_downloaded_tickets: downloads_sql.TICKET_STORE,
    ingest.normalize_source: ingest_sql.NORMALIZED_SOURCE,
    ingest.ingest_tickets: ingest_sql.INGESTED_TICKETS,
    ingest.tickets_per_year: ingest_sql.TICKETS_PER_YEAR,
    preprocess.preprocess_tickets: preprocess_sql.PREPROCESSED_TICKETS,
    preprocess.token_quality: preprocess_sql.TOKEN_QUALITY,
    preprocess.top_tokens: preprocess_sql.TOP_TOKENS,
    preprocess.vocabulary_audit: preprocess_sql.VOCABULARY_AUDIT,
    preprocess.missing_base_forms: preprocess_sql.MISSING_BASE_FORMS,
    labels.top_raw_labels: labels_sql.TOP_RAW_LABELS,
    labels.top_canonical_labels: labels_sql.TOP_CANONICAL_LABELS,
    labels.label_rank_comparison: labels_sql.LABEL_RANK_COMPARISON,
    labels.label_merge_summary: labels_sql.LABEL_MERGE_SUMMARY,
    labels.label_spelling_audit: labels_sql.LABEL_SPELLING_AUDIT,
    features.tfidf_hashed: features_sql.TFIDF_HASHED,
    features.tfidf_terms: features_sql.TFIDF_TERMS,
    features.token_buckets: features_sql.TOKEN_BUCKETS,
    classification.classifier_split: classification_sql.CLASSIFIER_SPLIT,
    classification.majority_baseline: classification_sql.MAJORITY_BASELINE,
    classification.class_keywords: classification_sql.CLASS_KEYWORDS,
    classification.keyword_baseline: classification_sql.KEYWORD_BASELINE,
    resolution.resolution_hours: resolution_sql.RESOLUTION_HOURS,
    resolution.category_median_hours: resolution_sql.CATEGORY_MEDIAN_HOURS,
    resolution.median_baseline_error: resolution_sql.MEDIAN_BASELINE_ERROR,
    regression.regression_split: regression_sql.REGRESSION_SPLIT,
    audit.score_tickets: audit_sql.TICKET_SCORES,
    audit.confusion_matrix: audit_sql.CONFUSION_MATRIX,
    audit.per_class_metrics: audit_sql.PER_CLASS_METRICS,
    audit.headline_metrics: audit_sql.HEADLINE_METRICS,
    audit.accuracy_by_borough_year: audit_sql.ACCURACY_BY_BOROUGH_YEAR,
    audit.serve_batch_report: audit_sql.BATCH_REPORT,
    triage.serve_text_report: triage_sql.TEXT_REPORT,
    triage.triage_requests: triage_sql.TRIAGED_REQUESTS,
    triage.triage_typed_request: triage_sql.TYPED_REQUESTS,
    triage.live_pulse: triage_sql.LIVE_PULSE,
    geography.borough_profiles: geography_sql.BOROUGH_PROFILES,
    geography.borough_headline: geography_sql.BOROUGH_HEADLINE,
    geography.assign_districts: geography_sql.ASSIGNED_DISTRICTS,
    geography.district_fingerprints: geography_sql.DISTRICT_FINGERPRINTS,
    geography.district_profiles: geography_sql.DISTRICT_PROFILES,
    trends.term_spikes: trends_sql.TERM_SPIKES,
    trends.term_spikes_zero_filled: trends_sql.ZERO_FILLED_TERM_SPIKES,
    trends.borough_term_spikes: trends_sql.BOROUGH_TERM_SPIKES,
    trends.daily_volume_anomalies: trends_sql.DAILY_VOLUME_ANOMALIES,
    clusters.assign_clusters: clusters_sql.ASSIGNED_CLUSTERS,
    clusters.cluster_top_terms: clusters_sql.CLUSTER_TOP_TERMS,
    clusters.cluster_label_crosstab: clusters_sql.CLUSTER_LABEL_CROSSTAB,
    clusters.cluster_top_labels: clusters_sql.CLUSTER_TOP_LABELS,
    clusters.cluster_entropy: clusters_sql.CLUSTER_ENTROPY,
    clusters.cluster_silhouette: clusters_sql.CLUSTER_SILHOUETTE,
    search.probe_retrieval: search_sql.PROBE_MATCHES,
    topics.topic_vocabulary: topics_sql.TOPIC_VOCABULARY,
    streams.stream_class_probabilities: streams_sql.CLASS_PROBABILITIES,
    streams.stream_live_pulse: streams_sql.FINAL_PULSE,
    streams.stream_daily_agreement: streams_sql.DAILY_AGREEMENT,
    streams.stream_district_volume: streams_sql.DISTRICT_VOLUME,
    streams.stream_term_spikes: streams_sql.FINAL_SPIKES,
}

parametrize_jobs = pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)


@parametrize_jobs
def test_matches_sql_on_materialized_tables(spark, medium_data, job):
    preprocess.preprocess_tickets(spark, medium_data)
    assert_same_rows(job(spark, medium_data), run_sql(medium_data, SQL[job]))


@parametrize_jobs
def test_matches_sql_on_raw_edge_case_sources(spark, odd_data, workspace, job):
    assert_same_rows(job(spark, odd_data, workspace), run_sql(odd_data, SQL[job]))


@parametrize_jobs
def test_matches_sql_without_tickets(spark, empty_data, job):
    assert_same_rows(job(spark, empty_data), run_sql(empty_data, SQL[job]))
