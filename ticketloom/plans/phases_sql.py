"""DuckDB SQL equivalent of the `phases` report."""

from ticketloom.plans.classification_sql import CLASSIFIER_SPLIT
from ticketloom.plans.common_sql import CORPUS, query
from ticketloom.plans.geography_sql import PROFILES
from ticketloom.plans.regression_sql import REGRESSION_EXAMPLES

ROWS_PER_PHASE = query(
    CORPUS,
    REGRESSION_EXAMPLES,
    PROFILES,
    f"""
    SELECT 'ingest_tickets' AS phase, 1 AS position, count(*) AS rows_used,
           NULL::BIGINT AS test_rows FROM tickets
    UNION ALL SELECT 'preprocess_tickets', 2, count(*), NULL FROM corpus
    UNION ALL SELECT 'train_category_classifier', 3, count(*), count(*) FILTER (split = 'test')
              FROM ({CLASSIFIER_SPLIT})
    UNION ALL SELECT 'train_resolution_regressor', 4, count(*), count(*) FILTER (split = 'test')
              FROM timed_examples
    UNION ALL SELECT 'discover_latent_issues', 5, count(*), NULL FROM corpus WHERE len(tokens) >= 2
    UNION ALL SELECT 'borough_profiles', 6, count(*), NULL FROM local
    UNION ALL SELECT 'cluster_sentence_vectors', 7, count(*), NULL FROM ticket_vectors""",
)
