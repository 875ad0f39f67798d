"""DuckDB reference queries for the `triage` jobs."""

from ticketloom.plans.common_sql import (
    BOROUGH_EXPR,
    CLASSIFIED_FEED,
    CORPUS,
    lower_median,
    query,
    scores,
    tokenised,
)
from ticketloom.plans.geography_sql import PROFILES
from ticketloom.plans.regression_sql import REGRESSION_EXAMPLES
from ticketloom.plans.resolution_sql import LABEL_MEDIANS, SPEED_CASE_TEMPLATE
from ticketloom.project import BOROUGHS

TEXT_REPORT = query(
    CORPUS,
    CLASSIFIED_FEED,
    LABEL_MEDIANS,
    """
    SELECT unique_key, a.label AS label_1, a.probability AS probability_1,
           b.label AS label_2, b.probability AS probability_2,
           c.label AS label_3, c.probability AS probability_3,
           coalesce(rows_used, 0) AS rows_used, median_hours, median_days
    FROM feed f JOIN scores a ON a.tokens = f.tokens AND a.rank = 1
    LEFT JOIN scores b ON b.tokens = f.tokens AND b.rank = 2
    LEFT JOIN scores c ON c.tokens = f.tokens AND c.rank = 3
    LEFT JOIN label_medians m ON m.label = a.label""",
)

_ANSWERS = f"""{REGRESSION_EXAMPLES}, {PROFILES},
train AS (SELECT label, resolution_hours AS hours FROM timed_examples WHERE split = 'train'),
context AS (
    SELECT borough AS area, max(tickets) AS borough_tickets,
           coalesce(list(name ORDER BY rank) FILTER (kind = 'label'), [])[:3] AS borough_labels,
           coalesce(list(name ORDER BY rank) FILTER (kind = 'term'), [])[:10] AS borough_terms,
           coalesce(list(lift ORDER BY rank) FILTER (kind = 'term'), [])[:10] AS borough_lifts
    FROM profiles GROUP BY borough),
answers AS (
    SELECT a.tokens, a.label AS predicted_category, a.probability AS confidence,
           b.label AS runner_up,
           coalesce(own, (SELECT {lower_median("hours")} FROM train)) AS expected_hours
    FROM scores a LEFT JOIN scores b ON b.tokens = a.tokens AND b.rank = 2
    LEFT JOIN (SELECT label, {lower_median("hours")} AS own FROM train GROUP BY label) m
        ON m.label = a.label
    WHERE a.rank = 1 AND len(a.tokens) > 0)"""

TRIAGED_REQUESTS = query(
    CORPUS,
    CLASSIFIED_FEED,
    _ANSWERS,
    f"""
    SELECT unique_key, predicted_category, confidence, runner_up, expected_hours,
           expected_hours / 24 AS expected_days, {SPEED_CASE_TEMPLATE.format("expected_hours")} AS speed,
           borough_tickets, borough_labels, borough_terms
    FROM (SELECT *, {BOROUGH_EXPR} AS area FROM feed)
    LEFT JOIN answers USING (tokens) LEFT JOIN context USING (area)""",
)

TYPED_REQUESTS = query(
    CORPUS,
    f"""
phrases AS ({tokenised("(SELECT probe_id, phrase AS problem_detail FROM probe_phrases)")})""",
    scores("phrases"),
    _ANSWERS,
    """
likeliest AS (
    SELECT tokens, list(label ORDER BY rank) AS labels,
           list(probability ORDER BY rank) AS probabilities
    FROM scores WHERE rank <= 5 AND len(tokens) > 0 GROUP BY tokens)""",
    f"""
    SELECT probe_id, area AS borough, tokens, labels, probabilities, expected_hours,
           {SPEED_CASE_TEMPLATE.format("expected_hours")} AS speed,
           borough_tickets, borough_labels, borough_terms, borough_lifts
    FROM (SELECT *, unnest({list(BOROUGHS)}) AS area FROM phrases)
    LEFT JOIN likeliest USING (tokens) LEFT JOIN answers USING (tokens)
    LEFT JOIN context USING (area)""",
)

LATEST_TICKETS = f"""{CLASSIFIED_FEED},
newest AS (
    SELECT row_number() OVER (
               ORDER BY created_date DESC, unique_key NULLS LAST, problem_detail NULLS LAST,
                        problem NULLS LAST, borough NULLS LAST)::INT AS rank,
           unique_key, created_date, borough, problem_detail, label AS actual_category,
           predicted_category
    FROM classified WHERE created_date IS NOT NULL QUALIFY rank <= 25)"""

LIVE_PULSE = query(
    LATEST_TICKETS,
    """
    SELECT *, avg(coalesce(actual_category = predicted_category, false)::INT) OVER () AS agreement,
           max(created_date) OVER () AS most_recent
    FROM newest""",
)
