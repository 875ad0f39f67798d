"""DuckDB reference queries for the `audit` jobs."""

from ticketloom.plans.common_sql import (
    BOROUGH_EXPR,
    CORPUS,
    class_counts,
    query,
    scores,
)

_EVALUATED_PREDICTIONS = f"""{CORPUS}, {scores("corpus")},
answers AS (
    SELECT c.*, s.label AS predicted
    FROM corpus c JOIN scores s ON s.tokens = c.tokens AND s.rank = 1
    WHERE c.label IN (SELECT label FROM served_model)),
pairs AS (
    SELECT coalesce({BOROUGH_EXPR}, 'Unknown') AS area, year(created_date)::INT AS year, label, predicted
    FROM answers WHERE len(tokens) > 0)"""

TICKET_SCORES = query(
    CORPUS,
    scores("corpus"),
    """
    SELECT unique_key, rank, s.label, probability
    FROM corpus JOIN scores s USING (tokens) WHERE rank <= 3""",
)

CONFUSION_MATRIX = query(
    _EVALUATED_PREDICTIONS,
    """
    SELECT *, tickets / nullif(sum(tickets) OVER (PARTITION BY true_label), 0) AS fraction
    FROM (SELECT t.label AS true_label, g.label AS predicted_label, count(p.label) AS tickets
          FROM served_model t JOIN served_model g ON true
          LEFT JOIN pairs p ON p.label = t.label AND p.predicted = g.label GROUP BY ALL)""",
)

PER_CLASS_METRICS = query(
    _EVALUATED_PREDICTIONS,
    f"""
    SELECT *, CASE WHEN round(f1, 3) < 0.5 THEN 'WEAK' WHEN round(f1, 3) >= 0.85 THEN 'STRONG'
                   ELSE '' END AS flag
    FROM (SELECT label, coalesce(c.support, 0) AS support, coalesce(c.predicted, 0) AS predicted,
                 coalesce(correct / nullif(c.predicted, 0), 0) AS precision,
                 coalesce(correct / nullif(c.support, 0), 0) AS recall, coalesce(c.f1, 0) AS f1
          FROM served_model LEFT JOIN ({class_counts("pairs")}) c USING (label))""",
)

HEADLINE_METRICS = query(
    _EVALUATED_PREDICTIONS,
    f"""
    SELECT coalesce(sum(support), 0)::BIGINT AS rows_judged,
           sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1,
           sum(f1 * support) / sum(support) AS weighted_f1, avg(f1) >= 0.75 AS target_met
    FROM ({class_counts("pairs")})""",
)

ACCURACY_BY_BOROUGH_YEAR = query(
    _EVALUATED_PREDICTIONS,
    f"""
    SELECT area AS borough, year, sum(support)::BIGINT AS tickets,
           sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1
    FROM ({class_counts("pairs", "area, year,")}) WHERE year IS NOT NULL GROUP BY area, year""",
)

BATCH_REPORT = query(
    _EVALUATED_PREDICTIONS,
    """
    SELECT coalesce(rank, 1) AS rank, label AS true_label, predicted AS predicted_label,
           coalesce(mistakes, 0) AS mistakes, rows_scored, correct,
           coalesce(correct / nullif(rows_scored, 0), 0) AS accuracy
    FROM (SELECT count(*) AS rows_scored, count(*) FILTER (label = predicted) AS correct
          FROM answers)
    LEFT JOIN (SELECT row_number() OVER (ORDER BY count(*) DESC, label, predicted)::INT AS rank,
                      label, predicted, count(*) AS mistakes
               FROM answers WHERE label <> predicted GROUP BY label, predicted) ON rank <= 5""",
)
