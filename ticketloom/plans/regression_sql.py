"""DuckDB SQL equivalents of the `regression` plans that require no model fitting."""

from ticketloom.plans.common_sql import CORPUS, RESOLUTION_HOURS_EXPR, SPLIT_EXPR, query

REGRESSION_EXAMPLES = f"""
timed_examples AS (
    SELECT unique_key, label, hours AS resolution_hours, ln(1 + hours) AS log_resolution_hours,
           hour(created_date)::INT AS hour_of_day,
           (dayofweek(created_date) + 1)::INT AS day_of_week, {SPLIT_EXPR} AS split
    FROM (SELECT *, {RESOLUTION_HOURS_EXPR} AS hours FROM corpus)
    WHERE len(tokens) > 0 AND hours > 0 AND hours < 8760 AND label IN (
        SELECT label FROM corpus WHERE label IS NOT NULL
        GROUP BY label ORDER BY count(*) DESC, label LIMIT 20))"""

REGRESSION_SPLIT = query(CORPUS, REGRESSION_EXAMPLES, " SELECT * FROM timed_examples")
