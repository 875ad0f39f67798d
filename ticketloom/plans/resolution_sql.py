"""DuckDB SQL equivalents of the `resolution` plans that return exact results."""

from ticketloom.plans.common_sql import (
    RESOLUTION_HOURS_EXPR,
    LABELLED,
    SPLIT_EXPR,
    lower_median,
    query,
)

SPEED_CASE_TEMPLATE = "CASE WHEN {0} < 24 THEN 'fast' WHEN {0} < 96 THEN 'typical' WHEN {0} >= 96 THEN 'slow' END"

_RESOLVED = f"""{LABELLED},
resolved AS (
    SELECT unique_key, problem, {RESOLUTION_HOURS_EXPR} AS resolution_hours,
           hour(created_date)::INT AS hour_of_day, (dayofweek(created_date) + 1)::INT AS day_of_week
    FROM tickets WHERE resolution_hours > 0 AND resolution_hours < 17520)"""

LABEL_MEDIANS = f"""
label_medians AS (
    SELECT label, count(*) AS rows_used, {lower_median("hours")} AS median_hours,
           median_hours / 24 AS median_days
    FROM (SELECT label, {RESOLUTION_HOURS_EXPR} AS hours FROM labelled)
    WHERE label IS NOT NULL AND hours > 0 GROUP BY label)"""

RESOLUTION_HOURS = query(_RESOLVED, " SELECT * FROM resolved")

CATEGORY_MEDIAN_HOURS = query(
    LABELLED,
    LABEL_MEDIANS,
    f" SELECT *, {SPEED_CASE_TEMPLATE.format('median_hours')} AS speed FROM label_medians",
)

MEDIAN_BASELINE_ERROR = query(
    _RESOLVED,
    f"""
train AS (SELECT problem, resolution_hours AS hours FROM resolved WHERE {SPLIT_EXPR} = 'train'),
overall AS (SELECT count(*) AS train_rows, {lower_median("hours")} AS global_median FROM train),
errors AS (
    SELECT resolution_hours AS hours, own, hours - coalesce(own, global_median) AS error
    FROM resolved LEFT JOIN (SELECT problem, {lower_median("hours")} AS own FROM train GROUP BY 1)
    USING (problem), overall WHERE {SPLIT_EXPR} = 'test')""",
    """
    SELECT (SELECT train_rows FROM overall) AS train_rows, count(*) AS test_rows,
           count(*) - count(own) AS fallback_rows,
           (SELECT global_median FROM overall) AS global_median,
           avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
           CASE WHEN count(error) = 0 THEN NULL WHEN var_pop(hours) = 0 THEN 0
                ELSE 1 - avg(error * error) / var_pop(hours) END AS r2
    FROM errors""",
)
