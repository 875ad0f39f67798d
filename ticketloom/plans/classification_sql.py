"""DuckDB reference queries for the `classification` jobs that require no model training."""

from ticketloom.plans.common_sql import CORPUS, SPLIT_EXPR, class_counts, query

_EXAMPLES = f"""{CORPUS},
examples AS (
    SELECT unique_key, label, tokens, {SPLIT_EXPR} AS split FROM corpus
    WHERE len(tokens) > 0 AND label IN (
        SELECT label FROM corpus WHERE len(tokens) > 0 AND label IS NOT NULL
        GROUP BY label ORDER BY count(*) DESC, label LIMIT 20))"""

_KEYWORDS = f"""{_EXAMPLES},
keywords AS (
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, keyword)::INT AS rank,
           keyword, count(*) AS occurrences, train_rows
    FROM (SELECT label, unnest(tokens) AS keyword, count(*) OVER (PARTITION BY label) AS train_rows
          FROM examples WHERE split = 'train')
    GROUP BY label, keyword, train_rows QUALIFY rank <= 3)"""

CLASSIFIER_SPLIT = query(_EXAMPLES, " SELECT unique_key, label, split FROM examples")

MAJORITY_BASELINE = query(
    _EXAMPLES,
    """
majority AS (
    SELECT label AS predicted FROM examples GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
pairs AS (SELECT label, predicted FROM examples, majority WHERE split = 'test')""",
    f"""
    SELECT (SELECT predicted FROM majority) AS majority_label,
           coalesce(sum(support), 0)::BIGINT AS test_rows,
           sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1
    FROM ({class_counts("pairs")})""",
)

CLASS_KEYWORDS = query(_KEYWORDS, " SELECT * FROM keywords")

KEYWORD_BASELINE = query(
    _KEYWORDS,
    """
answers AS (
    SELECT tokens, label AS predicted_category, len(list_intersect(tokens, words))::INT AS overlap
    FROM (SELECT DISTINCT tokens FROM examples),
         (SELECT label, train_rows, list(keyword) AS words FROM keywords GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY tokens ORDER BY overlap DESC, train_rows DESC, label) = 1)""",
    """
    SELECT unique_key, label, predicted_category, overlap
    FROM examples LEFT JOIN answers USING (tokens) WHERE split = 'test'""",
)
