"""DuckDB SQL equivalents of the `preprocess` plans."""

from ticketloom.operators.tokens import PLURAL_ENDINGS
from ticketloom.plans.common_sql import CORPUS, TICKETS, query

PREPROCESSED_TICKETS = query(
    CORPUS,
    """
    SELECT unique_key, created_date, closed_date, agency, problem, label AS label_canonical,
           problem_detail, borough, incident_zip, latitude, longitude, status, tokens
    FROM corpus""",
)

TOKEN_QUALITY = query(
    CORPUS,
    """
    SELECT count(*) AS rows_total, count(*) FILTER (n = 0) AS rows_empty,
           100 * rows_empty / nullif(rows_total, 0) AS empty_pct, avg(n) AS mean_tokens,
           stddev_samp(n) AS sd_tokens, min(n) AS min_tokens, max(n) AS max_tokens
    FROM (SELECT len(tokens)::INT AS n FROM corpus)""",
)

TOP_TOKENS = query(
    CORPUS,
    """
    SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS rank, token,
           count(*) AS occurrences
    FROM (SELECT unnest(tokens) AS token FROM corpus) GROUP BY token QUALIFY rank <= 30""",
)

_TOKENIZATION_OUTCOMES = f"""{TICKETS},
uses AS (
    SELECT ticket, unnest(regexp_extract_all(lower(problem_detail), '[a-z]+')) AS word
    FROM (SELECT row_number() OVER () AS ticket, problem_detail FROM tickets)),
fates AS (
    SELECT word, occurrences, tickets,
           CASE WHEN length(word) < 3 THEN 'short' WHEN is_stop THEN 'stop' ELSE 'kept' END AS fate,
           CASE WHEN fate = 'kept' THEN coalesce(lemma, word) END AS token
    FROM (SELECT word, count(*) AS occurrences, count(DISTINCT ticket) AS tickets
          FROM uses GROUP BY word)
    LEFT JOIN lexicon USING (word))"""

VOCABULARY_AUDIT = query(_TOKENIZATION_OUTCOMES, " SELECT * FROM fates")

MISSING_BASE_FORMS = query(
    _TOKENIZATION_OUTCOMES,
    f" endings(plural, singular) AS (VALUES {', '.join(map(str, PLURAL_ENDINGS.items()))})",
    """
    SELECT p.word, s.word AS lemma, p.occurrences, s.occurrences AS lemma_occurrences
    FROM fates p JOIN endings ON ends_with(p.word, plural)
    JOIN fates s ON s.word = left(p.word, length(p.word) - length(plural)) || singular
    WHERE p.token = p.word AND s.token = s.word AND s.occurrences >= 5 AND p.word NOT LIKE '%ss'
    QUALIFY row_number() OVER (PARTITION BY p.word ORDER BY s.occurrences DESC, s.word) = 1""",
)
