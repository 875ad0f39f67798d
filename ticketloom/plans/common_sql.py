"""DuckDB SQL common table expressions (CTEs) shared by the other `*_sql` modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def query(*parts: str) -> str:
    """Build a WITH query from CTEs followed by a final statement."""
    return "WITH " + ",".join(parts[:-1]) + parts[-1]


def strip_whitespace(column: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    value = strip_whitespace(column)
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN try_cast({value} AS {data_type}) END"


def normalized(
    source: str, problem: str, detail: str, location_type: str, *extra_cols: str
) -> str:
    """Build a query that maps a raw source to the common schema, passing `extra_cols` through."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)"
    return f"""
    SELECT unique_key,
           {_cast_if_matches("created_date", timestamp_pattern, "TIMESTAMP")} AS created_date,
           {_cast_if_matches("closed_date", timestamp_pattern, "TIMESTAMP")} AS closed_date,
           agency, {problem} AS problem, {detail} AS problem_detail,
           {location_type} AS location_type, incident_zip, borough,
           {_cast_if_matches("latitude", decimal_pattern, "DOUBLE")} AS latitude,
           {_cast_if_matches("longitude", decimal_pattern, "DOUBLE")} AS longitude,
           {", ".join(["status", "resolution_description", *extra_cols])}
    FROM {source}"""


def labelled(source: str) -> str:
    """Build a query that adds a `label` column to `source`."""
    return f"""
    SELECT s.*, coalesce(m.label, {strip_whitespace("s.problem")}) AS label
    FROM {source} s LEFT JOIN label_map m ON m.raw_label = lower({strip_whitespace("s.problem")})"""


def tokenised(source: str) -> str:
    """Build a query that adds a `tokens` column to `source`."""
    return f"""
    SELECT s.*, coalesce(t.tokens, []::VARCHAR[]) AS tokens
    FROM {source} s LEFT JOIN (
        SELECT text, list(coalesce(lemma, word) ORDER BY place) AS tokens
        FROM (SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT DISTINCT problem_detail AS text,
                           string_split_regex(lower(problem_detail), '[^a-z]+') AS words
                    FROM {source}))
        LEFT JOIN lexicon USING (word)
        WHERE length(word) >= 3 AND NOT coalesce(is_stop, false)
        GROUP BY text
    ) t ON t.text = s.problem_detail"""


def scores(source: str) -> str:
    """Build the `scores` CTE (tokens, label, probability, rank) for each distinct token list."""
    return f"""{buckets(f"(SELECT DISTINCT unnest(tokens) AS token FROM {source})")},
texts AS (SELECT DISTINCT tokens, tokens::VARCHAR AS text FROM {source}),
weights AS (
    SELECT label, token, coef * idf AS weight
    FROM (SELECT label, unnest(coefs) AS coef, generate_subscripts(coefs, 1) - 1 AS bucket_no
          FROM served_model)
    JOIN served_idf USING (bucket_no) JOIN hashes ON hash % 16384 = bucket_no),
evidence AS (
    SELECT text, label, weight
    FROM (SELECT text, unnest(tokens) AS token FROM texts) JOIN weights USING (token)
    UNION ALL SELECT text, label, intercept FROM texts, served_model),
odds AS (
    SELECT text, label, score, exp(score - max(score) OVER (PARTITION BY text)) AS odds
    FROM (SELECT text, label, sum(weight) AS score FROM evidence GROUP BY text, label)),
scores AS (
    SELECT tokens, label, odds / sum(odds) OVER (PARTITION BY text) AS probability,
           row_number() OVER (PARTITION BY text ORDER BY score DESC, label)::INT AS rank
    FROM odds JOIN texts USING (text))"""


def buckets(tokens: str) -> str:
    """Build the `hashes` CTE (token, hash) using MurmurHash3 x86_32 (seed 42) on ASCII tokens."""

    def multiply32(value: str, factor: int) -> str:
        return f"(({value})::HUGEINT * {factor} % 4294967296)"

    def rotate_left(value: str, bits: int) -> str:
        return f"({multiply32(value, 2**bits)} + ({value}) // {2 ** (32 - bits)})"

    def mix_block(block: str) -> str:
        return multiply32(rotate_left(multiply32(block, 0xCC9E2D51), 15), 0x1B873593)

    def read_block(index: str) -> str:
        byte_exprs = (
            f"ascii(substr(token, 4 * {index} + {i + 1}, 1)) * {256**i}"
            for i in range(4)
        )
        return " + ".join(byte_exprs)

    mixed_state = f"xor(state, {mix_block('piece')})"
    next_state = f"({rotate_left(mixed_state, 13)} * 5 + {0xE6546B64}) % 4294967296"
    return f"""
hashes AS (
    SELECT token, xor(third, third // 65536)::BIGINT AS hash
    FROM (SELECT token,
                 list_transform(range(length(token) // 4), lambda n: ({read_block("n")})::HUGEINT)
                     AS pieces,
                 list_reduce([42::HUGEINT] || pieces, lambda state, piece: {next_state}) AS body,
                 {read_block("(length(token) // 4)")} AS tail,
                 xor(xor(body, {mix_block("tail")}), length(token)) AS first,
                 {multiply32("xor(first, first // 65536)", 0x85EBCA6B)} AS second,
                 {multiply32("xor(second, second // 8192)", 0xC2B2AE35)} AS third
          FROM {tokens}))"""


def lower_median(column: str) -> str:
    """Build an aggregate expression for the lower median, the ceil(n/2)-th smallest value."""
    return f"list_sort(list({column}), 'ASC', 'NULLS LAST')[(count({column}) + 1) // 2]"


def class_counts(predictions: str, group_cols: str = "") -> str:
    """Build a query for per-label support, predicted, correct and f1 from (label, predicted)."""
    return f"""
    SELECT {group_cols} label, sum(support)::BIGINT AS support, sum(guess)::BIGINT AS predicted,
           sum(hit)::BIGINT AS correct, 2 * sum(hit) / (sum(support) + sum(guess)) AS f1
    FROM (SELECT {group_cols} label, 1 AS support, 0 AS guess, (label = predicted)::INT AS hit
          FROM {predictions}
          UNION ALL SELECT {group_cols} predicted, 0, 1, 0 FROM {predictions})
    GROUP BY {group_cols} label"""


HISTORIC = normalized(
    "tickets_historic", "complaint_type", "descriptor", "NULL::VARCHAR"
)

TICKETS = f"""
tickets AS ({normalized("tickets_current", "problem", "problem_detail", "location_type")}
    UNION ALL {HISTORIC})"""

LABELLED = f"{TICKETS}, labelled AS ({labelled('tickets')})"

CORPUS = f"{LABELLED}, corpus AS ({tokenised('labelled')})"

FEED = f"""
labelled_feed AS ({labelled("ticket_feed")}),
feed AS ({tokenised("labelled_feed")})"""

CLASSIFIED_FEED = f"""{FEED}, {scores("feed")},
classified AS (
    SELECT f.*, if(len(f.tokens) > 0, s.label, 'Other') AS predicted_category,
           if(len(f.tokens) > 0, s.probability, NULL) AS confidence
    FROM feed f JOIN scores s ON s.tokens = f.tokens AND s.rank = 1)"""

RESOLUTION_HOURS_EXPR = """
    (epoch(date_trunc('second', closed_date)) - epoch(date_trunc('second', created_date))) / 3600"""

SPLIT_EXPR = "if(('0x' || md5(unique_key)[:8])::BIGINT % 1000 < 200, 'test', 'train')"

BOROUGH_EXPR = """
    list_filter(['Alderwick', 'Brennock', 'Corvale', 'Dunmarrow', 'Esker Point'],
                lambda name: lower(name) = lower(borough))[1]"""
