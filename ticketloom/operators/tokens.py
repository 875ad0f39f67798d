"""Ticket text tokenisation, shared by training, serving and streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal, evaluate_once
from ticketloom.functions.hashing import fingerprint
from ticketloom.functions.text import words
from ticketloom.operators.joins import BROADCAST_SETTING, fits_broadcast, join_lookup
from ticketloom.operators.ranking import top_per_group

MIN_WORD_LENGTH = 3
MAX_INLINE_WORDS = 100_000

# Maps English plural suffixes to their singular suffixes.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "ies": "y",
    "ves": "f",
    "men": "man",
}

# Marks a stop word for removal. A single space cannot collide with any word or lemma.
_STOP_WORD_SENTINEL = " "


class Tokenizer(Transformer):
    """Adds `tokens`: the lemmas of a text's words of three or more letters, excluding stop words.

    The lexicon has the columns (word, is_stop, lemma). With up to `max_inline_words` entries, it is
    inlined in the query as a literal. A larger lexicon is broadcast if it fits the size threshold.
    Both strategies avoid a shuffle and support streaming. Anything larger falls back to a join.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        text: str = "problem_detail",
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        super().__init__()
        self._text = text
        replacement = F.when(F.col("is_stop"), _STOP_WORD_SENTINEL).otherwise(
            F.col("lemma")
        )
        self._replacements = lexicon.select(
            "word", replacement.alias("replacement")
        ).dropna()
        hashed_df = self._replacements.withColumn("hash", F.hash("word"))
        entries = hashed_df.limit(max_inline_words + 1).collect()
        self._tokens = None
        if len(entries) <= max_inline_words:
            self._tokens = _tokenize_inline(text, entries)
        elif fits_broadcast(self._replacements):
            self._tokens = _tokenize_with_lookup(text, self._replacements)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._tokens is not None:
            return dataset.withColumn("tokens", evaluate_once(self._tokens))
        if dataset.isStreaming:
            raise ValueError(
                f"The lexicon is too large for a stream; raise {BROADCAST_SETTING}."
            )
        return self._joined_tokens(dataset.drop("tokens"))

    def _joined_tokens(self, tickets: DataFrame) -> DataFrame:
        """Tokenise each distinct text with a lexicon join, then join the tokens back to tickets."""
        text_id = fingerprint(self._text).alias("_text_id")
        exploded_words = F.posexplode_outer(words(self._text, MIN_WORD_LENGTH)).alias(
            "position", "word"
        )
        words_df = tickets.select(self._text).distinct().select(text_id, exploded_words)
        token = F.coalesce("replacement", "word", F.lit(_STOP_WORD_SENTINEL))
        indexed_token = F.struct("position", token.alias("token"))
        ordered_tokens = F.sort_array(F.collect_list(indexed_token))["token"]
        tokens_df = (
            join_lookup(words_df, self._replacements, ["word"])
            .groupBy("_text_id")
            .agg(F.array_remove(ordered_tokens, _STOP_WORD_SENTINEL).alias("tokens"))
            .checkpoint()
        )
        return join_lookup(tickets.select("*", text_id), tokens_df, ["_text_id"]).drop(
            "_text_id"
        )


def _tokenize_inline(text: str, entries: Sequence[Row]) -> Column:
    # Spark map lookups are linear scans, so hash the entries into many small buckets.
    buckets: list[dict[str, str]] = [{} for _ in range(len(entries) // 2 + 1)]
    for entry in entries:
        buckets[entry.hash % len(buckets)][entry.word] = entry.replacement
    hash_table = complex_literal(buckets, "array<map<string,string>>")

    def lookup_token(word: Column) -> Column:
        bucket = hash_table[F.pmod(F.hash(word), len(buckets))]
        return F.coalesce(bucket[word], word)

    return F.array_remove(
        F.transform(words(text, MIN_WORD_LENGTH), lookup_token), _STOP_WORD_SENTINEL
    )


def _tokenize_with_lookup(text: str, replacements_df: DataFrame) -> Column:
    entries = dict(zip(*replacements_df.toArrow().to_pydict().values()))
    broadcast_lookup = replacements_df.sparkSession.sparkContext.broadcast(entries)

    @F.arrow_udf("array<string>")
    def replace_words(word_lists: pa.Array) -> pa.Array:
        encoded = word_lists.values.dictionary_encode()
        tokens = [
            broadcast_lookup.value.get(word, word)
            for word in encoded.dictionary.to_pylist()
        ]
        values = pa.array(tokens, pa.string()).take(encoded.indices)
        return pa.ListArray.from_arrays(word_lists.offsets, values)

    return F.array_remove(
        replace_words(words(text, MIN_WORD_LENGTH)), _STOP_WORD_SENTINEL
    )


def join_by_tokens(tickets: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join tickets to `lookup_df` on `tokens`, which must be unique in `lookup_df`."""
    text_id = fingerprint("tokens").alias("_text_id")
    keyed_df = lookup_df.select(text_id, "*").drop("tokens").checkpoint()
    return join_lookup(tickets.select("*", text_id), keyed_df, ["_text_id"]).drop(
        "_text_id"
    )


def filter_by_token_count(tickets: DataFrame, min_tokens: int = 1) -> DataFrame:
    """Return the tickets with at least `min_tokens` tokens."""
    return tickets.filter(F.size("tokens") >= min_tokens)


def terms(tickets: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode `tokens` into one `term` row per occurrence, keeping `passthrough_cols`."""
    return tickets.select(*passthrough_cols, F.explode("tokens").alias("term"))


def term_frequencies(tickets: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute (term, occurrences, documents) from `tokens`, with an optional per-row `weight`."""
    # Prepend each text's distinct tokens so that one pass counts both documents and occurrences.
    terms_df = tickets.withColumn(
        "different", evaluate_once(F.array_distinct("tokens"))
    ).select(
        (F.lit(1) if weight is None else weight).alias("weight"),
        F.size("different").alias("in_front"),
        F.posexplode(F.concat("different", "tokens")).alias("position", "term"),
    )
    in_distinct_prefix = F.col("position") < F.col("in_front")
    return terms_df.groupBy("term").agg(
        F.sum(F.when(~in_distinct_prefix, F.col("weight"))).alias("occurrences"),
        F.sum(F.when(in_distinct_prefix, F.col("weight"))).alias("documents"),
    )


def english_lexicon(
    spark: SparkSession, domain_stop_words: Iterable[str] = ()
) -> DataFrame:
    """Build a lexicon of Spark's English stop words and `domain_stop_words`, with no lemmas."""
    stop_words = sorted(
        {*StopWordsRemover.loadDefaultStopWords("english"), *domain_stop_words}
    )
    return spark.range(1).select(
        F.explode(complex_literal(stop_words, "array<string>")).alias("word"),
        F.lit(True).alias("is_stop"),
        F.lit(None).cast("string").alias("lemma"),
    )


def audit_tokenization(tickets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each word with its counts, tokenisation outcome (`fate`) and resulting `token`."""
    words_df = tickets.select(evaluate_once(words("problem_detail")).alias("tokens"))
    counts_df = term_frequencies(words_df).toDF("word", "occurrences", "tickets")
    outcome = (
        F.when(F.length("word") < MIN_WORD_LENGTH, "short")
        .when(F.col("is_stop"), "stop")
        .otherwise("kept")
    )
    return counts_df.join(lexicon, "word", "left").select(
        "word",
        "occurrences",
        "tickets",
        outcome.alias("fate"),
        F.when(outcome == "kept", F.coalesce("lemma", "word")).alias("token"),
    )


def find_missing_lemmas(audit_df: DataFrame, min_occurrences: int) -> DataFrame:
    """Find likely plurals that have no lemma in the output of `audit_tokenization`.

    Candidate singulars are validated against the corpus and must occur at least `min_occurrences`
    times.
    """
    unchanged_df = audit_df.filter(F.col("token") == F.col("word")).select(
        "word", "occurrences"
    )
    unchanged_df = unchanged_df.checkpoint()
    singulars = [
        F.when(
            F.col("word").endswith(plural),
            F.regexp_replace("word", f"{plural}$", singular),
        )
        for plural, singular in PLURAL_ENDINGS.items()
    ]
    candidates_df = unchanged_df.filter(~F.col("word").endswith("ss")).withColumn(
        "lemma", F.explode(F.array_compact(F.array(*singulars)))
    )
    frequent_words_df = unchanged_df.filter(F.col("occurrences") >= min_occurrences)
    matched_df = candidates_df.join(
        frequent_words_df.toDF("lemma", "lemma_occurrences"), "lemma"
    )
    best_matches_df = top_per_group(
        matched_df, ["word"], [F.desc("lemma_occurrences"), "lemma"], 1
    )
    return best_matches_df.select("word", "lemma", "occurrences", "lemma_occurrences")
