"""Corpus queries over a data directory's `documents` table, each returning one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.exact_dedup import find_exact_duplicates
from ticketloom.llm.katz import fit_and_score
from ticketloom.llm.mixing import plan_mix, assign_cyclic_weights
from ticketloom.llm.pieces import SentencePiece
from ticketloom.llm.quality import QualityClassifier, fit_quality_classifier
from ticketloom.llm.sharding import document_size, write_shards
from ticketloom.llm.simhash import find_near_duplicates
from ticketloom.llm.storage import new_scratch_path
from ticketloom.llm.text import holdout_fold, utf8
from ticketloom.llm.token_store import write_tokens
from ticketloom.project import Project

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = [5, 2, 1]

# Folds held out from training the quality classifier and the language model.
QUALITY_FOLD = 0
LANGUAGE_FOLD = 1


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in any Spark-readable directory (default: local TOKENIZER_DIR)."""
    if tokenizer_dir is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name the folder of the tokenizers, or set TOKENIZER_DIR.")
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Train the classifier on the `labels` table in `data_dir`, excluding the held-out fold."""
    labels = Project(documents.sparkSession, data_dir).table("labels")
    return fit_quality_classifier(
        documents, labels.filter(holdout_fold() != QUALITY_FOLD)
    )


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix that allocates the corpus's total word count across sources by SOURCE_WEIGHTS."""
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag those held out from training."""
    documents = _read_documents(spark, data_dir)
    scored = train_quality_classifier(documents, data_dir).score(documents)
    return scored.select(
        "doc_id",
        (holdout_fold() == QUALITY_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with SentencePiece and return digests of both results."""
    model = SentencePiece(spark, get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return model.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards clustered by source, language and length, and list their contents."""
    documents = _read_documents(spark, data_dir)
    balance = "rows"
    shards = write_shards(
        documents, new_scratch_path(spark, "shards"), SHARD_DIMENSIONS, balance=balance
    )
    return shards.read().select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit(balance).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids as directly addressable codes, then read back and checksum each document."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_store = write_tokens(
        _read_documents(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        tokenizer_path,
        END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_store.read(packed=True).select("doc_id", "start", "n_tokens", checksum)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_source_mix(_read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("identity")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on all but the held-out fold."""
    is_held_out = holdout_fold() == LANGUAGE_FOLD
    scores = fit_and_score(
        _read_documents(spark, data_dir), ~is_held_out, new_scratch_path(spark, "katz")
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Project(spark, data_dir).table("documents")
