"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing, tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.exact_dedup import drop_exact_duplicates
from ticketloom.llm.mixing import apply_mix
from ticketloom.llm.pieces import SentencePiece
from ticketloom.llm.queries import (
    PIECE_MODEL_FILE,
    train_quality_classifier,
    plan_source_mix,
    get_tokenizer_path,
)
from ticketloom.llm.simhash import drop_near_duplicates
from ticketloom.llm.storage import scratch_folder, materialize
from ticketloom.llm.text import null_to_empty
from ticketloom.project import Project


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return train_quality_classifier(docs, sf_dir).accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of the word count. Upsampled rows keep their ID."""
    return apply_mix(docs, plan_source_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and a `lossless` round-trip flag."""
    tokenizer = SentencePiece(spark, get_tokenizer_path(PIECE_MODEL_FILE))
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == null_to_empty(),
    }
    return tokenizer.round_trip(docs).withColumns(metrics).drop("text", "decoded")


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`, materializing each output.

    Every stage treats null text as empty and passes extra columns through. Duplicate input rows
    are reduced to one. Empty input produces empty output.
    """
    docs = Project(spark, sf_dir).table("documents")
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_folder(spark, "stages") as scratch_dir:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir))
