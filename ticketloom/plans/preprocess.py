"""Ticket labelling and tokenization, with tokenization quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.ranking import most_frequent
from ticketloom.operators.tokens import find_missing_lemmas, terms, audit_tokenization
from ticketloom.plans.ingest import ensure_tickets
from ticketloom.project import CORPUS_INPUTS, PREPROCESSED, TICKETS, Project
from ticketloom.sources.workspace import Output

PREPROCESSED_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "problem",
    "label_canonical",
    "problem_detail",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
    "status",
    "tokens",
)


def preprocess_tickets(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Add a canonical label and tokens to each ticket and write the table for downstream jobs."""
    return ensure_preprocessed(Project(spark, data_dir, workspace)).table(PREPROCESSED)


def token_quality(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute token count statistics, including the percentage of tickets with no tokens."""
    token_count = F.size("tokens")
    corpus = Project(spark, data_dir, workspace).corpus(labels=False)
    return corpus.agg(
        F.count("*").alias("rows_total"),
        F.count_if(token_count == 0).alias("rows_empty"),
        (100 * F.avg((token_count == 0).cast("int"))).alias("empty_pct"),
        F.avg(token_count).alias("mean_tokens"),
        F.stddev_samp(token_count).alias("sd_tokens"),
        F.min(token_count).alias("min_tokens"),
        F.max(token_count).alias("max_tokens"),
    )


def top_tokens(
    spark: SparkSession, data_dir: str, workspace: str | None = None, *, limit: int = 30
) -> DataFrame:
    """Return the most frequent tokens, to help identify missing stop words."""
    tokens = terms(Project(spark, data_dir, workspace).corpus(labels=False)).toDF(
        "token"
    )
    return most_frequent(tokens, "token", limit, count="occurrences")


def vocabulary_audit(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Report whether tokenization drops each word and, if not, which token it maps to."""
    project = Project(spark, data_dir, workspace)
    return audit_tokenization(project.tickets(), project.table("lexicon"))


def missing_base_forms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    min_occurrences: int = 5,
) -> DataFrame:
    """Suggest lexicon entries for plurals that are not yet lemmatized to their singular form."""
    return find_missing_lemmas(
        vocabulary_audit(spark, data_dir, workspace), min_occurrences
    )


def preprocessed(project: Project, tickets: DataFrame, *extra_cols: str) -> DataFrame:
    """Add labels and tokens to typed tickets, and select PREPROCESSED_COLUMNS plus `extra_cols`."""
    corpus = project.add_tokens(project.add_label(tickets))
    return corpus.withColumn("label_canonical", F.col("label")).select(
        *PREPROCESSED_COLUMNS, *extra_cols
    )


def ensure_preprocessed(project: Project) -> Output:
    """Build the preprocessed table if needed, followed by its summary as a separate output."""

    def build_table() -> DataFrame:
        return preprocessed(project, ensure_tickets(project).table(TICKETS))

    table_output = project.workspace.ensure_table(
        PREPROCESSED, project.stamp(*CORPUS_INPUTS), build_table
    )

    def write_summary(output: Output) -> None:
        summary = table_output.table(PREPROCESSED).agg(
            F.count("*").alias("rows"),
            F.count_if(F.size("tokens") == 0).alias("rows_without_tokens"),
            F.count_distinct("label_canonical").alias("distinct_labels"),
            F.avg(F.size("tokens")).alias("mean_tokens"),
        )
        output.write_json("summary", summary.first().asDict())

    project.workspace.ensure("preprocess_report", table_output.stamp, write_summary)
    return table_output
