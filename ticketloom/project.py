"""Table access for all jobs, backed by a data directory and its workspace."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ticketloom import __version__
from ticketloom.operators.labels import with_label
from ticketloom.operators.scoring import TableClassifier
from ticketloom.operators.tokens import Tokenizer
from ticketloom.session import configure_session, get_shared_dir
from ticketloom.sources.files import digest
from ticketloom.sources.tables import RAW_SOURCES, SCHEMAS, find_table_path, read_table
from ticketloom.sources.tickets import union_sources, normalize
from ticketloom.sources.workspace import Workspace

# Canonical borough names used in reports. Override them with a job's `boroughs` option.
BOROUGHS = ("Alderwick", "Brennock", "Corvale", "Dunmarrow", "Esker Point")

# The two materialized tables read by downstream jobs, and their upstream input tables.
TICKETS = "tickets"
PREPROCESSED = "preprocessed"
TEXT_INPUTS = (*RAW_SOURCES, "lexicon")
CORPUS_INPUTS = (*TEXT_INPUTS, "label_map")


class Project:
    """Access to the input tables in `data_dir` and the outputs derived from them in `workspace`.

    The ticket views read the materialized tables when those are complete and up to date. Otherwise
    they derive the same rows from the raw sources, so a one-off report never waits for ingestion.

    Without a workspace, outputs are written under `spark.checkpoint.dir` and are scoped to the
    current application. Pass a workspace to let later runs resume from existing outputs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, workspace: str | None = None
    ):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir)
        if workspace is None:
            app_id = spark.sparkContext.applicationId
            workspace = (
                f"{get_shared_dir(spark)}/ticketloom/{app_id}/{digest(self.data_dir)}"
            )
        self.workspace = Workspace(spark, str(workspace))
        self.files = self.workspace.files
        self._fingerprints: dict[str, str] = {}

    def table(self, name: str, directory: str | None = None) -> DataFrame:
        """Read an input table from `directory`, which defaults to the data directory."""
        path = find_table_path(self.files, directory or self.data_dir, name)
        return read_table(self.spark, path, SCHEMAS.get(name))

    def stamp(self, *tables: str, **settings: object) -> str:
        """Fingerprint the input tables' files and the settings, to detect stale outputs."""
        for name in set(tables) - set(self._fingerprints):
            path = find_table_path(self.files, self.data_dir, name)
            self._fingerprints[name] = self.files.fingerprint(path)
        return digest(
            __version__, {name: self._fingerprints[name] for name in tables}, settings
        )

    def tickets(self) -> DataFrame:
        """Return the tickets from both sources in the common schema, with a `year` column."""
        materialized = self._stored(TICKETS, RAW_SOURCES)
        return (
            union_sources(map(self.table, RAW_SOURCES))
            if materialized is None
            else materialized
        )

    def corpus(self, *, labels: bool = True, tokens: bool = True) -> DataFrame:
        """Return the tickets with `label` and `tokens`. Disable either to skip computing it."""
        materialized = self._stored(PREPROCESSED, CORPUS_INPUTS)
        if materialized is not None:
            return materialized.withColumnRenamed("label_canonical", "label")
        tickets = self.add_label(self.tickets()) if labels else self.tickets()
        return self.add_tokens(tickets) if tokens else tickets

    def corpus_at(self, path: str) -> DataFrame:
        """Read the ticket table at `path`, deriving `label` and `tokens` if they are missing."""
        if not self.files.exists(path):
            raise FileNotFoundError(
                f"There is no ticket table at {path}; run preprocess_tickets."
            )
        tickets = read_table(self.spark, path).withColumnRenamed(
            "label_canonical", "label"
        )
        if not {"label", "tokens"} & set(tickets.columns):
            tickets = normalize(tickets)
        if "label" not in tickets.columns:
            tickets = self.add_label(tickets)
        return tickets if "tokens" in tickets.columns else self.add_tokens(tickets)

    def new_tickets(self, path: str | None = None) -> DataFrame:
        """Read the ticket feed, or the table of texts at `path`, and add `label` and `tokens`."""
        tickets = read_table(self.spark, path) if path else self.table("ticket_feed")
        return self.add_tokens(self.add_label(normalize(tickets)))

    def add_label(self, tickets: DataFrame) -> DataFrame:
        """Add the canonical `label` of each row's `problem`."""
        return with_label(tickets, self.table("label_map"))

    def add_tokens(self, tickets: DataFrame) -> DataFrame:
        """Tokenize `problem_detail` into a `tokens` column."""
        return self._tokenizer.transform(tickets)

    def served_classifier(self, model_dir: str | None = None) -> TableClassifier:
        """Load the served classifier, or the one exported to `model_dir` if given."""
        return TableClassifier(
            self.table("served_model", model_dir), self.table("served_idf", model_dir)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer(self.table("lexicon"))

    def _stored(self, name: str, inputs: tuple[str, ...]) -> DataFrame | None:
        output = self.workspace.latest(name)
        return (
            output.table(name)
            if output and output.stamp == self.stamp(*inputs)
            else None
        )
