"""Helpers and small synthetic corpora for the corpus operator tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "identity row key size count score ids kept fingerprint bucket root rate copies weight target "
    "shard slot part curve values tie trains label _range _slice _hot"
).split()


def generate_text(seed: int, num_words: int = 60, vocabulary: int = 2_000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vé do in or".split()
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def document(
    doc_id: int | None, text: str | None, source: str | None = "a", lang="en"
) -> dict:
    """Build a row for the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_rows() -> list[dict]:
    """Build edge cases: nulls in each column, empty and very long texts, duplicate texts/IDs/rows."""
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\r\n\x0b\x0c "),
        document(4, "One"),
        document(5, "oNE", source=None),
        document(6, "É two words\n\n日本語 😀 \x00", lang=None),
        document(7, "é two words\n\n日本語 😀 \x00", source="b"),
        document(8, generate_text(8, 60_000), source="b"),
        document(-9, "x" * 70_000),
        document(10, generate_text(10)),
        document(10, generate_text(10)),
        document(10, generate_text(11), source="c"),
        document(None, generate_text(12), source=None),
        document(None, "one"),
        document(2**62, generate_text(13), source="c"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[dict], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, optionally with CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenizer_path(filename: str) -> str:
    """Return the path of a file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
