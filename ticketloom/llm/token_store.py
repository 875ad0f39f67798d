"""Tokenised corpus storage: directly addressable code (DAC) files plus a document index table.

Each task attempt writes its own uniquely named files. Only files referenced by the committed index
are part of the corpus, so failed or duplicate task attempts are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.llm import direct_codes
from ticketloom.llm.spread import in_all_tasks
from ticketloom.llm.storage import broadcast_with_code, materialize, resolve_uri
from ticketloom.llm.text import utf8
from ticketloom.llm.text_encoder import TextEncoder
from ticketloom.llm.word_cache import id_lists, lengths_to_offsets
from ticketloom.session import configure_session
from ticketloom.sources.files import HadoopFileSystem

MAX_TOKENIZER_BYTES = 64 * 2**20

_TOKENS_PER_READ = 2**18
_LOCATIONS_SCHEMA = (
    "doc_id bigint, file string, offset bigint, n_tokens bigint, part int, start bigint"
)


class TokenStore:
    """Reader for a tokenised corpus written by `write_tokens`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = configure_session(spark)
        self._folder = folder
        self._codes = resolve_uri(spark, f"{folder}/codes")

    def index(self) -> DataFrame:
        """Return the global `start` position, `n_tokens`, `file` and file `offset` per `doc_id`."""
        return self._spark.read.parquet(f"{self._folder}/index")

    def token_at(self, position: int) -> int:
        """Return the token id at a global position in the corpus."""
        doc_offset = F.lit(position) - F.col("start")
        matches = self.index().filter(
            (F.col("start") <= position) & (doc_offset < F.col("n_tokens"))
        )
        span = matches.withColumns(
            {"offset": F.col("offset") + doc_offset, "n_tokens": F.lit(1)}
        )
        for row in self.read(span).collect():
            return row.ids[0]
        raise IndexError(f"The corpus has no position {position}.")

    def read(
        self, spans: DataFrame | None = None, *, packed: bool = False
    ) -> DataFrame:
        """Add the token `ids` for each span, given by its `file`, `offset` and `n_tokens`.

        Reads all documents by default. `ids` is an array or, if `packed` is set, a binary value of
        little-endian 32-bit integers.
        """
        spans = self.index() if spans is None else spans.drop("ids")
        codes_uri = self._codes

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(codes_uri)
            for group in chain.from_iterable(map(_group_contiguous_spans, batches)):
                lengths = group["n_tokens"].to_numpy()
                with fs.open_input_file(f"{folder}/{group['file'][0]}") as file:
                    reader = direct_codes.CodeReader(file)
                    ids = reader.read(group["offset"][0].as_py(), int(lengths.sum()))
                yield group.append_column(
                    "ids", (_pack_token_ids if packed else id_lists)(ids, lengths)
                )

        sorted_spans = in_all_tasks(spans, "file").sortWithinPartitions(
            "file", "offset"
        )
        ids_type = "binary" if packed else "array<int>"
        return sorted_spans.mapInArrow(
            read_partition, spans.withColumn("ids", F.lit(None).cast(ids_type)).schema
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    tokens_per_file: int = 2**23,
) -> TokenStore:
    """Tokenise full texts with a `tokenizers` file and write the ids in ascending `doc_id` order.

    The only special token added is `eos_id` after each document, so a null or empty text yields
    just that token. Null `doc_id`s sort first, and duplicate `doc_id`s are all written. Files roll
    over after the document that reaches `tokens_per_file`. Empty input produces an empty index.
    The folder must not already exist.
    """
    spark = configure_session(documents.sparkSession)
    fs = HadoopFileSystem(spark)
    tokenizer_bytes = fs.read(tokenizer_path)
    if len(tokenizer_bytes) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"A tokenizer may take {MAX_TOKENIZER_BYTES} bytes at most.")
    encoder = broadcast_with_code(spark, TextEncoder(tokenizer_bytes.decode()))
    fs.create_folder(f"{folder}/codes")
    codes_uri = resolve_uri(spark, f"{folder}/codes")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            writer = writer or _PartWriter(
                codes_uri, batch["part"][0].as_py(), tokens_per_file
            )
            encoded = encoder.value.encode(batch["text"].to_pylist())
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
            )
            batch_locations = writer.add(
                ids, encoded.value_lengths().to_numpy().astype(np.int64) + 1
            )
            yield batch_locations.add_column(0, "doc_id", batch["doc_id"])
        if writer:
            writer.close_file()

    texts = documents.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    locations = materialize(
        sorted_texts.withColumn("part", F.spark_partition_id()).mapInArrow(
            write_partition, _LOCATIONS_SCHEMA
        )
    )

    # One row per partition. Its global offset is the token count of all preceding partitions.
    part_sizes = locations.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    index = locations.join(
        F.broadcast(part_sizes.select("part", part_offset.alias("before"))), "part"
    )
    start = (F.col("start") + F.col("before")).alias("start")
    materialize(
        index.select("doc_id", start, "n_tokens", "file", "offset"), f"{folder}/index"
    )
    return TokenStore(spark, folder)


class _PartWriter:
    """Writes the token files of one partition, rolling over at document boundaries."""

    def __init__(self, folder: str, part: int, tokens_per_file: int):
        self._system, self._folder = FileSystem.from_uri(folder)
        self._part = part
        self._tokens_per_file = tokens_per_file
        self._attempt = uuid.uuid4().hex[:12]
        self._files = self._written = self._held = 0
        self._pending: list[np.ndarray] = []

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        """Append documents given as concatenated token ids and return their locations."""
        boundaries = lengths_to_offsets(lengths)
        file_names = []
        offsets = []
        starts = self._written + self._held + boundaries[:-1]
        for document in np.split(ids, boundaries[1:-1]):
            file_names.append(self._name())
            offsets.append(self._held)
            self._pending.append(document)
            self._held += len(document)
            if self._held >= self._tokens_per_file:
                self.close_file()
        part = np.full(len(lengths), self._part, np.int32)
        return pa.record_batch(
            {
                "file": file_names,
                "offset": offsets,
                "n_tokens": lengths,
                "part": part,
                "start": starts,
            }
        )

    def close_file(self) -> None:
        if self._pending:
            ids, self._pending = np.concatenate(self._pending), []
            with self._system.open_output_stream(
                f"{self._folder}/{self._name()}"
            ) as file:
                file.write(direct_codes.encode(ids))
            self._files, self._written, self._held = (
                self._files + 1,
                self._written + len(ids),
                0,
            )

    def _name(self) -> str:
        return f"tokens-{self._part:06d}-{self._files:04d}-{self._attempt}.dac"


def _pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [span.tobytes() for span in np.split(ids, np.cumsum(lengths)[:-1])], pa.binary()
    )


def _group_contiguous_spans(spans: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group spans that are contiguous within a file, so each group needs a single read."""
    file_ids = spans["file"].dictionary_encode().indices.to_numpy()
    offsets = spans["offset"].to_numpy()
    lengths = spans["n_tokens"].to_numpy()
    same_group = (
        (np.diff(file_ids) == 0)
        & (np.diff(offsets) == lengths[:-1])
        & (np.diff(offsets // _TOKENS_PER_READ) == 0)
    )
    boundaries = [0, *(np.flatnonzero(~same_group) + 1), len(spans)]
    return (spans[start:end] for start, end in zip(boundaries, boundaries[1:]))
