"""Shuffle NumPy columns in bulk.

With one Spark row per n-gram, row overhead would far exceed the payload. Instead, a task sends each
recipient one message: a single row whose columns are split into byte planes and compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from ticketloom.llm.spread import in_all_tasks
from ticketloom.llm.word_cache import lengths_to_offsets

MESSAGE_SCHEMA = "recipient bigint, sender bigint, columns array<array<binary>>"

# Each column is either a non-negative int64 array or an Arrow array of words containing no spaces.
Columns = Sequence[np.ndarray | pa.LargeBinaryArray]
Message = tuple[int, Columns]

_NUMBERS, _ASCENDING, _WORDS = b"n", b"a", b"w"


def serialize_messages(sender: int, messages: Iterable[Message]) -> pa.Table:
    """Serialise each (recipient, columns) message to one row."""
    compress = zstandard.ZstdCompressor(level=1).compress
    recipients = []
    payloads = []
    for recipient, columns in messages:
        recipients.append(recipient)
        payloads.append([_pack_column(column, compress) for column in columns])
    return pa.table(
        {
            "recipient": np.int64(recipients),
            "sender": np.full(len(recipients), sender, np.int64),
            "columns": pa.array(payloads, pa.list_(pa.list_(pa.binary()))),
        }
    )


def deserialize_messages(rows: pa.Table | pa.RecordBatch) -> Iterator[Message]:
    """Yield the sender and decoded columns of each row."""
    decompress = zstandard.ZstdDecompressor().decompress
    for sender, columns in zip(rows["sender"].to_pylist(), rows["columns"].to_pylist()):
        yield sender, [_unpack_column(planes, decompress) for planes in columns]


def partition_by_recipient(
    recipients: np.ndarray, columns: Columns
) -> Iterator[Message]:
    """Partition columns by each row's recipient, preserving row order."""
    sort_indices = argsort_by_recipient(recipients)
    offsets = lengths_to_offsets(np.bincount(recipients))
    columns = [column.take(sort_indices) for column in columns]
    for recipient in np.flatnonzero(np.diff(offsets)).tolist():
        yield recipient, [
            column[offsets[recipient] : offsets[recipient + 1]] for column in columns
        ]


def argsort_by_recipient(recipients: np.ndarray) -> np.ndarray:
    """Return the order in which `partition_by_recipient` emits rows and their responses arrive."""
    downcast = recipients.astype(np.min_scalar_type(recipients.max(initial=0)))
    return np.argsort(downcast, kind="stable")


class MessageBatch:
    """All messages for one recipient, with their `columns` concatenated in sender order."""

    def __init__(self, rows: pa.Table):
        self.recipient: int = rows["recipient"][0].as_py()
        self._senders, payloads = zip(*deserialize_messages(rows.sort_by("sender")))
        self._edges = lengths_to_offsets([len(columns[0]) for columns in payloads])
        self.columns = [_concat_arrays(chunks) for chunks in zip(*payloads)]

    def reply(
        self, responses: Columns, has_response: np.ndarray | None = None
    ) -> Iterator[Message]:
        """Route responses back to their senders, for all rows or only those in `has_response`."""
        offsets = (
            self._edges
            if has_response is None
            else lengths_to_offsets(has_response)[self._edges]
        )
        for sender, start, end in zip(self._senders, offsets, offsets[1:]):
            yield sender, [column[start:end] for column in responses]

    def first_rows(self) -> np.ndarray:
        """Return the start offset of each sender's rows."""
        return self._edges[:-1]


def shuffle_and_apply(
    messages: DataFrame, handler: Callable[[MessageBatch], pa.Table], schema: str
) -> DataFrame:
    """Shuffle messages by recipient and return the rows `handler` produces for each batch."""
    by_recipient = in_all_tasks(messages, "recipient").groupBy("recipient")
    return by_recipient.applyInArrow(lambda rows: handler(MessageBatch(rows)), schema)


def exchange_messages(
    messages: DataFrame, handler: Callable[[MessageBatch], Iterable[Message]]
) -> DataFrame:
    """Shuffle messages by recipient and return the messages `handler` produces for each batch."""
    return shuffle_and_apply(
        messages,
        lambda batch: serialize_messages(batch.recipient, handler(batch)),
        MESSAGE_SCHEMA,
    )


def emit_messages(
    table: DataFrame, handler: Callable[[int, Columns], Iterable[Message]]
) -> DataFrame:
    """Apply `handler` to each row of a stored table and return the messages it produces."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, columns in deserialize_messages(batch):
                yield from serialize_messages(
                    sender, handler(sender, columns)
                ).to_batches()

    return table.mapInArrow(process_batches, MESSAGE_SCHEMA)


def read_partition(table_uri: str, recipient: int) -> Columns | None:
    """Read the single message in a recipient's table partition, if any. Runs inside a task."""
    filesystem, table_path = FileSystem.from_uri(table_uri)
    selector = FileSelector(f"{table_path}/recipient={recipient}", allow_not_found=True)
    for file_info in filesystem.get_file_info(selector):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                return next(deserialize_messages(parquet_file.read(use_threads=False)))[
                    1
                ]
    return None


def _concat_arrays(chunks: Columns) -> np.ndarray | pa.Array:
    return (
        pa.concat_arrays(chunks)
        if isinstance(chunks[0], pa.Array)
        else np.concatenate(chunks)
    )


def _pack_column(column: np.ndarray | pa.Array, compress: Callable) -> list[bytes]:
    if isinstance(column, pa.Array):
        delimited = pc.binary_join_element_wise(
            column, *pa.array([b"", b" "], column.type)
        )
        return [_WORDS, compress(delimited.buffers()[2] or b"")]
    encoding, values = _NUMBERS, column
    if (column[1:] >= column[:-1]).all():
        encoding, values = _ASCENDING, column.copy()
        values[1:] -= column[:-1]
    max_value = int(values.max(initial=1))
    values, shifts = values.astype(np.min_scalar_type(max_value)), range(
        0, max_value.bit_length(), 8
    )
    return [
        encoding,
        *(compress((values >> shift).astype(np.uint8)) for shift in shifts),
    ]


def _unpack_column(packed: list[bytes], decompress: Callable) -> np.ndarray | pa.Array:
    encoding = packed[0]
    planes = [np.frombuffer(decompress(plane), np.uint8) for plane in packed[1:]]
    if encoding == _WORDS:
        is_space = planes[0] == ord(" ")
        word_ends = np.flatnonzero(is_space)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(planes[0][~is_space])]
        return pa.Array.from_buffers(pa.large_binary(), len(word_ends), buffers)
    values = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    values = values.astype(np.int64)
    return values.cumsum(out=values) if encoding == _ASCENDING else values
