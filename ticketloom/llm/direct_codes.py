"""File format for directly addressable codes (DACs), after Brisaboa, Ladra and Navarro (2013).

IDs are mapped to codes by descending frequency, and each code is split into chunks. Level 0 holds
the lowest chunk of every code, level 1 the next chunk of those that need one, and so on. Each level
has a continuation bitmap, and the number of set bits before a code is its index in the next level.
A rank directory gives that number from one short read, so any ID can be decoded independently.

All integers are little-endian:

    magic       4 bytes
    symbols     uint32, the number of distinct IDs
    sizes       uint32 per level, its chunk count
    ids         uint32 per symbol, the most frequent first
    per level   chunks and bitmap, both LSB first; uint32 rank at the start of each RANK_BITS block
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"DAC1"

# Chunk width in bits for each level. Together they cover any unsigned 32-bit integer.
LEVEL_WIDTHS = (8, 2, 2, 4, 8, 8)

RANK_BITS = 512

_COUNT_BATCH_SIZE = 2**18
_HEADER_FORMAT = f"<4sI{len(LEVEL_WIDTHS)}I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_UINT32 = np.dtype("<u4")


def encode(ids: np.ndarray) -> bytes:
    """Encode the IDs as the contents of a DAC file."""
    frequencies = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    for start in range(0, len(ids), _COUNT_BATCH_SIZE):
        frequencies += np.bincount(
            ids[start : start + _COUNT_BATCH_SIZE], minlength=len(frequencies)
        )
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    id_to_code = np.zeros(
        len(frequencies), np.uint16 if len(symbols) <= 2**16 else np.uint32
    )
    id_to_code[symbols] = np.arange(len(symbols))

    codes = id_to_code[ids]
    sizes = []
    sections = [symbols.astype(_UINT32)]
    for width in LEVEL_WIDTHS:
        sizes.append(len(codes))
        has_next_chunk = codes >= 1 << width
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        block_starts = np.arange(0, len(bitmap), RANK_BITS // 8)
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap), block_starts, dtype=np.uint32
        )
        sections += [
            _pack_bits(codes.astype(np.uint8), width),
            bitmap,
            (np.cumsum(popcounts) - popcounts).astype(_UINT32),
        ]
        codes = codes.compress(has_next_chunk) >> width
    return b"".join(
        [struct.pack(_HEADER_FORMAT, MAGIC, len(symbols), *sizes), *sections]
    )


class _Level(NamedTuple):
    """A level's chunk width and the file offsets of its sections."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class CodeReader:
    """Random-access reader for an open DAC file. Reads only the bytes needed for each lookup."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, num_symbols, *sizes = struct.unpack(
            _HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0)
        )
        self._length = sizes[0]
        self._levels = []
        offset = _HEADER_BYTES + _UINT32.itemsize * num_symbols
        for width, size in zip(LEVEL_WIDTHS, sizes):
            bitmap_offset = offset + _ceil_div(size * width, 8)
            ranks_offset = bitmap_offset + _ceil_div(size, 8)
            self._levels.append(_Level(width, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + _UINT32.itemsize * _ceil_div(size, RANK_BITS)
        if magic != MAGIC or offset != file.size():
            raise ValueError(
                "This is not a complete file of directly addressable codes."
            )
        self._ids = np.frombuffer(
            file.read_at(_UINT32.itemsize * num_symbols, _HEADER_BYTES), _UINT32
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read `count` IDs beginning at position `start`."""
        if not 0 <= start <= start + count <= self._length:
            raise IndexError(
                f"The file has {self._length} ids, not {count} from {start} on."
            )
        return self._ids[self._numbers(0, start, count)]

    def _numbers(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        codes = self._fields(level.chunks, level.width, start, count).astype(np.uint32)
        continued_idx = np.flatnonzero(
            self._fields(level.bitmap, 1, start, count).view(bool)
        )
        if len(continued_idx):
            high_bits = self._numbers(
                depth + 1, self._rank(level, start), len(continued_idx)
            )
            codes[continued_idx] |= high_bits << level.width
        return codes

    def _rank(self, level: _Level, position: int) -> int:
        """Count the set bits before `position` in the level's bitmap."""
        block, bit_offset = divmod(position, RANK_BITS)
        entry = self._file.read_at(
            _UINT32.itemsize, level.ranks + _UINT32.itemsize * block
        )
        rank_in_block = np.count_nonzero(
            self._fields(level.bitmap, 1, position - bit_offset, bit_offset)
        )
        return int.from_bytes(entry, "little") + int(rank_in_block)

    def _fields(
        self, section_offset: int, width: int, start: int, count: int
    ) -> np.ndarray:
        per_byte = 8 // width
        first_byte, skipped = divmod(start, per_byte)
        data = self._file.read_at(
            _ceil_div(skipped + count, per_byte), section_offset + first_byte
        )
        packed = np.frombuffer(data, np.uint8)
        fields = np.stack([packed >> shift for shift in range(0, 8, width)], axis=1)
        return fields.ravel()[skipped : skipped + count] & (1 << width) - 1


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest `width` bits of each value into bytes, least significant bits first."""
    per_byte = 8 // width
    packed = np.zeros(_ceil_div(len(values), per_byte), np.uint8)
    for slot in range(per_byte):
        fields = values[slot::per_byte] & (1 << width) - 1
        packed[: len(fields)] |= fields << slot * width
    return packed


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)
