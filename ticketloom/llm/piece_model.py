"""Parse SentencePiece model files."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

# Piece types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE model's pieces, scores and types, indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a lossless BPE model: byte fallback, no normalisation, no user-defined pieces.

        Any other model raises ValueError, because the encoder would not reproduce its ids.
        """
        model = _fields(model_bytes)
        trainer, normalizer = (
            _fields(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        pieces = [_fields(piece) for piece in model[_PIECES]]
        types = [_last_or_default(piece[_TYPE], NORMAL) for piece in pieces]
        is_supported = (
            _last_or_default(trainer[_MODEL_TYPE]) == _BPE_MODEL_TYPE
            and _last_or_default(trainer[_BYTE_FALLBACK])
            and not _last_or_default(trainer[_SPACE_AS_SUFFIX])
            and not _last_or_default(normalizer[_CHARACTER_MAP])
            and not _last_or_default(normalizer[_SQUEEZE_SPACES], True)
            and _last_or_default(normalizer[_ESCAPE_SPACES], True)
            and set(types) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
        )
        if not is_supported:
            raise ValueError(
                "Only BPE models with byte fallback and no normalising are supported."
            )
        return cls(
            pieces=[_last_or_default(piece[_TEXT]).decode() for piece in pieces],
            scores=[
                struct.unpack("<f", _last_or_default(piece[_SCORE], bytes(4)))[0]
                for piece in pieces
            ],
            types=types,
            dummy_prefix=bool(_last_or_default(normalizer[_DUMMY_PREFIX], True)),
            unknown_surface=_last_or_default(
                trainer[_UNKNOWN_SURFACE], " ⁇ ".encode()
            ).decode(),
        )


def _last_or_default(values: list, default: object = None):
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size = 8 if wire_type == 1 else 4
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("This is not a SentencePiece model.")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("This is not a SentencePiece model.")
