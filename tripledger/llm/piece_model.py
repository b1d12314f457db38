"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback and a normaliser that only changes spaces."""

    is_bpe: bool
    adds_prefix: bool
    trims_spaces: bool
    # Maps each normal piece to its (id, score).
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    # Surface form of each id, with spaces still escaped as SPACE_MARK.
    spellings: list[bytes]

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a model file. Unsupported models raise ValueError to avoid incorrect encoding."""
        fields = list(_iter_proto_fields(model_bytes))
        trainer_spec, normaliser_spec = (
            dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        pieces = {}
        byte_ids = {}
        surface_forms = []
        piece_types = set()
        entries = (
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        for piece_id, entry in enumerate(entries):
            surface_form = entry[_TEXT]
            piece_type = entry.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                pieces[surface_form.decode()] = (piece_id, score)
            elif piece_type == _BYTE:
                surface_form = bytes([int(surface_form[1:-1], 16)])
                byte_ids[surface_form[0]] = piece_id
            else:
                surface_form = " ⁇ ".encode() if piece_type == _UNKNOWN else b""
            surface_forms.append(surface_form)
            piece_types.add(piece_type)

        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        unsupported_features = {
            "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": len(byte_ids) < 256,
            "user-defined or unused pieces": piece_types & {_USER_DEFINED, _UNUSED},
            "rules that rewrite characters": normaliser_spec.get(_CHARACTER_MAP),
            "unmarked spaces": not normaliser_spec.get(_ESCAPE_SPACES, True),
            "spaces at the ends of pieces": trainer_spec.get(_SPACE_AS_SUFFIX),
        }
        if errors := [
            feature
            for feature, is_present in unsupported_features.items()
            if is_present
        ]:
            raise ValueError(f"Cannot compile a model with {' and '.join(errors)}.")
        return cls(
            is_bpe=model_type == _BPE,
            adds_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            trims_spaces=bool(normaliser_spec.get(_TRIM_SPACES, True)),
            pieces=pieces,
            byte_ids=[byte_ids[byte] for byte in range(256)],
            spellings=surface_forms,
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 128:
        value = value | (message[pos] - 128) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
