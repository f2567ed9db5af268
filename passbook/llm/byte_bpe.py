"""Byte-level BPE using a SentencePiece model built directly from a ranked vocabulary, without training.

Each byte is mapped to a character, so each token becomes a piece. SentencePiece always merges the highest-scoring
adjacent pair, leftmost first on ties, so using the negated rank as the score reproduces the merges of byte-level
BPE. Normalization is the identity, and each match of the split pattern is encoded independently.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from passbook.llm.arrays import offsets_of
from passbook.llm.kernels import Kernel, map_texts

# Pre-tokenization pattern of the default vocabulary: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Byte ``b`` maps to U+0100 + b. None of these characters has special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values of SentencePiece's model format.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_MODEL_TYPE_BPE = 2

# Each task caches token IDs for up to this many short pre-tokens and clears the cache when it is full.
_MAX_CACHED_PRE_TOKENS = 500_000
_MAX_CACHED_LENGTH = 40

# Materializing all pre-tokens is fastest but uses 30x the text's memory, so longer texts are streamed.
_MAX_MATERIALIZED_CHARS = 500_000


@dataclass(frozen=True)
class BpeModel:
    """A serialized SentencePiece model and its pre-tokenization pattern. Token IDs equal vocabulary ranks."""

    proto: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BpeModel:
        """Build a model from a vocabulary covering all 256 bytes. Unused ranks become control pieces, never emitted."""
        tokens = {rank: token for token, rank in ranks.items()}
        if len(tokens) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "The vocabulary needs a token for every byte and a rank of its own for every token."
            )
        pieces = [
            (
                _encode_piece(_token_to_piece(tokens[rank]), -rank, _NORMAL)
                if tokens.get(rank)
                else _encode_piece(f"<{rank}>", 0, _CONTROL)
            )
            for rank in range(max(tokens) + 1)
        ]
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
            _encode_field(flag, 0) for flag in disabled_flags
        )
        specs = _encode_field(
            _MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        ) + _encode_field(_MODEL_NORMALIZER, normalizer)
        return cls(
            b"".join(pieces) + _encode_piece("<unk>", 0, _UNKNOWN) + specs, pattern
        )

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BpeModel:
        """Load a model from a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``.

        The file is read on the driver, so executors do not need a copy.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as ranks_file:
            entries = [line.rpartition(b" ") for line in ranks_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )


def encode_documents(documents: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``token_ids``, without special tokens.

    Null and empty texts produce no tokens. Null and duplicate IDs pass through, and other columns are ignored.
    """

    def make_kernel() -> Kernel:
        encoder = _Encoder(model)
        return lambda texts: _unpack_ids(encoder.encode(texts))

    return documents.select(
        "doc_id", map_texts("text", make_kernel, "array<int>").alias("token_ids")
    )


def decode_tokens(token_ids: Column | str, model: BpeModel) -> Column:
    """Decode an array of token IDs to bytes. Return null if the array is null or contains a null or invalid ID."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(model).decode, batches)

    return arrow_udf(decode, "binary")(token_ids)


def encode_and_decode(documents: DataFrame, model: BpeModel) -> DataFrame:
    """Encode as in :func:`encode_documents` and decode in the same pass, so a lossless round trip can be verified.

    Each row contains ``doc_id``, ``packed_ids`` as little-endian unsigned 32-bit integers (the training shard format)
    and the ``decoded`` bytes.
    """

    def make_kernel() -> Kernel:
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            packed_ids = encoder.encode(texts)
            fields = [
                pa.array(packed_ids, pa.binary()),
                decoder.decode(_unpack_ids(packed_ids)),
            ]
            return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        return round_trip

    round_trip_col = map_texts(
        "text", make_kernel, "struct<packed_ids: binary, decoded: binary>"
    )
    return documents.select("doc_id", round_trip_col.alias("coded")).select(
        "doc_id", "coded.*"
    )


class _Encoder(dict):
    """BPE encoder that lazily computes and caches the packed token IDs of pre-tokens."""

    def __init__(self, model: BpeModel) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        self._splitter = regex.compile(model.pattern)
        if self._splitter.groups:
            raise ValueError("The split pattern must not have capturing groups.")
        self._ids = {
            piece: token_id
            for token_id, piece in enumerate(_list_pieces(self._processor))
        }

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as packed token IDs."""
        return [self._encode_text(text or "") for text in texts.to_pylist()]

    def _encode_text(self, text: str) -> bytes:
        if len(text) <= _MAX_MATERIALIZED_CHARS:
            return b"".join(map(self.__getitem__, self._splitter.findall(text)))
        packed_ids = bytearray()
        for match in self._splitter.finditer(text):
            packed_ids += self[match[0]]
        return bytes(packed_ids)

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # Emit an in-vocabulary pre-token as a single token, even if no merge sequence produces it.
        ids = (
            [self._ids[piece]] if piece in self._ids else self._processor.encode(piece)
        )
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_LENGTH:
            if len(self) >= _MAX_CACHED_PRE_TOKENS:
                self.clear()
            self[pre_token] = packed_ids
        return packed_ids


class _Decoder:
    """BPE decoder that maps token IDs to bytes by inverting the byte-to-character mapping."""

    def __init__(self, model: BpeModel) -> None:
        pieces = _list_pieces(
            sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        )
        tokens = [
            None if piece[0] == "<" else _piece_to_token(piece) for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = offsets_of(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
        )


def _list_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.get_piece_size())))


def _unpack_ids(packed_ids: list[bytes]) -> pa.ListArray:
    offsets = offsets_of(
        np.array([len(ids) // 4 for ids in packed_ids], np.int64)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed_ids), "<i4"))


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _piece_to_token(piece: str) -> bytes:
    """Invert :func:`_token_to_piece` by taking the low byte of each character."""
    return piece.encode("utf-16-le")[::2]


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    fields = (
        _encode_field(_PIECE_TEXT, text.encode())
        + _encode_field(_PIECE_SCORE, float(score))
        + _encode_field(_PIECE_TYPE, piece_type)
    )
    return _encode_field(_MODEL_PIECE, fields)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field as a varint, a 32-bit float or length-delimited bytes."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
