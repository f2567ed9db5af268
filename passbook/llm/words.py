"""Tokenize a batch of texts into hashed words and shingles without creating a Python object per word.

Words and shingles are compared by 64-bit hashes. For two texts of 20,000 words, the probability of a shingle hash
collision is about one in 50 billion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from passbook.llm.arrays import offsets_of, batch_slices, concat_ranges

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Kernels process this many bytes at a time, or one longer text. The per-row overhead caps a batch at 65,536 rows.
TEXT_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 64

_SPACE = ord(" ")
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants: odd multipliers with well-distributed bits.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.

    ``data`` holds the texts' bytes with A-Z lowercased and separators replaced by spaces. ``text_start``, ``start``
    and ``end`` are byte offsets into it.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> Words:
        """Split texts on the given ASCII separators, which must include the space. A null text has no words."""
        translation_table = bytes(
            _SPACE if code in separators else code for code in range(256)
        ).lower()
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        data = np.frombuffer(normalized, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE))
        start = boundaries[0::2] + 1
        end = boundaries[1::2] + 1
        text_start = (
            offsets_of(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
        )
        return cls(
            data,
            text_start,
            start,
            end,
            start.searchsorted(text_start),
            _hash_words(normalized, start, end),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the offsets of each text's hashes.

        With ``keep_short``, a non-empty text shorter than ``width`` produces a single shingle of all its words.
        """
        counts = self.counts
        offsets = offsets_of(counts + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = self.hashes
        num_shingles = np.maximum(counts - width + 1, (counts > 0) & keep_short)
        return mix64(
            rolling_hash(padded, width)[concat_ranges(offsets[:-1], num_shingles)]
        ), offsets_of(num_shingles)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word within its text, in code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        extra_bytes = np.bincount(
            self.start.searchsorted(continuations, "right") - 1,
            minlength=len(self.start),
        )
        cumulative_extra = offsets_of(extra_bytes)
        text_base = np.repeat(
            (self.text_start - cumulative_extra[self.offsets])[:-1], self.counts
        )
        return (
            self.start - cumulative_extra[:-1] - text_base,
            self.end - cumulative_extra[1:] - text_base,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _MIX_A
    values = (values ^ values >> np.uint64(27)) * _MIX_B
    return values ^ values >> np.uint64(31)


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash over each sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:count].copy()
    for step in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += hashes[step : step + count]
    return window_hashes


def text_batch_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts that bound a kernel's memory use, regardless of Spark's batch size."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES,
        max_bytes,
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_batch_slices(batch["text"])
    )


def _hash_words(normalized: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash words in vectorized eight-byte steps, falling back to per-word xxHash for the few very long ones."""
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    length = end - start
    hashes = mix64(
        (blocks[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)])
        + length.astype(np.uint64) * _GOLDEN
    )
    active = np.flatnonzero(length > 8)
    for i in range(8, _LONG_WORD_BYTES, 8):
        remaining = length[active] - i
        hashes[active] = mix64(
            hashes[active]
            + (blocks[start[active] + i] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )
        active = active[remaining > 8]
    for word_idx in active:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            normalized[start[word_idx] : end[word_idx]]
        )
    return hashes
