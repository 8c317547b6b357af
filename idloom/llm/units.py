"""Represents a batch of texts as a flat byte or word sequence, without per-element Python objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, split, substr

from idloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    combine_hashes,
    to_list_array,
    merge_spans,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Bytes:
    """Concatenated UTF-8 bytes of a batch. Text i spans `bounds[i]` to `bounds[i + 1]`; nulls are empty."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.bounds = offsets - offsets[0]
        self.raw = bytes(memoryview(data or b"")[offsets[0] : offsets[-1]])
        self._lanes = _lanes(self.raw)

    def ranks(self, start: int, end: int, max_units: int) -> np.ndarray:
        """Return a hash for each position, computed from at most `max_units` bytes starting there."""
        return (
            self._lanes[start:end] & _LOW_BYTE_MASKS[min(max_units, 8)]
        ) * GOLDEN_GAMMA

    def fingerprints(self, starts: np.ndarray, count: int) -> np.ndarray:
        return _hash_spans(self._lanes, starts, starts + count)

    def cut(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.array(
            [
                self.raw[start : start + n]
                for start, n in zip(starts.tolist(), counts.tolist())
            ],
            pa.binary(),
        )

    def keep(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Filter each text to the bytes selected by `mask`. `counts` is the number selected per text."""
        return _binary_array(
            np.frombuffer(self.raw, np.uint8)[mask], counts_to_offsets(counts)
        )

    @staticmethod
    def cut_column(content: Column, offset: Column, count: Column) -> Column:
        return substr(content, offset + 1, count)


class Words:
    """A batch of texts tokenized on ASCII `separators`, with optional ASCII lowercasing."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> None:
        self.source = Bytes(texts)
        self.raw = self.source.raw.lower() if lower else self.source.raw
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(b"\0" + self.raw.translate(is_word_byte) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.source.bounds] = True
        self.begin = np.flatnonzero(is_boundary & in_word[1:])
        self.end = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.begin, self.source.bounds)
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = _hash_spans(_lanes(self.raw), self.begin, self.end)
        return self._hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices`."""
        offsets = np.append(
            np.column_stack([self.begin, self.end]).ravel(), len(self.raw)
        )
        return _binary_array(self.raw, offsets).take(2 * indices)

    def ranks(self, start: int, end: int, max_units: int) -> np.ndarray:
        """Return a hash for each position, computed from only the word at that position."""
        return self.hashes[start:end]

    def fingerprints(self, starts: np.ndarray, count: int) -> np.ndarray:
        return combine_hashes(self.hashes[starts + offset] for offset in range(count))

    def cut(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        return self._joined(concat_ranges(starts, counts), counts)

    def keep(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join each text's words selected by `mask` with single spaces. `counts` is the number selected per text."""
        return self._joined(np.flatnonzero(mask), counts)

    @staticmethod
    def cut_column(content: Column, offset: Column, count: Column) -> Column:
        return array_join(
            F.slice(split(content.cast("string"), " "), offset + 1, count), " "
        ).cast("binary")

    def _joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(self.spelled(indices), counts_to_offsets(counts)),
            pa.scalar(b" ", pa.large_binary()),
        )


Units = Bytes | Words


def merged_spans(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's `spans` into maximal ranges. Return their text indices and batch-relative starts and ends."""
    text_ids = offsets_to_segment_ids(
        counts_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    # Pad each text by one position so spans cannot merge across text boundaries.
    padded_bounds = bounds + np.arange(len(bounds))
    starts, ends = merge_spans(
        *(
            field.to_numpy() + padded_bounds[text_ids]
            for field in spans.flatten().flatten()
        )
    )
    text_ids = np.searchsorted(padded_bounds, starts, "right") - 1
    return text_ids, starts - text_ids, ends - text_ids


def to_span_lists(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Convert `merged_spans` output back to one span list per text, with text-relative offsets."""
    spans = pa.StructArray.from_arrays(
        [starts - bounds[text_ids], ends - bounds[text_ids]], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(text_ids, np.arange(len(bounds))))


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _lanes(raw: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=1)


def _hash_spans(lanes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    hashes = (
        mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, n_extra_lanes)
    extra_lanes = lanes[np.repeat(starts[long_indices], n_extra_lanes) + offsets]
    extra_lanes &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_indices], n_extra_lanes) - offsets, 8)
    ]
    hashes[long_indices] += np.add.reduceat(
        mix64(extra_lanes + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(n_extra_lanes)[:-1],
    )
    return hashes
