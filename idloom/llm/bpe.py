"""Byte-pair encoding and decoding with the vocabulary and merges of a `tokenizer.json` file.

Each word starts as a doubly linked list of bytes. A priority queue holds the mergeable adjacent pairs,
ordered by rank and then position. Entries invalidated by an earlier merge are skipped when popped, so
encoding a word of n bytes takes O(n log n) time, even for very long words.
"""

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from idloom.llm.arrays import counts_to_offsets, to_list_array
from idloom.llm.batches import Columns, WorkerCachedBroadcast, with_arrow_columns
from idloom.llm.corpus import as_text

# Limits for the per-worker word cache: number of entries and word length in characters.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_MERGED_SENTINEL = -1


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        _require_supported(
            (spec["decoder"] or {}).get("type") in (None, "ByteLevel"), "decoder"
        )
        unsupported_flags = "single_word", "lstrip", "rstrip"
        for token in spec["added_tokens"]:
            _require_supported(
                not any(map(token.get, unsupported_flags))
                and not (token["normalized"] and spec["normalizer"]),
                "added token",
            )

        vocabulary = model["vocab"]
        alphabet = _bytes_to_unicode()
        self._byte_ids = [vocabulary[char] for char in alphabet]
        self._last_byte_ids = [
            vocabulary[char + (model.get("end_of_word_suffix") or "")]
            for char in alphabet
        ]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        escaped_tokens = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._splitter = _PreTokenizer(spec)
        self._known_words = _WordCache(self.encode_word)

        # Without a decoder, decoding joins the vocabulary strings with spaces.
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )
        self._separator = b"" if spec["decoder"] else b" "

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "BpeTokenizer":
        """Load a tokenizer file from `folder`, defaulting to TOKENIZER_DIR. Executors do not need access to it."""
        return cls(
            json.loads(
                Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                    encoding="utf-8"
                )
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Null is treated as empty, and added tokens map directly to their IDs."""
        packed_ids = [self._encode_text(text or "") for text in texts.to_pylist()]
        return to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            counts_to_offsets(list(map(len, packed_ids))) // 4,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each ID list. Null is treated as empty, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._strings))
        offsets = counts_to_offsets(is_valid)[
            counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(self._strings.take(ids[is_valid]), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def encode_word(self, word: str) -> list[int]:
        """Apply the BPE merges to one word and return its token IDs."""
        word_bytes = word.encode()
        get_rank = self._ranks.get
        merges = self._merges
        # The trailing sentinel also serves as the first symbol's predecessor (index -1).
        symbols = [
            *map(self._byte_ids.__getitem__, word_bytes[:-1]),
            self._last_byte_ids[word_bytes[-1]],
            _MERGED_SENTINEL,
        ]
        prev_positions = list(range(-1, len(word_bytes)))
        next_positions = list(range(1, len(word_bytes) + 2))
        queue = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = merges[rank]
            right_pos = next_positions[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _MERGED_SENTINEL
            next_pos = next_positions[pos] = next_positions[right_pos]
            prev_positions[next_pos] = pos
            if (rank := get_rank((symbols[prev_positions[pos]], merged))) is not None:
                heappush(queue, (rank, prev_positions[pos]))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def _encode_text(self, text: str) -> bytes:
        packed_ids: list[bytes] = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                packed_ids.append(array("i", [self._added[part]]).tobytes())
            else:
                packed_ids.extend(
                    map(self._known_words.__getitem__, self._splitter.words(part))
                )
        return b"".join(packed_ids)


def encode_texts(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    text_column: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and optionally the `decoded` text, replacing columns with the same names.

    No special tokens are added, and there is no truncation, padding or shuffle. Each row is encoded
    independently and in full, regardless of its other columns. Null or empty text has no tokens and
    decodes as "".
    """
    broadcast_tokenizer = WorkerCachedBroadcast(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> Columns:
        token_ids = broadcast_tokenizer.get().encode(texts)
        return [
            token_ids,
            token_ids.value_lengths(),
            *([broadcast_tokenizer.get().decode(token_ids)] if decoded else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if decoded else ""
    )
    return with_arrow_columns(docs, encode, schema, as_text(text_column))


def decode_tokens(
    df: DataFrame, tokenizer: BpeTokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into a `decoded` column; see `BpeTokenizer.decode`."""
    broadcast_tokenizer = WorkerCachedBroadcast(df.sparkSession, tokenizer)
    return with_arrow_columns(
        df,
        lambda ids: [broadcast_tokenizer.get().decode(ids)],
        "decoded string",
        col(ids_column).cast("array<int>"),
    )


class _PreTokenizer:
    """Normalises text and splits it into words that are BPE-encoded independently.

    The category and composition of recently added characters depend on the implementation's Unicode
    version. Vocabularies are built with the `tokenizers` package, so text containing such characters
    falls back to that package's slower pre-tokenizer. Both paths use the same merges.
    """

    def __init__(self, spec: dict) -> None:
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _get_pre_tokenizer_pattern(
                _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        self._recent = _recent_unicode_pattern()
        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        fallback_tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        self._packaged_normaliser = fallback_tokenizer.normalizer
        self._packaged_splitter = fallback_tokenizer.pre_tokenizer

    def words(self, text: str) -> list[str]:
        if text.isascii() or not self._recent.search(text):
            for normalise in self._normalisers:
                text = normalise(text)
            return self._pattern.findall(text, concurrent=False)
        if self._packaged_normaliser is not None:
            text = self._packaged_normaliser.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._packaged_splitter.pre_tokenize_str(text)
        ]


class _WordCache(dict):
    """A bounded cache that maps words to their packed token IDs."""

    def __init__(self, encode_word: Callable[[str], list[int]]) -> None:
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        packed_ids = array("i", self._encode_word(word)).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(_MAX_CACHED_WORDS // 4):
                    self.popitem()
            self[word] = packed_ids
        return packed_ids


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _recent_unicode_pattern() -> re.Pattern:
    """Build a regex matching any character except Unicode 3.2 characters and plain symbols such as emoji."""
    is_stable = [
        unicodedata.ucd_3_2_0.category(char) != "Cn"
        or unicodedata.category(char) == "So"
        for char in map(chr, range(0x20000))
    ]
    stable_ranges = np.flatnonzero(np.diff([False, *is_stable, False])).reshape(-1, 2)
    return re.compile(
        "[^"
        + "".join(rf"\U{start:08x}-\U{end - 1:08x}" for start, end in stable_ranges)
        + "]"
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # The Lowercase normaliser works per character, so it does not apply the Greek final-sigma rule.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        content = step["content"]
        if (pattern, content) == (r"\s+", " "):
            # Equivalent pattern that skips no-op replacements of single spaces.
            pattern = r"\s(?:\s+|(?<! ))"
        return partial(
            regex.compile(pattern).sub, content.replace("\\", r"\\"), concurrent=False
        )
    _require_supported(step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), "normalizer")
    return partial(unicodedata.normalize, step["type"])


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            # The ByteLevel pre-tokenizer's built-in pattern.
            return r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "The tokenizer file has a kind of pre-tokenizer that is not supported"
    )


def _require_supported(supported: bool, component: str) -> None:
    if not supported:
        raise ValueError(
            f"The tokenizer file has a kind of {component} that is not supported"
        )
