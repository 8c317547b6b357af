"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. An SVM
trained on just two closely related languages can devote all its weights to the features that separate
them (Goutte et al., "The NRC system for discriminating similar languages", 2014).
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from idloom.llm.arrays import counts_to_offsets, offsets_to_segment_ids
from idloom.llm.batches import (
    Columns,
    WorkerCachedBroadcast,
    with_arrow_columns,
    flat_map_batches,
)
from idloom.llm.corpus import as_text, hash_to_unit_interval
from idloom.llm.learning import fit_platt_scaling, fit_svm
from idloom.llm.units import Bytes

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 12
_MAX_LANGUAGES = 500
# Each sampled text is augmented with an excerpt of at most this many words, so training also covers short texts.
_EXCERPT_WORDS = 8
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier with an SVM per label pair, calibrated to output the log odds of the first label."""

    labels: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        row_mask: np.ndarray,
        held_out: np.ndarray,
    ) -> "Contest":
        classes = np.unique(labels[row_mask])
        pairs = list(combinations(classes, 2))
        weights = np.zeros((features.shape[1], len(pairs)), np.float32)
        offsets = np.zeros(len(pairs))
        for i, pair in enumerate(pairs):
            in_pair = row_mask & np.isin(labels, pair)
            is_positive = labels == pair[0]
            svm_weights = fit_svm(
                features,
                np.flatnonzero(in_pair & ~held_out),
                is_positive[in_pair & ~held_out],
            )
            slope, offsets[i] = fit_platt_scaling(
                features[in_pair & held_out] @ svm_weights,
                is_positive[in_pair & held_out],
            )
            weights[:, i] = slope * svm_weights
        return cls(classes, weights, offsets)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label with the most pairwise votes and its probability. Ties are broken by probability."""
        n_labels = len(self.labels)
        first, second = np.triu_indices(n_labels, 1)
        log_odds = np.zeros((len(features), n_labels, n_labels))
        log_odds[:, first, second] = (
            features.astype(np.float64) @ self.weights + self.offsets
        )
        log_odds[:, second, first] = -log_odds[:, first, second]
        probability = 1 / np.exp(-log_odds.clip(-50, 50)).sum(axis=2)
        probability /= probability.sum(axis=1, keepdims=True)
        best_index = ((log_odds > 0).sum(axis=2) + probability).argmax(axis=1)
        return (
            self.labels[best_index],
            probability[np.arange(len(features)), best_index],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    between: Contest
    within: dict[str, Contest]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        valid_rows = np.flatnonzero(_has_letter(texts))
        if self.within and len(valid_rows):
            features = ngram_features(texts.take(valid_rows))
            families, score[valid_rows] = self.between.decide(features)
            for family, classifier in self.within.items():
                in_family = families == family
                language[valid_rows[in_family]], probability = classifier.decide(
                    features[in_family]
                )
                score[valid_rows[in_family]] *= probability
        return language, score.round(6)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 2400,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on a sample of about `sample_rows` full texts (at most twice that), balanced across languages.

    Sampling is deterministic and based on a hash of the text. Rows with a null label or no letters are
    excluded; if no rows remain, the model is empty.
    """
    labelled_texts = labelled_docs.select(
        as_text(text_column).alias("text"), as_text(label_column).alias("label")
    )
    label_counts = dict(
        labelled_texts.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .take(_MAX_LANGUAGES + 1)
    )
    if len(label_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_column} has over {_MAX_LANGUAGES} values, too many to be languages"
        )
    fractions = chain.from_iterable(
        (label, sample_rows / len(label_counts) / n)
        for label, n in label_counts.items()
    )
    fraction = create_map(*map(lit, fractions)).cast("map<string, double>")[
        col("label")
    ]
    sample = labelled_texts.filter(
        hash_to_unit_interval(col("text")) < fraction
    ).distinct()
    examples = flat_map_batches(
        sample,
        _iter_training_examples,
        "label string, turn long, whole binary, excerpt binary",
    )
    examples = sorted(examples.limit(2 * sample_rows).collect())

    features = np.zeros((2 * len(examples), 2**_FEATURE_BITS), np.float32)
    for i, example in enumerate(examples):
        features[2 * i : 2 * i + 2] = np.frombuffer(
            example.whole + example.excerpt, np.float16
        ).reshape(2, -1)
    languages = np.array([example.label for example in examples], str)
    # Hold out every fifth text per language for score calibration.
    held_out = np.repeat(
        (np.arange(len(languages)) - np.searchsorted(languages, languages)) % 5 == 4, 2
    )
    languages = np.repeat(languages, 2)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    family_labels = np.array(
        [
            family_by_code.get(re.split("[-_]", code.lower())[0], code)
            for code in languages
        ],
        str,
    )
    classifiers = {
        family: Contest.fit(features, languages, family_labels == family, held_out)
        for family in np.unique(family_labels)
    }
    return LanguageModel(
        Contest.fit(
            features, family_labels, np.ones(len(family_labels), bool), held_out
        ),
        classifiers,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, overwriting any existing columns of those names.

    Each full text is classified independently, without reading other columns or shuffling. Texts that
    are null or contain no letters get "und" and a score of 0, as do all texts if the model is empty.
    Ties between equally likely languages are broken alphabetically.
    """
    broadcast_model = WorkerCachedBroadcast(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        lambda texts: broadcast_model.get().predict(texts),
        "lang_pred string, score double",
        as_text(text_column),
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return L2-normalised log counts of the hashed 1- to 4-byte n-grams in each text's lowercased words."""
    padded = Bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    letters = np.frombuffer(padded.raw.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = (letters != ord(" ")) | (np.roll(letters, 1) != ord(" "))
    keep_mask[padded.bounds[:-1]] = True
    bounds = counts_to_offsets(np.add.reduceat(keep_mask, padded.bounds[:-1]))
    ngrams = np.ndarray(
        bounds[-1], "<u4", letters[keep_mask].tobytes() + bytes(4), strides=1
    ).copy()
    for n_remaining in (1, 2, 3):
        ngrams[np.maximum(bounds[1:] - n_remaining, 0)] &= 256**n_remaining - 1

    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    row_start = offsets_to_segment_ids(bounds) << _FEATURE_BITS
    for size in (1, 2, 3, 4):
        buckets = (ngrams & 256**size - 1) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        counts += np.bincount(row_start + buckets, minlength=len(counts))
    log_counts = np.log1p(counts).reshape(len(texts), -1)
    return log_counts / np.linalg.norm(log_counts, axis=1, keepdims=True)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _iter_training_examples(texts: pa.Array, labels: pa.Array) -> Iterator[Columns]:
    texts, labels = texts.filter(_has_letter(texts)), labels.filter(_has_letter(texts))
    checksums, excerpts = [], []
    for text in texts.to_pylist():
        checksums.append(zlib.crc32(text.encode()))
        words = re.findall(r"[^\W\d_]+", text) or [text]
        start, n_extra_words = divmod(checksums[-1], _EXCERPT_WORDS)
        excerpts.append(" ".join(words[start % len(words) :][: n_extra_words + 1]))
    if checksums:
        matrices = (
            ngram_features(batch).astype(np.float16)
            for batch in (texts, pa.array(excerpts))
        )
        yield labels, checksums, *(
            [row.tobytes() for row in matrix] for matrix in matrices
        )
