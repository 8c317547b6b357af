"""Helpers for building small test corpora. All texts, names and credentials in them are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from idloom.functions.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "1 2 3 ?!",
    "ß İ ΟΔΟΣ 😀 é é 漢字",
    "a" * 3000,
    "ab " * 900,
]


def make_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def read_sample_column(data_dir, table, column):
    """Read one column of a sample table into a dict keyed by the table's ID (its first column)."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def write_table(folder, name, **columns):
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def generate_overlapping_texts(seed, n_texts, alphabet, separator):
    """Generate texts over a small alphabet, with overlapping spans repeated within and across texts."""
    rng = random.Random(seed)
    texts = [rng.choices(alphabet, k=60)]
    for _ in range(n_texts):
        tokens = []
        for _ in range(rng.randrange(5)):
            source = rng.choice([*texts, tokens])
            start = rng.randrange(len(source) + 1)
            tokens = tokens + source[start : start + rng.randrange(45)]
            tokens += rng.choices(alphabet, k=rng.randrange(6))
        texts.append(tokens)
    return [separator.join(tokens) for tokens in texts]


def assert_gradients(weights, score_fn, gradient_fn, labels):
    """Check each weight's gradient of the mean logistic loss against finite differences in a random direction."""
    rng, weights = np.random.default_rng(0), {
        name: value.astype(np.float64) for name, value in weights.items()
    }
    for name, gradient in gradient_fn(weights).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        logits_plus, logits_minus = (
            score_fn(weights | {name: weights[name] + sign * step}) for sign in (1, -1)
        )
        loss_delta = np.mean(
            np.logaddexp(0, logits_plus)
            - np.logaddexp(0, logits_minus)
            - labels * (logits_plus - logits_minus)
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name
