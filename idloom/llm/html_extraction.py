"""Extract the main content of a web page by labelling its leaf blocks with a recurrent network.

Each block is encoded as a feature vector of its tag path and hashed words, and a bidirectional LSTM
labels the sequence of blocks (Leonhardt et al., "Boilerplate removal using a neural sequence
labeling model", 2020). Training labels come from markup hints, so no manual annotation is needed.
Each page is also augmented with copies that mask those hints, so the model learns to work without them.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from idloom.llm.arrays import counts_to_offsets, offsets_to_segment_ids
from idloom.llm.batches import Columns, WorkerCachedBroadcast, with_arrow_columns
from idloom.llm.block_labeller import fit_labeller, predict_logits
from idloom.llm.corpus import as_text, sample_texts
from idloom.llm.html_blocks import TAG_BITS, Block, extract_leaf_blocks
from idloom.llm.learning import Weights
from idloom.llm.page_examples import generate_synthetic_pages
from idloom.llm.units import NON_ALPHANUMERIC, Words

_WORD_HASH_BUCKETS = 32
# The first two features are the markup hints for content and boilerplate. They are scaled up
# because the model should rely on them when they are present.
_MARKUP_FEATURE_SCALE = 4.0


def fit_block_labeller(
    pages_df: DataFrame,
    *,
    html_column: str = "html",
    sample_pages: int = 200,
    page_bytes: int = 2**19,
    n_starter_pages: int = 400,
) -> Weights:
    """Train the labeller on at most `sample_pages` pages of up to `page_bytes` each, plus synthetic pages.

    Sampling depends only on the pages' HTML. Pages without content hints in their markup are skipped.
    The input may be empty.
    """
    sample_df = sample_texts(pages_df, html_column, sample_pages).filter(
        octet_length("text") <= page_bytes
    )
    htmls = [row.text for row in sample_df.orderBy(xxhash64("text")).take(sample_pages)]
    return fit_labeller(
        *zip(
            *_iter_training_examples(htmls + generate_synthetic_pages(n_starter_pages))
        )
    )


def extract_main_text(
    pages_df: DataFrame, labeller: Weights, *, html_column: str = "html"
) -> DataFrame:
    """Add or replace the columns `text` (the main content) and `n_chars` (its length in code points).

    Blocks labelled as content are joined with a single space in document order, with character
    references decoded and whitespace collapsed. Scripts, styles, comments and hidden elements are
    always excluded.

    Each page is labelled independently and in full, regardless of its length, malformed markup or
    other columns. No shuffle is needed. Null pages, empty pages and pages without main content yield "".
    """
    broadcast_labeller = WorkerCachedBroadcast(pages_df.sparkSession, labeller)

    def extract_batch(htmls: pa.Array) -> Columns:
        texts = predict_main_texts(broadcast_labeller.get(), htmls.to_pylist())
        return texts, list(map(len, texts))

    return with_arrow_columns(
        pages_df, extract_batch, "text string, n_chars long", as_text(html_column)
    )


def predict_main_texts(labeller: Weights, htmls: Sequence[str | None]) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [extract_leaf_blocks(html or "") for html in htmls]
    features, offsets = extract_block_features(pages)
    is_content = (predict_logits(labeller, features, offsets) > 0).tolist()
    content_blocks = (
        compress(page, is_content[start:end])
        for page, (start, end) in zip(pages, pairwise(offsets))
    )
    return [" ".join(block.text for block in blocks) for blocks in content_blocks]


def extract_block_features(
    pages: Sequence[list[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of the pages."""
    blocks = [block for page in pages for block in page]
    offsets = counts_to_offsets(list(map(len, pages)))
    scalar_features = [
        (
            element.content,
            element.furniture,
            element.depth,
            element.container,
            len(text),
            text[-1] in ".!?",
            link_density,
            levels_up,
        )
        for text, element, link_density, levels_up in blocks
    ]
    (
        is_content,
        is_boilerplate,
        depth,
        container_ids,
        length,
        ends_sentence,
        link_density,
        levels_up,
    ) = np.reshape(scalar_features, (-1, 8)).T
    bitsets = np.array(
        [
            (element.path, element.classes << TAG_BITS | element.tag)
            for _, element, _, _ in blocks
        ],
        np.uint64,
    ).reshape(-1, 2)

    words = Words(
        pa.array([block.text for block in blocks], pa.string()),
        NON_ALPHANUMERIC,
        lower=True,
    )
    flat_indices = offsets_to_segment_ids(words.bounds) * _WORD_HASH_BUCKETS + (
        words.hashes % _WORD_HASH_BUCKETS
    ).astype(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_HASH_BUCKETS
    ).reshape(-1, _WORD_HASH_BUCKETS)

    page_idx = offsets_to_segment_ids(offsets)
    sibling_group = np.unique(
        page_idx * 2**32 + container_ids.astype(np.int64), return_inverse=True
    )[1]
    sibling_text_ratio = (
        np.bincount(sibling_group, length)[sibling_group]
        / np.bincount(page_idx, length)[page_idx]
    )
    columns = [
        _MARKUP_FEATURE_SCALE * is_content * (1 - is_boilerplate),
        _MARKUP_FEATURE_SCALE * is_boilerplate,
        np.log1p(np.minimum(length, 2000)) / 2 - 2,
        np.minimum(depth, 12) / 12,
        np.minimum(levels_up, 4) - 1,
        ends_sentence,
        link_density,
        sibling_text_ratio,
        word_counts / np.maximum(np.diff(words.bounds), 4)[:, None],
        np.unpackbits(bitsets.view(np.uint8), axis=1) / np.float32(2),
    ]
    return np.column_stack([column.astype(np.float32) for column in columns]), offsets


def _iter_training_examples(
    htmls: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield three examples per page with content hints: unmasked, content hint masked, and both hints masked."""
    features, offsets = extract_block_features(
        [extract_leaf_blocks(html) for html in htmls]
    )
    for page_features in np.split(features, offsets[1:-1]):
        if (is_content := page_features[:, 0] > 0).any():
            for n_masked in range(3):
                masked_features = page_features.copy()
                masked_features[:, :n_masked] = 0
                yield masked_features, is_content
