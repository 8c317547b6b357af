"""A Bloom filter of IDs, stored as a table so that no task has to hold all of it in memory.

It is a split-block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): an ID hashes to one row and sets one bit in each of that row's words. Building the filter
takes one aggregation and probing it takes one equi-join.
"""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.schemas import LONG, schema

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# This load factor uses under 3 bytes per ID and gives a false positive rate of about 0.1%.
_IDS_PER_BLOCK = 28

FILTER_SCHEMA = schema(block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


def compute_block_count(n_ids: int) -> int:
    """Return the number of blocks needed for up to `n_ids` IDs."""
    return n_ids // _IDS_PER_BLOCK + 1


def build_bloom_filter(ids: DataFrame, n_blocks: int) -> DataFrame:
    """Build the Bloom filter table from the `match_key` values of `ids`."""
    word_aggs = {
        word: f"bit_or({_bit_mask_sql(i)})" for i, word in enumerate(_WORD_COLUMNS)
    }
    return aggregate(_add_hash_columns(ids, n_blocks), ["block"], **word_aggs)


def probe_bloom_filter(
    ids: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add `maybe_known`, which is false only if the `match_key` is definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(i)}) <> 0" for i, word in enumerate(_WORD_COLUMNS)
    )
    joined = _add_hash_columns(ids, n_blocks).join(bloom_filter, "block", "left")
    return joined.selectExpr(
        *ids.columns, f"coalesce({all_bits_set}, false) AS maybe_known"
    )


def _add_hash_columns(ids: DataFrame, n_blocks: int) -> DataFrame:
    return with_sql_columns(
        ids,
        block=f"pmod(xxhash64('block', match_key), {n_blocks})",
        bits="xxhash64('bits', match_key)",
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))"
