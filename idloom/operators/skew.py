"""Operators that handle data skew, staying parallel when one key accounts for a large share of all rows.

Registries have such hot keys: a placeholder ID on many entities, or a catch-all entity with many IDs.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.sources.workspace import materialize_with_metrics

# Approximate row count at which a key is considered hot.
HOT_ROWS = 10_000
# Maximum number of hot keys to salt; any less frequent key accounts for under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# The sampling rate is chosen so that a key at the hot threshold is sampled about this many times.
_HOT_KEY_SAMPLE_HITS = 20
# Maximum estimated size of a table's files or rows for an explicit broadcast.
_BROADCAST_BYTES = 8 * 2**20
# Maximum number of copies of a row that one task generates at a time.
_COPIES_PER_BLOCK = 10_000

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[int, int]]] = (
    WeakKeyDictionary()
)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform `df.join(lookup, on, how)`, salting hot keys to spread their rows across many tasks.

    Adaptive query execution cannot split a skewed join that has an aggregate on the join key right
    before or after it, which is the usual case here. So hot keys are salted, and only their few
    `lookup` rows are replicated. Hot key detection affects the plan, never the result.

    Rows in `df` must be distinct: the salt is a hash of the row, so it is deterministic across task retries.
    `like` is a cheaper DataFrame with the same hot keys, to sample instead of `df`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of the lookup rows")
    key_hash = f"xxhash64({', '.join(on)})"
    hot_key_counts = (
        {}
        if _is_auto_broadcast(lookup)
        else _detect_hot_keys(df if like is None else like, key_hash)
    )
    if not hot_key_counts:
        return df.join(lookup, list(on), how)
    # More frequent keys get more salt values, up to a few per shuffle partition.
    max_salts = 4 * _get_shuffle_partitions(df)
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_key_counts)
    salt_counts_sql = ", ".join(
        f"{key}L, {min(n, max_salts)}" for key, n in hot_key_counts.items()
    )
    is_hot = f"{key_hash} IN ({hot_keys_sql})"
    n_salts = f"map({salt_counts_sql})[{key_hash}]"
    salted = with_sql_columns(
        df, salt=f"if({is_hot}, pmod(xxhash64({', '.join(df.columns)}), {n_salts}), 0)"
    )
    replicated = with_sql_columns(
        lookup, salt=f"explode(if({is_hot}, sequence(0L, {n_salts} - 1), array(0L)))"
    )
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def salted_join_with_counts(
    df: DataFrame, key_counts: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Run `salted_join` against `key_counts`, whose `count_col` holds the row counts for some keys of `df`.

    The counts identify the hot keys, which avoids another scan of `df` to detect them.
    """
    key_counts, metrics = materialize_with_metrics(
        key_counts, most=f"coalesce(max({count_col}), 0)"
    )
    if metrics["most"] < HOT_ROWS:
        return df.join(key_counts, list(on))
    return salted_join(
        df,
        key_counts,
        on,
        like=replicate_rows(key_counts.filter(f"{count_col} >= {HOT_ROWS}"), count_col),
    )


def join_small_table(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table that should not grow with the data, such as names, settings or a calendar.

    Such a table has few keys, so all of them are hot. It is broadcast if its estimated size is
    small enough; otherwise this falls back to `salted_join`.
    """
    if _estimate_size_in_bytes(lookup) <= _BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def prefilter_by_keys(df: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter `df` to the keys in `batch` if they can be broadcast; otherwise return `df` unchanged.

    Use before an outer or anti join that preserves the batch. Spark cannot broadcast the preserved side, so it
    would shuffle a large table for every small batch. A semi join filters the table during the scan instead.
    """
    keys = batch.select(*on)
    return df.join(keys, list(on), "left_semi") if _is_auto_broadcast(keys) else df


def ensure_parallelism(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition an input with few partitions by its unique `key_col`, ahead of expensive per-row work.

    A single split of a compressed file can take minutes to parse. A large input is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(n_cores, 4 * n_partitions), key_col)
        if 0 < n_partitions < 2 * n_cores
        else df
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, keep: int = 1
) -> DataFrame:
    """Return the first `keep` rows per group, sorted by the SQL clause `order_by`, with a 1-based rank in `place`.

    Spark also applies a rank filter of this form before the shuffle, so even a huge group shuffles
    only `keep` rows per input partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_by})"
    return with_sql_columns(df, place=rank_expr).filter(f"place <= {keep}")


def replicate_rows(
    df: DataFrame,
    count_col: str,
    block: int = _COPIES_PER_BLOCK,
    most: int | None = None,
) -> DataFrame:
    """Repeat each row the number of times given by `count_col`, adding a 1-based `copy_no`.

    This reverses a count aggregation. A row's first `block` copies are generated in its current partition, and
    only additional blocks are shuffled. Passing the maximum count as `most` skips that step if one block is enough.
    """
    blocks = with_sql_columns(df.filter(f"{count_col} > 0"), first_copy="1L")
    if most is None or most > block:
        extra_blocks = with_sql_columns(
            df.filter(f"{count_col} > {block}"),
            first_copy=f"explode(sequence({block + 1}L, {count_col}, {block}L))",
        )
        blocks = blocks.union(
            extra_blocks.repartition(_get_shuffle_partitions(df), *extra_blocks.columns)
        )
    copies = with_sql_columns(
        blocks,
        copy_no=f"explode(sequence(first_copy, least(first_copy + {block - 1}, {count_col})))",
    )
    return copies.drop("first_copy", count_col)


def _detect_hot_keys(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Return hot key hashes with their sample counts, most frequent first. Cached per DataFrame and key expression."""
    df_cache = _hot_key_cache.setdefault(df, {})
    if key_hash not in df_cache:
        sample_rate = min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_ROWS)
        sampled = df.sample(sample_rate, seed=0).selectExpr(f"{key_hash} AS key_hash")
        hot_keys = aggregate(sampled, ["key_hash"], n="count(*)").filter(
            f"n >= {sample_rate * HOT_ROWS}"
        )
        df_cache[key_hash] = dict(hot_keys.orderBy(desc("n")).take(_MAX_HOT_KEYS))
    return df_cache[key_hash]


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's auto-broadcast threshold, so that joining it needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_in_bytes(df) <= threshold


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
