"""Scores how anomalous an ID is within its namespace.

An ID's *pattern* consists of its shape, leading letters and length. A score of n bits means that
only one in 2**n of the namespace's IDs has a pattern at least this rare. Rare patterns therefore
score low in namespaces with many of them, such as hexadecimal IDs, and scores are comparable
across namespaces.
"""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.functions.ids import id_shape, id_stem
from idloom.operators.numbering import add_row_numbers
from idloom.operators.skew import salted_join
from idloom.sources.workspace import materialize

_SHAPE_KEYS = ["namespace_key", "shape"]
_STEM_KEYS = [*_SHAPE_KEYS, "stem"]
_PATTERN_KEYS = [*_STEM_KEYS, "size"]
# Pseudocount for feature values never observed in a namespace.
_UNSEEN_PSEUDOCOUNT = 0.1


def rank_anomalous_ids(
    registry: DataFrame, feed: DataFrame, source_key: int
) -> DataFrame:
    """Return each distinct ID with its `score`, most anomalous feature (`oddest`) and `rank` per `origin`.

    Both registry and feed IDs are scored, but the baseline uses only distinct registry IDs, so a
    repeated placeholder cannot skew it. Feed IDs are scored against the source namespace.
    """
    occurrences = union_by_name(
        registry.selectExpr("'registry' AS origin", "namespace_key", "ext_id"),
        feed.selectExpr(
            "'feed' AS origin", f"{source_key}L AS namespace_key", "ext_id"
        ),
    )
    id_counts = aggregate(
        occurrences, ["origin", "namespace_key", "ext_id"], n_rows="count(*)"
    )
    features = materialize(
        with_sql_columns(id_counts, size="length(ext_id)").withColumns(
            {"shape": id_shape(), "stem": id_stem()}
        )
    )
    scored = with_sql_columns(
        salted_join(features, materialize(_score_patterns(features)), _PATTERN_KEYS),
        usualness="-score",
    )
    ranked = add_row_numbers(
        scored, ["usualness", "namespace_key", "ext_id"], "rank", within=["origin"]
    )
    return ranked.select(
        "origin",
        "rank",
        "namespace_key",
        "ext_id",
        "n_rows",
        "shape",
        "score",
        "oddest",
    )


def _score_patterns(features: DataFrame) -> DataFrame:
    pattern_counts = materialize(
        aggregate(features, _PATTERN_KEYS, n_look="count_if(origin = 'registry')")
    )
    # Group patterns by frequency first to keep window partitions small for any namespace.
    cumulative_counts = aggregate(
        pattern_counts, ["namespace_key", "n_look"], n_ids="sum(n_look)"
    ).selectExpr(
        "namespace_key",
        "n_look",
        "sum(n_ids) OVER (PARTITION BY namespace_key ORDER BY n_look) AS n_as_rare",
        "sum(n_ids) OVER (PARTITION BY namespace_key) AS n_namespace",
    )
    stats = salted_join(pattern_counts, cumulative_counts, ["namespace_key", "n_look"])
    stats = salted_join(
        stats,
        aggregate(pattern_counts, _SHAPE_KEYS, n_shape="sum(n_look)"),
        _SHAPE_KEYS,
        like=pattern_counts,
    )
    stats = salted_join(
        stats,
        aggregate(pattern_counts, _STEM_KEYS, n_stem="sum(n_look)"),
        _STEM_KEYS,
        like=pattern_counts,
    )
    surprisals = with_sql_columns(
        stats,
        shape_bits=_surprisal_sql("n_shape", "n_namespace"),
        stem_bits=_surprisal_sql("n_stem", "n_shape"),
        size_bits=_surprisal_sql("n_look", "n_stem"),
    )
    return surprisals.selectExpr(
        *_PATTERN_KEYS,
        f"{_surprisal_sql('n_as_rare', 'n_namespace')} AS score",
        """CASE greatest(shape_bits, stem_bits, size_bits)
                WHEN 0 THEN NULL WHEN shape_bits THEN 'shape' WHEN stem_bits THEN 'letters' ELSE 'length'
           END AS oddest""",
    )


def _surprisal_sql(count_col: str, total_col: str) -> str:
    return f"log2(greatest({total_col}, {_UNSEEN_PSEUDOCOUNT}D) / greatest({count_col}, {_UNSEEN_PSEUDOCOUNT}D))"
