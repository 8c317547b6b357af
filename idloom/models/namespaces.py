"""Predicts an ID's namespace from its format.

The model has one rule per ID pattern, mapping it to the most frequent namespace for that pattern.
Each ID is classified by the most specific pattern that has a rule.
"""

from pyspark.sql import DataFrame

from idloom.errors import LoadError
from idloom.functions.frames import aggregate, with_sql_columns
from idloom.functions.ids import id_shape, id_stem
from idloom.operators.matching import add_match_key
from idloom.operators.skew import join_small_table, top_n_per_group, salted_join

_FEATURE_COLUMNS = ["shape", "stem", "size"]
# Ordered from the most specific pattern to the catch-all.
_PATTERNS = (
    "array(array(shape, stem, string(size)), array(shape, stem), array(shape), array())"
)
# Patterns seen on fewer rows would overfit the training data.
MIN_SUPPORT = 3


def extract_id_features(df: DataFrame) -> DataFrame:
    """Add the `ext_id` features used for both training and prediction."""
    features = add_match_key(df).withColumns(
        {"shape": id_shape("match_key"), "stem": id_stem("match_key")}
    )
    return with_sql_columns(features, size="length(match_key)").drop("match_key")


def train_rules(labelled: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Learn a `predicted_key` and `confidence` per `pattern` from ID features labelled with `namespace_key`."""
    feature_counts = aggregate(
        labelled, [*_FEATURE_COLUMNS, "namespace_key"], n_rows="count(*)"
    )
    pattern_counts = aggregate(
        with_sql_columns(feature_counts, pattern=f"explode({_PATTERNS})"),
        ["pattern", "namespace_key"],
        n="sum(n_rows)",
    )
    rules = aggregate(
        pattern_counts,
        ["pattern"],
        predicted_key="min_by(namespace_key, struct(-n, namespace_key))",
        support="sum(n)",
        confidence="max(n) / sum(n)",
    )
    return rules.filter(f"support >= {min_support} OR size(pattern) = 0")


def predict_namespaces(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace each distinct row's feature columns with the matching rule's `predicted_key` and `confidence`."""
    if rules.isEmpty() and not features.isEmpty():
        raise LoadError("The namespace model was trained on no rows")
    patterns = with_sql_columns(
        features.select(*_FEATURE_COLUMNS).distinct(), pattern=f"explode({_PATTERNS})"
    )
    best_rules = top_n_per_group(
        join_small_table(patterns, rules, ["pattern"]),
        _FEATURE_COLUMNS,
        "size(pattern) DESC",
    )
    return salted_join(
        features,
        best_rules.select(*_FEATURE_COLUMNS, "predicted_key", "confidence"),
        _FEATURE_COLUMNS,
    ).drop(*_FEATURE_COLUMNS)
