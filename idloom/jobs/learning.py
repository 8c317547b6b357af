"""Jobs that train and apply models on the registry and the archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from idloom.jobs.inputs import read_name_tables, resolve_output_dir, read_scope
from idloom.models.anomalies import rank_anomalous_ids
from idloom.models.dropout import backtest_dropouts, forecast_dropouts
from idloom.models.namespaces import (
    extract_id_features,
    predict_namespaces,
    train_rules,
)
from idloom.operators.matching import find_unmatched_spellings
from idloom.operators.names import namespace
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.stored_table import publish
from idloom.sources.tables import read_table
from idloom.sources.workspace import materialize

NAMESPACE_RULES = "namespace_rules"


def namespace_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save a namespace classifier based on ID patterns, and predict the namespace of every row.

    A fifth of the rows are `held_out` of training, so their predictions can be used to evaluate the model.
    """
    labelled = read_table(spark, data_dir, "registry").selectExpr(
        "row_key", "ext_id", "namespace_key", "row_key % 5 = 0 AS held_out"
    )
    features = materialize(extract_id_features(labelled).drop("ext_id"))
    rules = publish(
        train_rules(features.filter("NOT held_out")),
        f"{resolve_output_dir(spark, output_dir)}/{NAMESPACE_RULES}",
    )
    return predict_namespaces(features, rules).select(
        "row_key", "namespace_key", "held_out", "predicted_key"
    )


def unmatched_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the intended namespace of each unmatched feed ID from its pattern.

    `confidence` is the fraction of registry IDs with the same pattern that belong to the predicted
    namespace.
    """
    registry_features = extract_id_features(read_table(spark, data_dir, "registry"))
    rules = publish(
        train_rules(registry_features),
        f"{resolve_output_dir(spark, output_dir)}/{NAMESPACE_RULES}",
    )
    unmatched = find_unmatched_spellings(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )
    return predict_namespaces(
        materialize(extract_id_features(unmatched.select("ext_id", "n_feed"))), rules
    )


def feed_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the dropout model by scoring the second-latest run's IDs against the latest run.

    The latest run is excluded from training, so comparing `risk` with `dropped` evaluates the model.
    At least three runs are required.
    """
    return backtest_dropouts(read_table(spark, data_dir, "feed_archive"))


def feed_dropout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest archived run's IDs by their risk of dropping out of the next feed.

    A refresh deletes the link of every ID that drops out, so high-risk IDs have the least stable links.
    """
    return forecast_dropouts(read_table(spark, data_dir, "feed_archive"))


def id_anomaly_scores(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank registry and feed IDs by how anomalous they are for their namespace.

    A `score` of n means that one in 2**n IDs in the namespace is as rare in shape, letter prefix and length;
    `oddest` names the rarest of these features. Registry and feed are ranked separately, highest score first.
    """
    [source] = read_name_tables(spark, data_dir).keys(namespace(settings.source_name))
    return rank_anomalous_ids(
        read_table(spark, data_dir, "registry"),
        read_table(spark, data_dir, "feed"),
        source,
    )
