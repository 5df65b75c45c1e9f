"""Evaluate registered models, the fallback rule and served predictions against actual price moves."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import MODEL_NAME, ONLINE_TTL
from tickloom.functions.numbers import clamp, null_to_zero
from tickloom.functions.times import utc_date
from tickloom.model.labels import labelled_rows, with_labels
from tickloom.model.metrics import classification_metrics
from tickloom.model.scoring import (
    RULE_MAX_CONFIDENCE,
    RULE_SLOPE,
    UNKNOWN_VERSION,
    direction,
)
from tickloom.model.stopping import PATIENCE, AucCurve, learning_curve
from tickloom.model.versions import (
    PRODUCTION,
    STAGING,
    in_stage,
    load_production,
    load_versions,
    filter_by_model,
)
from tickloom.session import materialize
from tickloom.sources.inputs import create_literal_df
from tickloom.store.retrieval import join_features_as_of


def registered_model_metrics(
    history: DataFrame, versions: DataFrame, model_name: str = MODEL_NAME
) -> DataFrame:
    """Compute metrics for each loadable Production and Staging version on the same labelled rows."""
    candidates = load_versions(
        filter_by_model(versions, model_name).filter(in_stage(PRODUCTION, STAGING))
    )
    scores = [
        struct(lit(loaded.version), lit(loaded.stage), loaded.model.probability())
        for loaded in candidates
    ]
    scores = array(*scores).cast(
        "array<struct<version bigint, stage string, score double>>"
    )
    return classification_metrics(
        labelled_rows(history).select("label", inline(scores)), ["version", "stage"]
    )


def rule_metrics_by_symbol(history: DataFrame) -> DataFrame:
    """Compute the fallback rule's metrics per symbol.

    The rule's probability increases with momentum up to a cap, so clamped momentum gives the same ranking.
    """
    cap = (RULE_MAX_CONFIDENCE - 0.5) / RULE_SLOPE
    scored_df = labelled_rows(history).withColumn(
        "score", clamp(null_to_zero("momentum_1m"), -cap, cap)
    )
    return classification_metrics(scored_df, ["symbol"], threshold=0.0)


def stopping_curve(
    history: DataFrame,
    versions: DataFrame,
    model_name: str = MODEL_NAME,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return the Production model's ROC AUC per round, stopping after `patience` rounds without improvement."""
    champion = load_production(versions, model_name)
    aucs = (
        learning_curve(
            materialize(labelled_rows(history)), champion.model, patience
        ).aucs
        if champion
        else ()
    )
    rounds = [
        {
            "boost_round": boost_round,
            "roc_auc": auc,
            "best_round": AucCurve(aucs[:boost_round]).best_round,
        }
        for boost_round, auc in enumerate(aucs, start=1)
        if auc is not None
    ]
    return create_literal_df(
        history.sparkSession, rounds, "boost_round int, roc_auc double, best_round int"
    )


def served_accuracy(
    log_df: DataFrame, history: DataFrame, ttl: timedelta = ONLINE_TTL
) -> DataFrame:
    """Compute counts and accuracy of served predictions per model version and day.

    The ground truth for a prediction is the label of the feature row that was current at serving time.
    """
    labels = materialize(
        with_labels(history).select("symbol", "computed_at", "row_id", "label")
    )
    model_ver = coalesce("model_ver", lit(UNKNOWN_VERSION)).alias("model_ver")
    served_df = log_df.groupBy(
        "symbol", "logged_at", model_ver, "prediction", "confidence"
    ).agg(count("*").alias("times"))
    joined_df = join_features_as_of(
        materialize(served_df),
        labels,
        col("symbol"),
        "logged_at",
        ttl,
        columns=["label"],
    )
    weight = col("times")
    label_count = when(isnotnull("label"), weight)
    totals = joined_df.groupBy(
        "model_ver", utc_date("logged_at").alias("log_date")
    ).agg(
        F.sum(weight).alias("predictions"),
        null_to_zero(F.sum(label_count)).alias("judged"),
        null_to_zero(
            F.sum(when(col("prediction") == direction(col("label") == 1), weight))
        ).alias("correct"),
        try_divide(
            F.sum(label_count * col("confidence")),
            F.sum(when(isnotnull("confidence"), label_count)),
        ).alias("mean_confidence"),
    )
    accuracy = try_divide("correct", "judged").alias("accuracy")
    return totals.select(
        "model_ver",
        "log_date",
        "predictions",
        "judged",
        "correct",
        accuracy,
        "mean_confidence",
    )
