"""Score and explain rows that have ``features``. Both are narrow transformations that also support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sort_array, struct, transform, when

from txnrisk.columns import FEATURE_COUNT, FEATURES_COLUMN, INPUT_NAMES
from txnrisk.functions.decisions import (
    DEPLOYMENT_THRESHOLD,
    apply_threshold,
    risk_level,
)
from txnrisk.functions.features import is_complete
from txnrisk.models.base import OUTPUT, Model, ScaledModel, apply_to_feature_batches
from txnrisk.models.shapley import Explainer
from txnrisk.operators.relational import with_columns_computed_once
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.scores import with_scaled_score
from txnrisk.session import materialize

REASON_COUNT = 8
PREDICTION_COLUMNS = ("fraud_probability", "prediction", "risk_level", "threshold")


def with_decisions(df: DataFrame, threshold: float) -> DataFrame:
    """Add ``prediction``, ``risk_level`` and ``threshold`` to rows with a ``fraud_probability``."""
    probability = col("fraud_probability")
    return df.withColumns(
        {
            "prediction": apply_threshold(probability, threshold),
            "risk_level": risk_level(probability, threshold),
            "threshold": when(probability.isNotNull(), float(threshold)),
        }
    )


def with_fraud_score(
    df: DataFrame,
    model: Model,
    group_cols: Sequence[str] = (),
    keep_features: bool = True,
) -> DataFrame:
    """Add the model's ``output`` and a ``score`` in [0, 1].

    Uses the model's own score scale if it has one. Otherwise the output is min-max scaled within each group,
    which materializes the rows and scans them twice. That is much cheaper with ``keep_features=False``.
    """
    outputs_df = model.transform(df)
    score = model.score(col(OUTPUT))
    if not keep_features:
        outputs_df = outputs_df.drop(FEATURES_COLUMN)
    if score is not None:
        return with_columns_computed_once(outputs_df, score=score)
    if df.isStreaming:
        raise ValueError(
            "Only a model with a score scale of its own can score a stream"
        )
    return with_scaled_score(materialize(outputs_df), OUTPUT, group_cols)


def fit_score_scale(valid: DataFrame, model: Model) -> tuple[Model, DataFrame]:
    """Fit a min-max score scale on ``valid`` if the model has no scale. Return the model and the scored rows."""
    if model.score(col(OUTPUT)) is not None:
        return model, with_fraud_score(valid, model)
    outputs_df = materialize(model.transform(valid).drop(FEATURES_COLUMN))
    min_output, max_output = outputs_df.agg(F.min(OUTPUT), F.max(OUTPUT)).first()
    scaled_model = ScaledModel(model, min_output or 0.0, max_output or 0.0)
    return scaled_model, outputs_df.withColumn("score", scaled_model.score(col(OUTPUT)))


def predict(
    df: DataFrame, model: Model, threshold: float = DEPLOYMENT_THRESHOLD
) -> DataFrame:
    """Add the model's ``output`` and the ``PREDICTION_COLUMNS``, which are null for rows without features."""
    scored_df = with_fraud_score(df, model)
    return with_decisions(
        scored_df.withColumnRenamed("score", "fraud_probability"), threshold
    )


def predict_transactions(
    transactions_df: DataFrame,
    model: Model,
    scaler: Scaler,
    threshold: float = DEPLOYMENT_THRESHOLD,
) -> DataFrame:
    """Run ``predict`` on raw transactions. All rows are kept, with a ``status`` of ``ok`` or ``incomplete``."""
    inputs_df = transactions_df.withColumn(
        "status", when(is_complete(), "ok").otherwise("incomplete")
    )
    inputs_df = inputs_df.withColumn(
        FEATURES_COLUMN, when(col("status") == "ok", scaler.inputs_from_columns())
    )
    return predict(inputs_df, model, threshold)


def with_contributions(df: DataFrame, explainer: Explainer) -> DataFrame:
    """Add ``base_value``, ``log_odds`` and the SHAP ``contributions``, which sum to ``log_odds - base_value``."""
    explained_df = with_columns_computed_once(
        df,
        explained=apply_to_feature_batches(
            df.sparkSession, explainer.explain, many=True
        ),
    )
    return explained_df.withColumns(
        {
            "base_value": lit(explainer.base_value),
            "log_odds": col("explained")[FEATURE_COUNT],
            "contributions": F.slice("explained", 1, FEATURE_COUNT),
        }
    ).drop("explained")


def top_reasons(n: int = REASON_COUNT) -> Column:
    """Return the top ``n`` features by descending absolute ``contributions``, breaking ties by feature order.

    Each element has ``feature_name``, ``feature_value`` and ``shap_value``.
    """
    sort_keys = transform(
        "contributions",
        lambda shap_value, index: struct(
            (-F.abs(shap_value)).alias("key"), index.alias("at")
        ),
    )
    feature_names = lit(list(INPUT_NAMES))
    return transform(
        F.slice(sort_array(sort_keys), 1, n)["at"],
        lambda index: struct(
            feature_names[index].alias("feature_name"),
            col(FEATURES_COLUMN)[index].alias("feature_value"),
            col("contributions")[index].alias("shap_value"),
        ),
    )
