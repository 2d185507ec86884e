"""Normalize stored model outputs into comparable fraud scores, where higher always means more suspicious."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from txnrisk.columns import KEY_COLUMN, LABEL_COLUMN
from txnrisk.functions.features import is_labelled
from txnrisk.functions.numbers import finite_or_null, is_finite, min_max_scale
from txnrisk.operators.relational import join_group_summary

MODEL_HOLDOUT = ("model_name", "holdout")


def filter_by_holdout(outputs_df: DataFrame, holdout: str) -> DataFrame:
    """Return the rows of the given holdout set, ``valid`` or ``test``."""
    return outputs_df.filter(col("holdout") == holdout)


def probabilities(outputs_df: DataFrame) -> DataFrame:
    """Return each model's finite probability per transaction as ``score``, with duplicate rows removed."""
    return (
        outputs_df.filter(is_finite("probability"))
        .select(
            *MODEL_HOLDOUT,
            KEY_COLUMN,
            col("y_true").alias(LABEL_COLUMN),
            col("probability").alias("score"),
        )
        .distinct()
    )


def labelled_probabilities(outputs_df: DataFrame) -> DataFrame:
    """Return the ``probabilities`` that have a ground-truth label to evaluate against."""
    return probabilities(outputs_df.filter(is_labelled("y_true")))


def with_scaled_score(
    df: DataFrame, input_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``score`` by min-max scaling ``input_col`` to [0, 1] within each group. ``df`` is scanned twice."""
    if not group_cols:
        min_value, max_value = df.agg(F.min(input_col), F.max(input_col)).first()
        return df.withColumn(
            "score", min_max_scale(col(input_col), lit(min_value), lit(max_value))
        )
    ranges_df = df.groupBy(*group_cols).agg(
        F.min(input_col).alias("low"), F.max(input_col).alias("high")
    )
    scaled_score = min_max_scale(col(input_col), col("low"), col("high"))
    return join_group_summary(df, ranges_df, group_cols).select(
        *df.columns, scaled_score.alias("score")
    )


def normalize_scores(outputs_df: DataFrame) -> DataFrame:
    """Return one ``score`` per model and transaction, using the best output type available per model and holdout.

    The order of preference is probability, min-max scaled margin, then negated and min-max scaled normality.
    """
    score_sources = {
        "probability": finite_or_null("probability"),
        "margin": finite_or_null("margin"),
        "normality": -finite_or_null("normality"),
    }
    source_ranges = (
        when(
            count(value) > 0,
            struct(
                lit(name).alias("score_source"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            ),
        )
        for name, value in score_sources.items()
    )
    ranges_df = (
        outputs_df.groupBy(*MODEL_HOLDOUT)
        .agg(coalesce(*source_ranges).alias("range"))
        .select(*MODEL_HOLDOUT, "range.*")
    )
    source = col("score_source")
    value = coalesce(
        *(when(source == name, value) for name, value in score_sources.items())
    )
    score = when(source == "probability", value).otherwise(
        min_max_scale(value, col("low"), col("high"))
    )
    return (
        join_group_summary(outputs_df, ranges_df, MODEL_HOLDOUT)
        .filter(value.isNotNull())
        .select(
            "model_name",
            KEY_COLUMN,
            "holdout",
            col("y_true").alias(LABEL_COLUMN),
            source,
            score.alias("score"),
        )
        .distinct()
    )
