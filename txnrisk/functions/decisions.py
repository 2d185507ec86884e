"""Map fraud probabilities to binary predictions and risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from txnrisk.functions.numbers import finite_or_null

DEFAULT_THRESHOLD = 0.5
DEPLOYMENT_THRESHOLD = 0.12
HIGH_RISK_PROBABILITY = 0.8


def apply_threshold(probability: Column, threshold: Column | float) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for a null or non-finite probability."""
    return (finite_or_null(probability) >= threshold).cast("int")


def risk_level(probability: Column, threshold: Column | float) -> Column:
    """Return ``high`` at or above 0.8 regardless of the threshold, else ``medium`` if flagged, else ``low``."""
    score = finite_or_null(probability)
    return (
        when(score >= HIGH_RISK_PROBABILITY, "high")
        .when(score >= threshold, "medium")
        .when(score.isNotNull(), "low")
    )


def impact(contribution: Column) -> Column:
    """Label a feature contribution as increasing or decreasing fraud risk."""
    return when(contribution > 0, "increases fraud risk").otherwise(
        "decreases fraud risk"
    )


def select_deployment_threshold() -> list[Column]:
    """Return a trial's ``deployment_threshold`` and ``threshold_source``: lowest cost, else best F1, else 0.5."""
    cost_threshold = finite_or_null("best_cost_threshold")
    f1_threshold = finite_or_null("best_f1_threshold")
    source = (
        when(cost_threshold.isNotNull(), "best_cost_threshold")
        .when(f1_threshold.isNotNull(), "best_f1_threshold")
        .otherwise("default_0.5")
    )
    return [
        coalesce(cost_threshold, f1_threshold, lit(DEFAULT_THRESHOLD)).alias(
            "deployment_threshold"
        ),
        source.alias("threshold_source"),
    ]
