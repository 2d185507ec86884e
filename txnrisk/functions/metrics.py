"""Classification metrics and business cost computed from confusion matrix counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from txnrisk.functions.numbers import ratio_or_zero

CONFUSION_COUNTS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
)
RATIO_METRICS = ("accuracy", "precision", "recall", "f1_score")
AUC_METRICS = ("roc_auc", "pr_auc")
METRICS = (*RATIO_METRICS, *AUC_METRICS, *CONFUSION_COUNTS)


@dataclass(frozen=True)
class Costs:
    """Business cost per false negative (missed fraud) and per false positive (false alert)."""

    false_negative: int = 5000
    false_positive: int = 100

    def total(self) -> Column:
        """Return the total misclassification cost for a row of confusion counts."""
        return (
            col("false_negatives") * self.false_negative
            + col("false_positives") * self.false_positive
        )


DEFAULT_COSTS = Costs()


def compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class. Each is 0 when its denominator is 0."""
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def compute_ratio_metrics() -> dict[str, Column]:
    """Compute ``RATIO_METRICS`` from the ``CONFUSION_COUNTS`` columns, with fraud as the positive class."""
    tn, fp, fn, tp = map(col, CONFUSION_COUNTS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
        **compute_class_metrics(tp, fp, fn),
    }
