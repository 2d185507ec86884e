"""Fraud model evaluation: AUC metrics, threshold sweeps, scorecards and classification reports.

Every input row must have a finite ``score`` and an ``is_fraud`` label of 0 or 1. Operators take grouping
columns, so one job can evaluate any number of models. A row is flagged if its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from txnrisk.columns import LABEL_COLUMN
from txnrisk.functions.decisions import DEFAULT_THRESHOLD
from txnrisk.functions.metrics import (
    AUC_METRICS,
    CONFUSION_COUNTS,
    DEFAULT_COSTS,
    METRICS,
    RATIO_METRICS,
    Costs,
    compute_class_metrics,
    compute_ratio_metrics,
)
from txnrisk.functions.numbers import ratio_or_zero
from txnrisk.operators.positions import running_totals
from txnrisk.operators.relational import (
    RANK_DECIMALS,
    join_group_summary,
    with_row_number,
)
from txnrisk.session import materialize

THRESHOLD_STEPS = 99
OPERATING_POINTS = ("default", "best_f1", "best_cost")
SCORECARD_TYPES = {
    **{f"{point}_threshold": "double" for point in OPERATING_POINTS},
    "minimum_business_cost": "bigint",
    **{
        f"{point}_{metric}": "bigint" if metric in CONFUSION_COUNTS else "double"
        for point in OPERATING_POINTS
        for metric in METRICS
    },
}

_SKETCH_EDGES = 1024
_SKETCH_ACCURACY = 8192


def _class_counts(df: DataFrame) -> tuple[Column, Column]:
    """Return per-row fraud and non-fraud count expressions for raw or pre-aggregated scores."""
    return (
        (col(LABEL_COLUMN), 1 - col(LABEL_COLUMN))
        if LABEL_COLUMN in df.columns
        else (col("frauds"), col("others"))
    )


def _count_classes_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count fraud and non-fraud rows per key."""
    positives, negatives = _class_counts(df)
    return df.groupBy(*keys).agg(
        F.sum(positives).alias("frauds"), F.sum(negatives).alias("others")
    )


def _areas_under_curves(
    cumulative_df: DataFrame, groups: Sequence[str], precision: Column
) -> DataFrame:
    """Compute ROC AUC and PR AUC from class counts and their running totals in descending score order.

    The sums use decimals to avoid overflow and keep the result independent of summation order.
    """
    positives = col("frauds")
    negatives = col("others")
    twice_discordant = positives.cast("decimal(18, 0)") * (
        2 * col("others_so_far") - negatives
    ).cast("decimal(18, 0)")
    discordant_pairs = F.sum(when(positives > 0, twice_discordant)).cast("double") / 2
    precision_sum = F.sum(
        when(positives > 0, (positives * precision).cast("decimal(38, 20)"))
    ).cast("double")
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_df.groupBy(*groups).agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("fraud_count"),
        try_divide(total_pairs - discordant_pairs, total_pairs).alias("roc_auc"),
        try_divide(precision_sum, F.sum(positives)).alias("pr_auc"),
    )


def _count_classes_by_score(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Materialize class counts per distinct score. This groups tied scores and is sufficient for every metric."""
    return materialize(_count_classes_by_key(scores, *groups, "score"))


def _exact_areas(class_counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    running_total_columns = {
        "frauds_so_far": col("frauds"),
        "others_so_far": col("others"),
    }
    cumulative_df = running_totals(
        class_counts_df.withColumn("order", -col("score")),
        groups,
        "order",
        running_total_columns,
    )
    tp = col("frauds_so_far")
    return _areas_under_curves(cumulative_df, groups, tp / (tp + col("others_so_far")))


def ranking_areas(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` (ties get half credit) and ``pr_auc`` (average precision).

    MLlib's ``areaUnderPR`` uses the trapezoidal rule, so its result differs. An undefined AUC is null.
    """
    return _exact_areas(_count_classes_by_score(scores, groups), groups)


def approximate_ranking_areas(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC (within 0.001) and average precision (within 0.01) without sorting the scores.

    Scores are binned using about a thousand quantiles of the group's fraud scores as edges, and each edge
    value gets its own bin. Regardless of ties or skew, any bin whose internal order is unknown therefore
    holds about 0.1% of the fraud rows. ``scores`` is scanned twice.
    """
    quantile_levels = [i / (_SKETCH_EDGES - 1) for i in range(_SKETCH_EDGES)]
    edges = expr(
        f"percentile_approx(IF({LABEL_COLUMN} = 1, score, NULL), array{tuple(quantile_levels)}, {_SKETCH_ACCURACY})"
    )
    with_edges_df = join_group_summary(
        scores, scores.groupBy(*groups).agg(edges.alias("edges")), groups
    )

    # Find the last edge at or below the score with a binary search unrolled into projections.
    score = col("score")
    edge_index = col("edge_no")
    with_edges_df = with_edges_df.withColumn("edge_no", lit(0))
    for bit in reversed(range(_SKETCH_EDGES.bit_length() - 1)):
        probe_index = edge_index + (1 << bit)
        with_edges_df = with_edges_df.withColumn(
            "edge_no",
            when(get("edges", probe_index) <= score, probe_index).otherwise(edge_index),
        )
    edge = get("edges", edge_index)
    bin_index = 2 * edge_index + when(score > edge, 1).when(score == edge, 0).otherwise(
        -1
    )

    descending_window = Window.partitionBy(*groups).orderBy(desc("cell"))
    cumulative_df = _count_classes_by_key(
        with_edges_df, *groups, bin_index.alias("cell")
    ).withColumns(
        {
            "frauds_so_far": F.sum("frauds").over(descending_window),
            "others_so_far": F.sum("others").over(descending_window),
        }
    )
    # On average, a fraud row between two edges ranks below half of the other rows in its bin.
    fraction_below = when(col("cell") % 2 != 0, 0.5).otherwise(0.0)
    tp = col("frauds_so_far") - fraction_below * (col("frauds") - 1)
    return _areas_under_curves(
        cumulative_df,
        groups,
        tp / (tp + col("others_so_far") - fraction_below * col("others")),
    )


def _grid_threshold(step_no: Column) -> Column:
    """Map a grid step to a threshold from 0.01 to 0.99. Keep this formula: ``step_no / 100`` can round differently."""
    return (step_no - 1) * 0.01 + 0.01


def _with_ratios_and_cost(confusion_df: DataFrame, costs: Costs) -> DataFrame:
    return confusion_df.withColumns(
        {**compute_ratio_metrics(), "business_cost": costs.total()}
    )


def _confusion_counts(
    is_flagged: Column, positives: Column, negatives: Column
) -> list[Column]:
    outcomes = (
        (~is_flagged, negatives),
        (is_flagged, negatives),
        (~is_flagged, positives),
        (is_flagged, positives),
    )
    return [
        coalesce(F.sum(when(condition, count)), lit(0)).alias(name)
        for name, (condition, count) in zip(CONFUSION_COUNTS, outcomes, strict=True)
    ]


def metrics_at(
    scores: DataFrame,
    groups: Sequence[str],
    threshold: float,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Compute confusion counts, ratio metrics and business cost at the given threshold."""
    count_exprs = _confusion_counts(col("score") >= threshold, *_class_counts(scores))
    return _with_ratios_and_cost(scores.groupBy(*groups).agg(*count_exprs), costs)


def evaluate_at(
    scores: DataFrame,
    groups: Sequence[str],
    threshold: float,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Return the combined ``metrics_at`` and ``ranking_areas`` metrics for each group."""
    class_counts_df = _count_classes_by_score(scores, groups)
    return metrics_at(class_counts_df, groups, threshold, costs).join(
        _exact_areas(class_counts_df, groups), list(groups)
    )


def threshold_sweep(
    scores: DataFrame, groups: Sequence[str], costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute ``metrics_at`` for all 99 thresholds in one pass by counting how many thresholds each score meets."""
    score = col("score")
    nearest_step = rint(
        least(greatest(score * 100, lit(1.0)), lit(float(THRESHOLD_STEPS)))
    ).cast("int")
    num_thresholds_met = nearest_step - (score < _grid_threshold(nearest_step)).cast(
        "int"
    )
    confusion_df = (
        _count_classes_by_key(scores, *groups, num_thresholds_met.alias("reached"))
        .withColumn("step_no", explode(sequence(lit(1), lit(THRESHOLD_STEPS))))
        .groupBy(*groups, "step_no", _grid_threshold(col("step_no")).alias("threshold"))
        .agg(
            *_confusion_counts(
                col("reached") >= col("step_no"), col("frauds"), col("others")
            )
        )
    )
    return _with_ratios_and_cost(confusion_df, costs)


def _operating_point(name: str) -> Column:
    """Build an aggregate that selects the sweep row for an operating point, breaking ties by lowest threshold."""
    loss = {
        "default": F.abs(col("threshold") - DEFAULT_THRESHOLD),
        "best_f1": -col("f1_score"),
        "best_cost": col("business_cost"),
    }[name]
    return min_by(
        struct("threshold", "business_cost", *CONFUSION_COUNTS, *RATIO_METRICS),
        struct(loss, "step_no"),
    ).alias(name)


def best_f1_thresholds(sweep_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the sweep row with the highest F1 score for each group."""
    return (
        sweep_df.groupBy(*groups)
        .agg(_operating_point("best_f1"))
        .select(*groups, "best_f1.*")
    )


def min_cost_thresholds(sweep_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the sweep row with the lowest business cost for each group."""
    return (
        sweep_df.groupBy(*groups)
        .agg(_operating_point("best_cost"))
        .select(*groups, "best_cost.*")
    )


def evaluate_holdout(
    validation_df: DataFrame,
    test_df: DataFrame,
    groups: Sequence[str],
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Select the minimum-cost threshold on ``validation_df`` and evaluate it on ``test_df``."""
    thresholds_df = min_cost_thresholds(
        threshold_sweep(validation_df, groups, costs), groups
    ).select(*groups, "threshold", col("business_cost").alias("validation_cost"))
    class_counts_df = _count_classes_by_score(test_df, groups)
    return (
        thresholds_df.join(
            threshold_sweep(class_counts_df, groups, costs), [*groups, "threshold"]
        )
        .join(_exact_areas(class_counts_df, groups), list(groups))
        .select(
            *groups,
            "threshold",
            "validation_cost",
            *CONFUSION_COUNTS,
            *RATIO_METRICS,
            *AUC_METRICS,
            "business_cost",
        )
    )


def build_scorecards(
    scores: DataFrame, groups: Sequence[str], costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute ten metrics at each of three operating points: the default, best-F1 and minimum-cost thresholds."""
    class_counts_df = _count_classes_by_score(scores, groups)
    operating_points_df = (
        threshold_sweep(class_counts_df, groups, costs)
        .groupBy(*groups)
        .agg(*map(_operating_point, OPERATING_POINTS))
    )
    return operating_points_df.join(
        _exact_areas(class_counts_df, groups), list(groups)
    ).selectExpr(
        *groups,
        "row_count",
        "fraud_count",
        *(f"`{point}`.threshold AS {point}_threshold" for point in OPERATING_POINTS),
        "best_cost.business_cost AS minimum_business_cost",
        *(
            (
                f"{metric} AS {point}_{metric}"
                if metric in AUC_METRICS
                else f"`{point}`.{metric} AS {point}_{metric}"
            )
            for point in OPERATING_POINTS
            for metric in METRICS
        ),
    )


def rank_scorecards(scorecards_df: DataFrame) -> DataFrame:
    """Add a ``place`` column ranking models by average precision, best F1, then recall at the minimum-cost threshold."""
    pr_auc_order = F.round("default_pr_auc", RANK_DECIMALS).desc_nulls_last()
    return with_row_number(
        scorecards_df,
        [
            pr_auc_order,
            desc("best_f1_f1_score"),
            desc("best_cost_recall"),
            "model_name",
        ],
    )


def per_class_report(confusion_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Expand each ``metrics_at`` row into four report rows: one per class, plus macro and support-weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COUNTS)
    non_fraud_metrics = compute_class_metrics(tn, fn, fp)
    fraud_metrics = compute_class_metrics(tp, fp, fn)
    total = tn + fp + fn + tp
    macro_avg = {
        name: (non_fraud_metrics[name] + fraud_metrics[name]) / 2
        for name in fraud_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            non_fraud_metrics[name] * (tn + fp) + fraud_metrics[name] * (fn + tp), total
        )
        for name in fraud_metrics
    }

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_columns = (value.alias(metric) for metric, value in metrics.items())
        return struct(
            lit(name).alias("line_name"), *metric_columns, support.alias("support")
        )

    report_rows = array(
        build_report_row("0", non_fraud_metrics, tn + fp),
        build_report_row("1", fraud_metrics, fn + tp),
        build_report_row("macro avg", macro_avg, total),
        build_report_row("weighted avg", weighted_avg, total),
    )
    return confusion_df.select(*groups, inline(report_rows), "accuracy")
