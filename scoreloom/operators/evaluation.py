"""Binary classification metrics, computed per group of scored rows.

The operators expect a finite score and a label of 0 or 1 on every row; ``filter_evaluable`` selects such rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.expressions import literal
from scoreloom.functions.numeric import clip, is_finite, ordinal_code
from scoreloom.operators.totals import with_running_totals
from scoreloom.sources.scratch import materialize_to_scratch

DECISION_THRESHOLD = 0.5

# These settings bound the error at 0.0006 for each label's score distribution, and twice that for the AUC.
AUC_QUANTILES = 1000
AUC_SKETCH_ACCURACY = 10_000

# Merge quantile sketches in shards so that no single task receives all of them on a large scan.
AUC_SKETCH_SHARDS = 256


def filter_evaluable(rows: DataFrame, score: str, label: str) -> DataFrame:
    """Return the rows with a finite score and a label of 0 or 1."""
    return rows.filter(F.col(label).isin(0, 1) & is_finite(score))


def confusion_counts(predicted: Column, label: Column) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``tn`` and ``fn``, ignoring unlabeled rows."""
    is_positive, is_negative = label == 1, label == 0
    conditions = {
        "tp": predicted & is_positive,
        "fp": predicted & is_negative,
        "tn": ~predicted & is_negative,
        "fn": ~predicted & is_positive,
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the positive class's ``f1_score`` (0 if undefined) to confusion counts."""
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1_score",
    )


def compute_roc_points(
    rows: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return one ROC point per group and distinct ``score``, ranked by descending score in ``point_no``.

    ``positives`` and ``negatives`` count the rows with that score, and ``tp`` and ``fp`` those at or above it.
    ``n_positive`` and ``n_negative`` are the group totals. ``next_score`` is the next lower score.
    """
    counts = rows.groupBy(*by, F.col(score).alias("score")).agg(
        *_label_counts(label), F.lit(1).alias("one")
    )
    return with_running_totals(
        counts, by, "score", ["one", "positives", "negatives"], descending=True
    ).select(
        *by,
        F.col("one_upto").alias("point_no"),
        "score",
        "next_score",
        "positives",
        "negatives",
        F.col("positives_upto").alias("tp"),
        F.col("negatives_upto").alias("fp"),
        F.col("positives_total").alias("n_positive"),
        F.col("negatives_total").alias("n_negative"),
    )


def evaluate(
    rows: DataFrame,
    by: Sequence[str],
    score: str,
    label: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, confusion counts, ``accuracy``, ``f1_score`` and exact ``roc_auc`` per group.

    The AUC is the fraction of correctly ranked (positive, negative) pairs, with ties counting as half (Hanley
    and McNeil, 1982); it is null unless both labels occur. Pairs are counted from running totals using
    decimals, because the count overflows 64 bits on large tables.
    """
    predicted_positive = F.col("score") > threshold

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    twice_concordant = F.expr(
        "sum(CAST(negatives AS decimal(19)) * (2 * tp - positives))"
    ).cast("double")
    twice_pairs = F.expr("2D * max(n_positive) * max(n_negative)")
    counts = (
        compute_roc_points(rows, by, score, label)
        .groupBy(*by)
        .agg(
            F.expr("sum(positives + negatives)").alias("n_rows"),
            F.try_divide(twice_concordant, twice_pairs).alias("roc_auc"),
            sum_if("positives", predicted_positive).alias("tp"),
            sum_if("negatives", predicted_positive).alias("fp"),
            sum_if("negatives", ~predicted_positive).alias("tn"),
            sum_if("positives", ~predicted_positive).alias("fn"),
        )
    )
    return with_classification_metrics(counts).select(
        *by, "n_rows", "tp", "fp", "tn", "fn", "accuracy", "f1_score", "roc_auc"
    )


def approximate_auc(
    rows: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Estimate ``roc_auc`` per group to within 0.0012, with exact ``n_positive`` and ``n_negative``.

    A single pass reduces each label's scores to evenly spaced quantiles, whose AUC is computed exactly.
    Unlike with fixed bins, the error bound holds for any score distribution.
    """
    probabilities = literal(
        [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)], "array<double>"
    )
    sharded_df = rows.withColumn("shard", F.spark_partition_id() % AUC_SKETCH_SHARDS)
    sketches = sharded_df.groupBy(*by, label, "shard").agg(
        *_label_counts(label),
        F.percentile_approx(score, probabilities, AUC_SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    # Each quantile row repeats its sketch's total count, which inflates the counts by a factor of AUC_QUANTILES.
    points = sketches.select(
        *by, "positives", "negatives", F.explode("quantiles").alias("quantile")
    )
    quantile_window = Window.partitionBy(*by).orderBy("quantile")
    tied_negatives = F.sum("negatives").over(
        quantile_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    auc = F.expr(
        "try_divide(sum(positives * beaten), 1D * sum(positives) * sum(negatives))"
    )
    return (
        points.withColumn(
            "beaten", F.sum("negatives").over(quantile_window) - tied_negatives / 2
        )
        .groupBy(*by)
        .agg(
            F.expr(f"sum(positives) DIV {AUC_QUANTILES} AS n_positive"),
            F.expr(f"sum(negatives) DIV {AUC_QUANTILES} AS n_negative"),
            clip(auc, 0, 1).alias("roc_auc"),
        )
    )


def mark_best(
    candidates: DataFrame, name_col: str, metric_col: str, preferred: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best`` to a DataFrame with one row per candidate model.

    Flags the model with the highest non-null metric. Ties are broken by ``preferred`` order, then by name.
    """
    candidates = materialize_to_scratch(candidates)
    preference = ordinal_code(F.col(name_col), preferred).asc_nulls_last()
    best = (
        candidates.dropna(subset=[metric_col])
        .orderBy(F.desc(metric_col), preference, name_col)
        .first()
    )
    return candidates.withColumn(
        "is_best", F.col(name_col) == best[name_col] if best else F.lit(False)
    )


def sweep_thresholds(
    rows: DataFrame, by: Sequence[str], score: str, label: str, steps: int = 100
) -> DataFrame:
    """Compute confusion counts per group at every threshold ``step / steps``, for ``step`` from 0 to ``steps``.

    Rows are aggregated once, bucketed by the number of thresholds they exceed. Only the bucket counts are
    exploded across thresholds.
    """
    score_value = F.col(score)
    nearest_step = F.least(
        F.greatest(F.rint(score_value * steps), F.lit(0.0)), F.lit(float(steps))
    )
    n_exceeded = nearest_step.cast("int") + (score_value > nearest_step / steps).cast(
        "int"
    )
    counts = rows.groupBy(*by, n_exceeded.alias("step")).agg(*_label_counts(label))

    # A group has at most steps + 2 buckets. Each cumulative count applies until the next bucket, and no rows
    # are predicted negative before the first.
    step_window = Window.partitionBy(*by).orderBy("step")
    group_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = counts.withColumns(
        {
            "fn": F.sum("positives").over(step_window),
            "tn": F.sum("negatives").over(step_window),
            "n_positive": F.sum("positives").over(group_window),
            "n_negative": F.sum("negatives").over(group_window),
            "span_start": F.when(F.row_number().over(step_window) == 1, 0).otherwise(
                F.col("step")
            ),
            "span_end": F.lead("step", default=steps + 1).over(step_window) - 1,
        }
    )
    is_step_reached = F.col("covered") >= F.col("step")
    predicted_negative_counts = {
        name: F.when(is_step_reached, F.col(name)).otherwise(0) for name in ("tn", "fn")
    }
    return (
        spans.filter("span_start <= span_end")
        .withColumn("covered", F.explode(F.sequence("span_start", "span_end")))
        .withColumns(predicted_negative_counts)
        .select(
            *by,
            F.col("covered").alias("step"),
            F.expr("n_positive - fn AS tp"),
            F.expr("n_negative - tn AS fp"),
            *predicted_negative_counts,
        )
    )


def _label_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]
