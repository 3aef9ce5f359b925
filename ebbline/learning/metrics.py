"""Evaluation metrics over `label` and `score` columns, grouped by `by` where supported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.ranking import running_aggregates


def confusion_counts(
    scored_df: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn`, predicting class 1 when `score >= threshold`."""
    conditions = {"tp": (1, ">="), "fp": (0, ">="), "fn": (1, "<"), "tn": (0, "<")}
    return scored_df.groupBy(*by).agg(
        *(
            F.expr(
                f"count_if(label = {label} AND score {operator} {threshold!r}D) AS {name}"
            )
            for name, (label, operator) in conditions.items()
        )
    )


def classification_metrics(
    scored_df: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `accuracy` and the positive-class `f1`."""
    return confusion_counts(scored_df, threshold, by).selectExpr(
        *by,
        f"{_safe_ratio_sql('tp + tn', 'fp + fn')} AS accuracy",
        f"{_safe_ratio_sql('2 * tp', 'fp + fn')} AS f1",
    )


def classification_report(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Report counts, precision, recall and F1 per `scope`: '0', '1', 'macro' and 'weighted'."""
    class_metrics = {
        "precision": (_safe_ratio_sql("tn", "fn"), _safe_ratio_sql("tp", "fp")),
        "recall": (_safe_ratio_sql("tn", "fp"), _safe_ratio_sql("tp", "fn")),
        "f1": (
            _safe_ratio_sql("2 * tn", "fp + fn"),
            _safe_ratio_sql("2 * tp", "fp + fn"),
        ),
    }
    # Each scope has a flag per class and a weight for class 1 (its support share for 'weighted').
    scopes_sql = (
        "stack(4, '0', 1, 0, 0D, '1', 0, 1, 1D, 'macro', 1, 1, 0.5D,"
        f" 'weighted', 1, 1, {_safe_ratio_sql('tp + fn', 'tn + fp')}) AS (scope, has_0, has_1, weight)"
    )
    return (
        confusion_counts(scored_df, threshold)
        .selectExpr("*", scopes_sql)
        .selectExpr(
            "scope",
            "has_0 * (tn + fp) + has_1 * (fn + tp) AS support",
            "has_0 * tn + has_1 * fn AS predicted_0",
            "has_0 * fp + has_1 * tp AS predicted_1",
            *(
                f"(1 - weight) * {class_0_sql} + weight * {class_1_sql} AS {name}"
                for name, (class_0_sql, class_1_sql) in class_metrics.items()
            ),
            f"{_safe_ratio_sql('tp + tn', 'fp + fn')} AS accuracy",
        )
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `positives`, `negatives` and the exact ROC `auc` (null if only one class is present).

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    A cumulative count of negatives avoids materializing the pairs.
    """
    counts_df = scored_df.groupBy(*by, "score").agg(
        F.expr("count_if(label = 1) AS ones"), F.expr("count_if(label = 0) AS zeros")
    )
    cumulative_df = running_aggregates(
        counts_df, ["score"], {"zeros_so_far": ("sum", "zeros")}, by
    )
    concordant_pairs = "sum(ones * (zeros_so_far - zeros / 2))"
    return cumulative_df.groupBy(*by).agg(
        F.expr("coalesce(sum(ones), 0) AS positives"),
        F.expr("coalesce(sum(zeros), 0) AS negatives"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(ones)) * sum(zeros)) AS auc"
        ),
    )


def threshold_sweep(scored_df: DataFrame, steps: int = 100) -> DataFrame:
    """Compute counts and `f1` per threshold `step / steps`; `is_best` flags the first max F1."""
    # Floating-point error can shift the product by one bucket, so check against the thresholds.
    approx_bucket = f"floor(least(greatest(score, -1), 1) * {steps})"
    bucket = f"{approx_bucket} + int(score >= ({approx_bucket} + 1) / {steps}) - int(score < {approx_bucket} / {steps})"
    bucketed_df = scored_df.selectExpr(
        f"least(greatest({bucket}, -1), {steps - 1}) AS step", "label"
    )
    steps_df = scored_df.sparkSession.range(steps, numPartitions=1).toDF("step")
    counts_df = (
        bucketed_df.unionByName(steps_df, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
    )

    # Only one row per step remains, so unpartitioned windows are safe.
    descending_window = Window.orderBy(F.desc("step"))
    lower_steps_window = descending_window.rowsBetween(1, Window.unboundedFollowing)
    sweep_df = counts_df.select(
        F.expr("int(step) AS step"),
        F.expr(f"step / {steps} AS threshold"),
        F.sum("ones").over(descending_window).alias("tp"),
        F.sum("zeros").over(descending_window).alias("fp"),
        F.coalesce(F.sum("ones").over(lower_steps_window), F.lit(0)).alias("fn"),
    ).filter("step >= 0")
    is_best = F.row_number().over(Window.orderBy(F.desc("f1"), "step")) == 1
    f1 = F.expr(_safe_ratio_sql("2 * tp", "fp + fn"))
    return sweep_df.withColumn("f1", f1).withColumn("is_best", is_best)


def regression_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count `n`, mean squared error `mse` and root mean squared error `rmse`."""
    mse = "avg(pow(score - label, 2))"
    return scored_df.groupBy(*by).agg(
        F.expr("count(*) AS n"), F.expr(f"{mse} AS mse"), F.expr(f"sqrt({mse}) AS rmse")
    )


def _safe_ratio_sql(numerator: str, complement: str) -> str:
    """Build SQL for numerator / (numerator + complement), defaulting to 0 when undefined."""
    return f"coalesce(try_divide({numerator}, {numerator} + {complement}), 0D)"
