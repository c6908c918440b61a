"""Classification metrics for all three label levels.

The input has the true labels, the predictions as ``pred_business``, ``pred_grp`` and ``pred_industry``, a
nullable ``confidence``, and the ``by`` columns that identify the classifier. A null prediction counts as incorrect
and is not treated as a label. All counts use map-side aggregation, so skew in classifiers or labels adds no cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from sectorwise.functions.labels import (
    LABELS,
    is_fully_coded,
    is_correct_sql,
    explode_levels,
    count_correct_levels_sql,
)


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate fully coded reviews and rename their columns to the metrics input schema. Supports streaming."""
    deduplicated = reviews.filter(is_fully_coded()).dropDuplicates(["review_id"])
    return deduplicated.withColumnsRenamed(
        {f"guess_{label}": f"pred_{label}" for label in LABELS}
    )


def level_accuracies() -> list[Column]:
    """Return an accuracy aggregate for each level, named ``<level>_accuracy``."""
    return [
        expr(f"avg({is_correct_sql(label)}) AS {label}_accuracy") for label in LABELS
    ]


def overall_accuracy() -> Column:
    """Return an aggregate for the mean accuracy across the three levels."""
    return expr(
        f"avg({count_correct_levels_sql()}) / {len(LABELS)} AS overall_accuracy"
    )


def _unpivot_levels(predictions: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return predictions.select(
        *by,
        "confidence",
        explode_levels(true_label="{label}", guessed_label="pred_{label}"),
    )


def _aggregate_by_label(predictions: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Compute actual, predicted and true positive counts and F1 per label, plus confidence totals by true label."""
    stack_sql = "stack(2, true_label, true, guessed_label, false) AS (label, is_true)"
    return (
        _unpivot_levels(predictions, by)
        .selectExpr(
            *by,
            "level",
            "confidence",
            "true_label = guessed_label AS is_hit",
            stack_sql,
        )
        .filter("label IS NOT NULL")
        .groupBy(*by, "level", "label")
        .agg(
            expr("count_if(is_true) AS true_count"),
            expr("count_if(NOT is_true) AS guess_count"),
            expr("count_if(is_true AND is_hit) AS hit_count"),
            expr("sum(confidence) FILTER (WHERE is_true) AS confidence_sum"),
            expr("count(confidence) FILTER (WHERE is_true) AS confidence_count"),
        )
        .withColumn("f1", expr("2 * hit_count / (true_count + guess_count)"))
    )


def compute_label_scores(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute F1 for every true or predicted label at each level."""
    return _aggregate_by_label(predictions, by).drop(
        "confidence_sum", "confidence_count"
    )


def compute_level_scores(
    predictions: DataFrame, *by: str, count_as: str = "test_rows"
) -> DataFrame:
    """Compute accuracy and macro-F1 per level, with the overall accuracy and mean confidence repeated on each row.

    Macro-F1 is the unweighted mean over labels; Spark ML's ``f1`` weights labels by their frequency.
    """
    classifier_window = Window.partitionBy(*by)
    return (
        _aggregate_by_label(predictions, by)
        .groupBy(*by, "level")
        .agg(
            expr(f"sum(true_count) AS {count_as}"),
            expr("sum(hit_count) / sum(true_count) AS accuracy"),
            expr("avg(f1) AS f1_macro"),
            expr(
                "try_divide(sum(confidence_sum), sum(confidence_count)) AS mean_confidence"
            ),
        )
        .withColumn("overall_accuracy", avg("accuracy").over(classifier_window))
        .withColumn("mean_confidence", F.max("mean_confidence").over(classifier_window))
        .select(
            *by,
            "level",
            count_as,
            "accuracy",
            "f1_macro",
            "overall_accuracy",
            "mean_confidence",
        )
    )


def compute_model_scores(predictions: DataFrame, model: str) -> DataFrame:
    """Run :func:`compute_level_scores` on the predictions of one ``model``. The ``confidence`` column is optional."""
    confidence = (
        col("confidence")
        if "confidence" in predictions.columns
        else lit(None).cast("double")
    )
    return compute_level_scores(
        predictions.withColumns({"model": lit(model), "confidence": confidence}),
        "model",
    )


def compute_confusion_matrix(predictions: DataFrame, *by: str) -> DataFrame:
    """Count each pair of true and predicted labels, and compute its share of the true label's rows."""
    true_label_total = F.sum("review_count").over(
        Window.partitionBy(*by, "level", "true_label")
    )
    return (
        _unpivot_levels(predictions, by)
        .groupBy(*by, "level", "true_label", "guessed_label")
        .agg(count("*").alias("review_count"))
        .withColumn("share_of_true", col("review_count") / true_label_total)
        .filter("guessed_label IS NOT NULL")
    )


def compute_accuracy_by_confidence(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute overall accuracy in ten equal-width confidence bins. A confidence of 1 falls in the last bin."""
    return (
        predictions.filter("confidence BETWEEN 0 AND 1")
        .groupBy(*by, expr("int(least(floor(10 * confidence), 9)) AS band"))
        .agg(
            count("*").alias("review_count"),
            avg("confidence").alias("mean_confidence"),
            overall_accuracy(),
        )
    )
