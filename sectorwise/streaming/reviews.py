"""Incrementally update each classifier's daily accuracy as spot-check reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sectorwise.operators.metrics import (
    prepare_reviews,
    level_accuracies,
    overall_accuracy,
)
from sectorwise.streaming.base import TableStream


class DailyAccuracyStream(TableStream):
    """Deduplicates reviews and aggregates them by review date and model, regardless of how late they arrive."""

    def changes(self, source_df: DataFrame) -> DataFrame:
        grouped = prepare_reviews(source_df).groupBy(
            col("reviewed_at").cast("date").alias("review_date"), "model"
        )
        return grouped.agg(
            count("*").alias("review_count"), *level_accuracies(), overall_accuracy()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("daily_accuracy", "review_date", "model").upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("daily_accuracy", "review_date", "model").read()
