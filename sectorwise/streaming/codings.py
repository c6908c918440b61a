"""Incrementally update each organization's three labels as codings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sectorwise.operators.register import HAS_A_LABEL, first_codings
from sectorwise.streaming.base import TableStream


class LabelStream(TableStream):
    """Tracks the lowest ``row_id`` per level in state, so the earliest coding is used even if it arrives late."""

    def changes(self, source_df: DataFrame) -> DataFrame:
        return first_codings(source_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("labels", "oid").upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("labels", "oid").read().filter(HAS_A_LABEL)
