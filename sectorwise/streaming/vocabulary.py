"""Incrementally update the level model's vocabulary as labeled rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col

from sectorwise.functions import names
from sectorwise.functions.labels import is_trainable
from sectorwise.operators.tfidf import WORDS, TermRule, Vocabulary, count_terms
from sectorwise.streaming.base import TableStream

# Sentinel term that no text produces. It is added to every row so the row count is committed with the term counts.
_ALL_ROWS_KEY = ""


class VocabularyStream(TableStream):
    """Maintains counts for all terms, because an out-of-vocabulary term may qualify as more rows arrive."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: Sequence[str],
        rule: TermRule = WORDS,
    ):
        super().__init__(spark, output)
        self.stop_words = stop_words
        self.rule = rule

    def changes(self, source_df: DataFrame) -> DataFrame:
        df = source_df.filter(is_trainable()).withColumn(
            "combined", names.build_model_text("name_org", self.stop_words)
        )
        return count_terms(df, array_append(self.rule.terms("combined"), _ALL_ROWS_KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("term_counts", "term").upsert(batch_df, batch_id)

    def vocabulary(self) -> Vocabulary:
        counts_df = self.table("term_counts", "term").read()
        is_total = col("term") == _ALL_ROWS_KEY
        row_count = sum(row.doc_freq for row in counts_df.filter(is_total).collect())
        return Vocabulary.from_counts(counts_df.filter(~is_total), row_count, self.rule)

    def result(self) -> DataFrame:
        return self.vocabulary().table().drop("term_id")
