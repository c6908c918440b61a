"""Profiling plans for the labeled table: usable rows, class balance, concepts, and word and flag distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectorwise.functions.labels import (
    LABELS,
    has_uncoded_label,
    is_concept_trainable,
    is_trainable,
)
from sectorwise.models.concept_knn import get_most_frequent_concept, get_concept_labels
from sectorwise.operators import profiles
from sectorwise.sources.tables import read_labeled, read_stop_words


def filter_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out rows with an uncoded label and flag which model types can train on each remaining row."""
    flag_columns = [
        is_trainable().alias("usable"),
        is_concept_trainable().alias("concept_usable"),
    ]
    coded_df = read_labeled(spark, data_dir).filter(~has_uncoded_label())
    return coded_df.select("row_id", "name_org", "oc_id", *LABELS, *flag_columns)


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the counts of rows, concepts and distinct labels."""
    return profiles.dataset_profile(read_labeled(spark, data_dir))


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution for each of the three label levels."""
    return profiles.label_balance(read_labeled(spark, data_dir))


def concept_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept's three labels; ``is_fallback`` marks the default concept for names without neighbours."""
    concepts = get_concept_labels(read_labeled(spark, data_dir))
    return concepts.withColumn(
        "is_fallback",
        col("oc_id") == get_most_frequent_concept(concepts).select("oc_id").scalar(),
    )


def common_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the industry distribution of eight common legal and membership words."""
    return profiles.common_words(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir)
    )


def word_industry_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each word's industry distribution to show which words are discriminative."""
    return profiles.word_spread(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir)
    )


def feature_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of true industries among the names that match each keyword flag."""
    return profiles.flag_profile(read_labeled(spark, data_dir))
