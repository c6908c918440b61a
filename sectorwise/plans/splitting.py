"""Train/test splits of the labeled table, and checks for leakage between the train and test sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorwise.jobs.splitting import write_split
from sectorwise.operators import leakage, splits
from sectorwise.runtime import create_scratch_folder, run_concurrently
from sectorwise.sources.tables import read_holdout, read_labeled, read_stop_words


def _read_with_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_group_keys(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir)
    )


def _get_split_assignments(split: splits.Split) -> DataFrame:
    assignments = write_split(
        split, create_scratch_folder(split.rows.sparkSession, "split")
    )
    return assignments.select("row_id", split.unit, "stratum", "side")


def split_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split group and group size for each usable row."""
    return leakage.with_group_size(_read_with_group_keys(spark, data_dir))


def rare_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which industries are too small to stratify by row, by concept and by group."""
    return leakage.count_units_by_industry(_read_with_group_keys(spark, data_dir))


def split_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a row-level 80/20 split, stratified by industry."""
    return splits.by_row(read_labeled(spark, data_dir)).kept.select(
        "row_id", "industry", "side"
    )


def split_by_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified concept-level 80/20 split and report the excluded industries and rows."""
    return _get_split_assignments(splits.by_concept(read_labeled(spark, data_dir)))


def split_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified group-level 80/20 split and report the excluded industries and rows."""
    return _get_split_assignments(
        splits.by_group(read_labeled(spark, data_dir), read_stop_words(spark, data_dir))
    )


def split_by_linked_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified 80/20 split of linked groups and verify that train and test share no concept or name."""
    return _get_split_assignments(
        leakage.split_by_linked_group(_read_with_group_keys(spark, data_dir))
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the three split strategies: train/test row and unit counts, exclusions and the leakage check."""
    labeled = read_labeled(spark, data_dir)
    strategies = {
        "row": lambda: splits.by_row(labeled),
        "concept": lambda: splits.by_concept(labeled),
        "group": lambda: splits.by_group(labeled, read_stop_words(spark, data_dir)),
    }
    named_splits = zip(strategies, run_concurrently(spark, *strategies.values()))
    return reduce(
        DataFrame.union,
        [
            split.summary().select(lit(kind).alias("split_kind"), "*")
            for kind, split in named_splits
        ],
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in concepts, groups and names between the holdout and labeled tables."""
    stop_words = read_stop_words(spark, data_dir)
    train = splits.with_group_keys(read_labeled(spark, data_dir), stop_words)
    return leakage.compute_overlap(
        train, splits.with_group_keys(read_holdout(spark, data_dir), stop_words)
    )


def mixed_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find split groups with conflicting labels, whose first row may not be representative."""
    return leakage.find_mixed_label_groups(_read_with_group_keys(spark, data_dir))


def linked_split_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of rows linked by a shared concept or normalized name."""
    return leakage.find_linked_groups(_read_with_group_keys(spark, data_dir))
