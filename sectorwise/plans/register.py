"""Queries on the stored register's labels, concepts and training data coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwise.operators import graphs, profiles, register, wide_pivot
from sectorwise.runtime import create_scratch_folder
from sectorwise.sources.tables import (
    read_output,
    read_stop_words,
    read_table,
    write_output,
)


def _read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def pivot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot categories to one row per coded oid, keeping the first coding at each of the three levels."""
    return register.pivot_codings(read_table(spark, data_dir, "org_categories"))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting codings and flag cases where keeping the first one loses a valid label."""
    return register.coding_conflicts(read_table(spark, data_dir, "org_categories"))


def join_org_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join coded organizations to their three labels."""
    return register.with_labels(
        *_read_tables(spark, data_dir, "organizations", "org_categories")
    )


def join_org_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each organization to its concept's name, acronym and canonical organization."""
    return register.with_concepts(
        *_read_tables(spark, data_dir, "organizations", "org_concepts")
    )


def register_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organizations dropped by each training data filter, and those that remain."""
    return register.attrition(
        *_read_tables(spark, data_dir, "organizations", "org_categories")
    )


def resolve_merged_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each concept to the final concept in its merge chain."""
    return graphs.resolve_merges(read_table(spark, data_dir, "org_concepts"))


def approx_register_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of organizations, concepts, names and split groups in a single pass."""
    organizations = read_table(spark, data_dir, "organizations")
    return profiles.estimated_register_profile(
        organizations, read_stop_words(spark, data_dir)
    )


def pivot_found_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pivot table with one row per oid and one column per observed level, then read it back and unpivot it."""
    output_dir = create_scratch_folder(spark, "levels")
    write_output(
        wide_pivot.pivot_levels(read_table(spark, data_dir, "org_categories")),
        output_dir,
        "levels",
    )
    return wide_pivot.unpivot_levels(read_output(spark, output_dir, "levels"))
