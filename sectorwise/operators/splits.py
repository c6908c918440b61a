"""Stratified train/test splits that assign each unit (row, concept or name group) entirely to one set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, xxhash64

from sectorwise.functions import names
from sectorwise.functions.labels import LABELS, is_concept_trainable, is_trainable
from sectorwise.operators.ordering import add_global_row_number
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import materialize, ensure_parallelism, stage

TEST_FRACTION = Fraction(1, 5)
SEED = 42
# An industry with fewer units than this cannot appear in both train and test, so it is excluded.
MIN_UNITS = 2

_COLUMNS = ("row_id", "name_org", "oc_id", *LABELS)


def with_group_keys(
    labeled: DataFrame,
    stop_words: Sequence[str],
    preprocessor: names.Preprocessor | None = None,
) -> DataFrame:
    """Return the trainable rows with their ``normalized`` name and ``group_key``."""
    trainable = ensure_parallelism(labeled.filter(is_trainable()).select(*_COLUMNS))
    normalized = (
        preprocessor("name_org")
        if preprocessor
        else names.normalize_name("name_org", stop_words)
    )
    return trainable.withColumn("normalized", normalized).withColumn(
        "group_key", names.group_key(col("normalized"))
    )


@dataclass(frozen=True)
class Split:
    """Every candidate row with its unit's ``stratum`` and its ``side``: 'train', 'test', or null if excluded.

    No ``unit``, and no non-null value of a column listed in ``apart``, may appear in both train and test.
    """

    rows: DataFrame
    unit: str
    apart: tuple[str, ...] = ()

    @property
    def kept(self) -> DataFrame:
        return self.rows.filter("side IS NOT NULL")

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("side = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("side = 'test'")

    def left_out(self) -> DataFrame:
        """Count excluded rows per industry, flagging whether the whole industry was removed or only their units."""
        excluded = self.rows.filter("side IS NULL").withColumn(
            "is_removed", ~col("industry_kept")
        )
        return excluded.groupBy("industry", "is_removed").agg(
            count("*").alias("row_count")
        )

    def summary(self) -> DataFrame:
        """Return one row with the train and test sizes, exclusion counts, and the number of units in both sets."""
        unit_counts = self.rows.groupBy(self.unit).agg(
            expr("count_if(side IS NULL) AS neither"),
            expr("count_if(side = 'train') AS train"),
            expr("count_if(side = 'test') AS test"),
        )
        totals = unit_counts.selectExpr(
            "sum(neither) AS rows_left_out",
            "sum(train) AS train_rows",
            "sum(test) AS test_rows",
            "count_if(train > 0) AS train_units",
            "count_if(test > 0) AS test_units",
            "count_if(train > 0 AND test > 0) AS units_on_both_sides",
        )
        removed_count = self.left_out().agg(count_if("is_removed")).scalar()
        return totals.fillna(0).select(removed_count.alias("industries_removed"), "*")

    def checked_report(self) -> dict[str, Any]:
        """Check for train/test leakage, then return the summary as a dictionary."""
        [summary] = self.summary().collect()
        if summary.units_on_both_sides:
            raise RuntimeError(
                f"{summary.units_on_both_sides} values of {self.unit} are on both sides of the split"
            )
        for column in self.apart:
            leak_flags = (
                self.kept.dropna(subset=[column])
                .groupBy(column)
                .agg(expr("min(side) != max(side) AS leaks"))
            )
            if leak_count := leak_flags.filter("leaks").count():
                raise RuntimeError(
                    f"{leak_count} values of {column} are on both sides of the split"
                )
        return {"unit": self.unit, **summary.asDict()}


def stratified_split(
    rows: DataFrame,
    unit: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Assign each ``unit`` to train or test, stratified by the industry of its first row.

    Uses systematic sampling: the n units are sorted by stratum and then by a seeded hash, and ceil(n * test_fraction)
    evenly spaced positions form the test set. Each stratum is contiguous in that order, so it gets its proportional
    share, rounded down or up. The sort is range-partitioned, so a large stratum just spans more partitions.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not at {test_fraction}"
        )
    test_fraction = Fraction(str(test_fraction))
    units = rows.groupBy(unit).agg(min_by("industry", "row_id").alias("stratum"))
    # Stage the strata so the planner knows the table is small and avoids shuffling the rows by industry.
    strata = stage(
        units.groupBy("stratum")
        .count()
        .filter(f"count >= {MIN_UNITS}")
        .select("stratum")
    )
    order_by = ["stratum", xxhash64(lit(seed), unit), unit]
    numbered_units, unit_count = add_global_row_number(
        units.join(strata, "stratum", "left_semi"), order_by, "position"
    )
    test_count = -(-unit_count * test_fraction.numerator // test_fraction.denominator)
    is_test_sql = f"CAST(position + 1 AS decimal(19, 0)) * {test_count} % {max(unit_count, 1)} < {test_count}"
    assignments = numbered_units.selectExpr(
        unit, "stratum", f"if({is_test_sql}, 'test', 'train') AS side"
    )
    eligible_industries = strata.selectExpr(
        "stratum AS industry", "true AS industry_kept"
    )
    assigned = (
        skew_join(rows, assignments, unit)
        .join(eligible_industries, "industry", "left")
        .fillna(False, ["industry_kept"])
        .withColumn("side", expr("if(industry_kept, side, NULL)"))
    )
    return Split(stage(assigned), unit)


def by_row(
    labeled: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Split concept-trainable rows individually. Variants of a name can leak across sets, which inflates scores."""
    return stratified_split(
        labeled.filter(is_concept_trainable()).select(*_COLUMNS),
        "row_id",
        test_fraction,
        seed,
    )


def by_concept(
    labeled: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Split concept-trainable rows, keeping each concept in a single set."""
    return stratified_split(
        labeled.filter(is_concept_trainable()).select(*_COLUMNS),
        "oc_id",
        test_fraction,
        seed,
    )


def by_group(
    labeled: DataFrame,
    stop_words: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    preprocessor: names.Preprocessor | None = None,
) -> Split:
    """Split trainable rows by concept, falling back to the normalized name for rows without one."""
    keyed = materialize(
        with_group_keys(labeled, stop_words, preprocessor).drop("normalized")
    )
    return stratified_split(keyed, "group_key", test_fraction, seed)
