"""The three label levels and the predicates that select training rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each level name in the codings to its label column.
LEVELS = {"Business": "business", "Group": "grp", "Industry": "industry"}
LABELS = tuple(LEVELS.values())
PREDICTED_LABELS = tuple(f"pred_{label}" for label in LABELS)

# Placeholder that annotators enter when no label is assigned.
UNCODED = "Uncoded"


def is_missing(label: str) -> Column:
    """True if the label is null or uncoded."""
    return expr(f"{label} IS NULL OR {label} = '{UNCODED}'")


def has_uncoded_label() -> Column:
    """True if any level is uncoded. Null labels don't count."""
    return expr(" OR ".join(f"{label} <=> '{UNCODED}'" for label in LABELS))


def is_fully_coded() -> Column:
    """True if none of the three labels is null or uncoded."""
    return expr(
        " AND ".join(
            f"{label} IS NOT NULL AND {label} != '{UNCODED}'" for label in LABELS
        )
    )


def is_trainable() -> Column:
    """True for rows that the level model can train on: fully labeled, with a non-null name."""
    return expr("name_org IS NOT NULL") & is_fully_coded()


def is_concept_trainable() -> Column:
    """True for trainable rows that have a concept id, which the concept model and the random forests require."""
    return expr("oc_id IS NOT NULL") & is_trainable()


def explode_levels(**fields: str) -> Column:
    """Explode a row into one row per level, with a ``level`` column and ``fields``.

    Each field is a SQL expression in which ``{label}`` is a placeholder for the level's label column.
    """

    def level_struct_sql(level: str, label: str) -> str:
        values = ", ".join(
            f"{sql.format(label=label)} AS {name}" for name, sql in fields.items()
        )
        return f"struct('{level}' AS level, {values})"

    return expr(
        f"inline(array({', '.join(level_struct_sql(level, label) for level, label in LEVELS.items())}))"
    )


def is_correct_sql(label: str, prediction_prefix: str = "pred_") -> str:
    """Return 1 if the prediction equals the true ``label``, else 0. Null predictions count as incorrect."""
    return f"if({label} = {prediction_prefix}{label}, 1, 0)"


def count_correct_levels_sql(prediction_prefix: str = "pred_") -> str:
    """Count the correctly predicted levels (0 to 3)."""
    return (
        f"({' + '.join(is_correct_sql(label, prediction_prefix) for label in LABELS)})"
    )
