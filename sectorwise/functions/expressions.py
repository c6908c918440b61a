"""General helpers for building expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive ``expr`` once per row, even if downstream steps filter on it.

    Predicate pushdown through a projection inlines the projected expression at every reference in the filter.
    Filters on a generator's output are not pushed down, so the expression is wrapped in a single-row generator.
    """
    return explode(array(expr))


def is_in_sql(expr: str, values: Iterable[str]) -> str:
    """Return an IN predicate on ``expr`` over string literals, which Spark runs as a single hash set lookup."""
    literals = ["'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'" for value in values]
    return f"{expr} IN ({', '.join(literals)})" if literals else "false"


def array_literal_sql(numbers: Iterable[float], element_type: str) -> str:
    """Return an array as one constant-folded literal, which is much faster to plan than thousands of elements."""
    return f"from_json('{json.dumps(list(numbers))}', 'array<{element_type}>')"
