"""The refresh job across multiple deliveries, retraining, and the wide pivot. Uses synthetic organizations."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest
from sectorwise.operators import wide_pivot
from sectorwise.sources.tables import read_table
from tests.support import assert_same_rows

CODINGS = "row_id bigint, oid bigint, category_level string, category string"


def delivery(spark, **records: list[str]):
    rows = [
        (n, "f", line.encode(), kind)
        for kind, lines in records.items()
        for n, line in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line binary, kind string"
    )


@pytest.fixture
def stored(spark):
    organizations = [
        (0, 1, "Old", 7),
        (1, 1, "One", 7),
        (2, 2, "Two", None),
        (3, 3, "Three", 8),
        (4, 4, "Four", 9),
    ]
    codings = [
        (0, 1, "Group", "a"),
        (1, 1, "Group", "late"),
        (2, 2, "Group", "b"),
        (3, 4, "Group", "d"),
    ]
    concept_schema = (
        "row_id bigint, oc_id bigint, name string, acronym string, canon_oid bigint"
    )
    return (
        spark.createDataFrame(
            organizations, "row_id bigint, oid bigint, name string, oc_id bigint"
        ),
        spark.createDataFrame(codings, CODINGS),
        spark.createDataFrame([(0, 7, "Seven", None, 1)], concept_schema),
    )


def test_wide_pivot_matches_pandas(spark, odd_dir, tmp_path):
    levels = ["", " ", "oid", "OID", "a.b", "a`b", "商", "1", "Group_2", "group"]
    edge_cases = [
        (10**6 + n, n % 4, level, f"value {n}") for n, level in enumerate(levels * 3)
    ] + [(-1, 1, "Void", None)]
    codings_df = read_table(spark, odd_dir, "org_categories").unionByName(
        spark.createDataFrame(edge_cases, CODINGS), True
    )
    wide_pivot.pivot_levels(codings_df).write.parquet(str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))

    sorted_pdf = codings_df.orderBy("row_id").toPandas()
    expected = sorted_pdf.pivot_table(
        "category", "oid", "category_level", aggfunc=lambda values: values.iloc[0]
    )
    assert [column.metadata[wide_pivot.LEVEL] for column in wide_df.schema[1:]] == list(
        expected.columns
    )
    assert {"Business", "Group", "Industry"} < set(wide_df.columns)
    rows = [
        (int(oid), *(None if pd.isna(cell) else cell for cell in cells))
        for oid, *cells in expected.itertuples()
    ]
    assert_same_rows(wide_df, rows)
    with pytest.raises(ValueError, match="over 5 levels"):
        wide_pivot.pivot_levels(codings_df, max_levels=5)
