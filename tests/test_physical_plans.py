"""Physical plan checks that guard against scalability regressions."""

from __future__ import annotations

import re

import pytest

from sectorwise.plans import ingestion, register


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_query(query) -> str:
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_pivot_uses_one_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of(register.pivot_categories)
    assert operators(plan).count("Exchange") == 1 and "partial_min_by" in plan


def test_records_are_parsed_into_fields_once(plan_of):
    assert plan_of(ingestion.scan_organizations).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query",
    [
        ingestion.extract_load_report,
        register.join_org_concepts,
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(plan_of, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython|InArrow",
        plan_of(query),
    )
