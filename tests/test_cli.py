"""End-to-end CLI tests, from raw input files to printed predictions. All organizations are synthetic."""

from __future__ import annotations

import json

import pytest

from sectorwise import cli
from sectorwise.sources.tables import read_output
from tests.odd_tables import PLACES, TRADES


@pytest.fixture(scope="module")
def workdir(spark, tmp_path_factory):
    """Create a directory with raw extracts in ``raw`` and the processed table in ``prepared``."""
    base_dir = tmp_path_factory.mktemp("cli")
    orgs = list(enumerate((place, trade) for place in PLACES for trade in TRADES))
    extracts = {
        "Organizations.tsv": [
            f"{oid}\t{place}\n{trade}" + "\t" * 9 + f"{oid}\tmain"
            for oid, (place, trade) in orgs
        ],
        "OrgConcept.tsv": [f"{oid}\t{place} {trade}" for oid, (place, trade) in orgs],
        "OrgCategories.tsv": [
            f"{oid}\t{level}\t{label}"
            for oid, (_, trade) in orgs
            for level, label in zip(("Business", "Group", "Industry"), TRADES[trade])
        ],
    }
    (base_dir / "raw").mkdir()
    for name, records in extracts.items():
        (base_dir / "raw" / name).write_text("\n".join(records), encoding="utf-8")
    cli.main(["prepare", str(base_dir / "raw"), str(base_dir / "prepared")])
    return base_dir


@pytest.mark.parametrize(
    ("command", "table", "options", "stored"),
    [
        (
            "train-level",
            "processed",
            "-k 5 --char-ngrams 2 4 --min-conf 0.4",
            {"k": 5, "min_conf": 0.4},
        ),
        (
            "train-concept",
            "processed.tsv",
            "--split row --min-df 2 --max-df 0.9 -k 1",
            {"k": 1},
        ),
        (
            "train-forest",
            "processed",
            "--ngrams 1 1 --trees 10 --max-depth 8",
            {"trees": 10, "max_depth": 8},
        ),
    ],
)
def test_train_then_predict(workdir, capsys, command, table, options, stored):
    output_dir = workdir / command
    cli.main(
        [command, str(workdir / "prepared" / table), str(output_dir), *options.split()]
    )
    assert "overall_accuracy" in capsys.readouterr().out
    assert (
        stored.items()
        <= json.loads((output_dir / "model" / "manifest.json").read_text())[
            "settings"
        ].items()
    )

    cli.main(
        [
            "predict",
            str(output_dir / "model"),
            "Newplace Savings Bank",
            "Newplace Mutual Insurance",
        ]
    )
    predictions = map(json.loads, capsys.readouterr().out.splitlines())
    assert [prediction["pred_industry"] for prediction in predictions] == [
        "Lending",
        "Risk",
    ]

    cli.main(
        [
            "evaluate",
            str(output_dir / "model"),
            str(workdir / "prepared" / table),
            str(output_dir / "again"),
        ]
    )
    assert "overall_accuracy" in capsys.readouterr().out


def test_split_respects_test_share_and_seed(spark, workdir):
    test_id_sets = []
    for seed in ("1", "2"):
        output_dir = str(workdir / f"split-{seed}")
        cli.main(
            [
                "split",
                str(workdir / "prepared" / "processed"),
                output_dir,
                "--test-share",
                "1/2",
                "--seed",
                seed,
            ]
        )
        test_id_sets.append(
            {
                row.row_id
                for row in read_output(spark, output_dir, "sides")
                .filter("side = 'test'")
                .collect()
            }
        )
    assert (
        test_id_sets[0] != test_id_sets[1]
        and len(test_id_sets[0])
        == len(test_id_sets[1])
        == len(PLACES) * len(TRADES) / 2
    )


def test_trace_pivot_and_refresh_write_expected_outputs(spark, workdir, odd_dir):
    output_dir = str(workdir / "register")
    raw_dir = str(workdir / "raw")
    table_paths = [
        f"{odd_dir}/{table}.parquet"
        for table in ("organizations", "org_categories", "org_concepts")
    ]
    cli.main(["trace", raw_dir, output_dir])
    cli.main(["pivot", table_paths[1], output_dir])
    cli.main(
        [
            "refresh",
            raw_dir,
            output_dir,
            "--start-from",
            *table_paths,
            "--export",
            "--universal-newlines",
        ]
    )
    assert read_output(spark, output_dir, "lines").count() == 6 * len(PLACES) * len(
        TRADES
    )
    assert "Industry" in read_output(spark, output_dir, "levels").columns
    assert read_output(spark, output_dir, "training_rows").count() >= len(PLACES) * len(
        TRADES
    )
