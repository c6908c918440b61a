"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

from __future__ import annotations

import random

import pytest

from sectorwise.llm.token_counts import EDITS_SCHEMA, apply_edits, build_trees
from tests.llm.support import (
    make_dataframe,
    make_edge_case_documents,
    reference_token_ids,
    random_prose,
    tokenizer_path,
)
from tests.support import assert_same_rows

REVISIONS_SCHEMA = f"doc_id bigint, edits {EDITS_SCHEMA}"
SNIPPETS = [
    "",
    "",
    " ",
    "  \n",
    "x",
    "'",
    "s",
    "́",
    ".",
    "<|endoftext|>",
    "|>",
    "語 😀",
    " ",
    "many words " * 90,
]


def random_edits(
    rng: random.Random, text: str, num_edits: int
) -> list[tuple[int, int, str]]:
    """Generate random edits, biased toward spaces because only edits there can move a leaf boundary."""
    edits = []
    for _ in range(num_edits):
        random_offset = rng.randint(0, len(text))
        position = rng.choice(
            [
                0,
                len(text),
                random_offset,
                *(
                    max(text.find(" ", random_offset) + delta, 0)
                    for delta in (-1, 0, 0, 1)
                ),
            ]
        )
        edits.append(
            (
                position,
                rng.choices([0, 1, 2, 700], [10, 10, 5, 1])[0],
                rng.choice(SNIPPETS),
            )
        )
        text = edited(text, edits[-1:])
    return edits


def edited(text: str, edits: list[tuple[int, int, str]]) -> str:
    for position, delete_count, insert_text in edits:
        text = text[:position] + insert_text + text[position + delete_count :]
    return text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_stay_exact_across_two_persisted_revisions(spark, tmp_path, name):
    rng, documents = random.Random(2), make_edge_case_documents()
    trees_df = build_trees(make_dataframe(spark, documents), tokenizer_path(name))
    for revision in range(2):
        edits = {
            doc_id: random_edits(rng, text or "", 80)
            for doc_id, text in documents
            if doc_id is not None
        }
        revised_df = apply_edits(
            trees_df,
            make_dataframe(spark, edits.items(), REVISIONS_SCHEMA),
            tokenizer_path(name),
        )
        revised_df.write.parquet(str(tmp_path / str(revision)))
        trees_df = spark.read.parquet(str(tmp_path / str(revision)))

        previous_counts = [
            len(reference_token_ids(text, name)) for _, text in documents
        ]
        documents = [
            (doc_id, edited(text or "", edits.get(doc_id, [])))
            for doc_id, text in documents
        ]
        expected = [
            (*row, count, len(reference_token_ids(row[1], name)))
            for row, count in zip(documents, previous_counts)
        ]
        assert_same_rows(
            trees_df.select("doc_id", "text", "tokens_before", "n_tokens"), expected
        )


def test_edit_reencodes_only_nearby_text(spark):
    text = random_prose(random.Random(3), 100_000)
    edits = [(len(text) // 2, 3, "new"), (1000, 200_000, "")]
    [row] = apply_edits(
        build_trees(make_dataframe(spark, [(1, text)])),
        make_dataframe(spark, [(1, edits)], REVISIONS_SCHEMA),
    ).collect()
    assert row.n_tokens == len(reference_token_ids(edited(text, edits)))
    assert row.encoded_chars < 1000
    for sums in (row.char_sums, row.token_sums):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_handles_null_out_of_range_and_unmatched_edits(spark):
    revisions = [
        (
            1,
            [
                (None, 5, " three"),
                None,
                (-4, None, "zero "),
                (999, 1, None),
                (4, -2, "!"),
            ],
        ),
        (2, None),
        (3, [(0, 999, ""), (0, 0, "anew")]),
        (3, [(3, 1, "")]),
        (None, [(0, 0, "never")]),
        (99, [(0, 0, "unknown")]),
    ]
    trees_df = build_trees(
        make_dataframe(spark, [(doc_id, "one two") for doc_id in (1, 2, 3, 4, None)])
    )
    expected = [
        (1, "zero! one two three"),
        (3, "anew"),
        (3, "onetwo"),
        *((doc_id, "one two") for doc_id in (2, 4, None)),
    ]
    result_df = apply_edits(
        trees_df, make_dataframe(spark, revisions, REVISIONS_SCHEMA)
    ).select("doc_id", "text", "n_tokens")
    assert_same_rows(
        result_df,
        [(doc_id, text, len(reference_token_ids(text))) for doc_id, text in expected],
    )


def test_empty_input_produces_no_trees(spark):
    assert (
        apply_edits(
            build_trees(make_dataframe(spark, [])),
            make_dataframe(spark, [], REVISIONS_SCHEMA),
        ).count()
        == 0
    )
