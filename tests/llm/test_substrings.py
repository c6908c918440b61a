"""Test the FM-index and substring deduplication against brute-force search. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorwise.llm import corpus, queries, queries_sql, substrings
from sectorwise.llm.chunks import sizes_to_offsets
from sectorwise.llm.fm_index import FMIndex, WaveletTree
from sectorwise.operators import skew
from tests import support
from tests.llm.support import make_dataframe, make_edge_case_documents, random_prose

TEXT = st.lists(st.integers(0, 4), max_size=25)
NUMBERED_TEXTS = st.lists(st.tuples(st.integers(-3, 3), TEXT), min_size=1, max_size=6)


def flatten_texts(texts):
    symbols = np.array([symbol for _, text in texts for symbol in text], np.int64)
    return (
        symbols,
        sizes_to_offsets([len(text) for _, text in texts]),
        np.array([doc_id for doc_id, _ in texts]),
    )


@given(NUMBERED_TEXTS, NUMBERED_TEXTS)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_agree_with_brute_force(texts, patterns):
    expected = []
    for pattern_id, pattern in patterns + texts:
        earlier_texts = [bytes(text) for doc_id, text in texts if doc_id < pattern_id]
        for start in range(len(pattern)):
            prefixes = [
                bytes(pattern[start:stop])
                for stop in range(start + 1, len(pattern) + 1)
            ]
            expected.append(
                sum(
                    any(prefix in text for text in earlier_texts) for prefix in prefixes
                )
            )
    assert (
        FMIndex(*flatten_texts(texts))
        .matching_statistics(*flatten_texts(patterns + texts))
        .tolist()
        == expected
    )


def test_wavelet_tree_ranks_are_correct_and_size_is_within_entropy_bound():
    rng = np.random.default_rng(1)
    counts = 20_000 // np.arange(1, 3001)
    symbols = rng.permutation(np.repeat(np.arange(3000), counts))
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 200)
    positions = rng.integers(len(symbols) + 1, size=200)
    expected = [
        (symbols < symbol).sum() + (symbols[:pos] == symbol).sum()
        for symbol, pos in zip(query_symbols, positions)
    ]
    assert tree.sorted_places(query_symbols, positions).tolist() == expected
    entropy_bits = (counts * np.log2(len(symbols) / counts)).sum()
    assert sum(
        level.bits.words.nbytes * 8 for level in tree.levels
    ) < entropy_bits + len(symbols)


def reference_removal(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_ids, results = {}, []
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        is_removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + window])] < doc_id
            ):
                is_removed[start : start + window] = [True] * window
        removed_runs = [
            list(run)
            for removed, run in groupby(range(len(words)), is_removed.__getitem__)
            if removed
        ]
        remaining_text = " ".join(
            word for word, removed in zip(words, is_removed) if not removed
        )
        results.append(
            (
                doc_id,
                remaining_text,
                len(words),
                sum(is_removed),
                [(run[0], run[-1] + 1) for run in removed_runs],
            )
        )
    return results


def assert_removal_matches_reference(spark, rows, window):
    actual = substrings.remove_repeats(
        make_dataframe(spark, rows), window, keep_spacing=False
    ).collect()
    support.assert_same_rows(
        [(*row[:4], list(map(tuple, row.removed))) for row in actual],
        reference_removal(rows, window),
    )


def make_overlapping_documents(rng, count):
    """Generate texts that share passages of roughly the window length, with varying whitespace."""
    word_lists = [random_prose(rng, 300).split()]
    for _ in range(count):
        passages = [
            rng.choice(word_lists)[rng.randrange(60) :][
                : rng.choice([30, 49, 50, 51, 120])
            ]
            for _ in range(3)
        ]
        word_lists.append(
            [
                word
                for passage in passages
                for word in [
                    *passage,
                    *random_prose(rng, rng.choice([0, 1, 25])).split(),
                ]
            ]
        )
    return [
        "".join(word + rng.choice([" ", "\n", "\t\r "]) for word in words)
        for words in word_lists
    ]


@pytest.mark.parametrize("window", [50, 3, 1])
def test_removal_matches_reference_on_edge_case_documents(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 20_000)
    rng, rows = random.Random(2), make_edge_case_documents(long_words=100_000)
    rows += [(rng.randrange(40), text) for text in make_overlapping_documents(rng, 60)]
    rows += [
        (rng.choice([None, rng.randrange(-(10**12), 10**12), 2**63 - 1]), text)
        for _, text in rows
    ]
    assert_removal_matches_reference(spark, rows, window)


def test_skew_handling_preserves_matches_for_boilerplate_and_frequent_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "MAX_PASSAGES_PER_ANCHOR", 4)
    monkeypatch.setattr(corpus, "SIEVE_WORDS", 2)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(3)
    short_text = random_prose(rng, 45)
    long_text = random_prose(rng, 70)
    page = random_prose(rng, 200).split()

    def make_filler(num_words):
        return " ".join(rng.choices("ab", k=num_words))

    texts = [
        f"{random_prose(rng, 20)} {make_filler(4)} {rng.choice([short_text, long_text])} {make_filler(4)} {random_prose(rng, 20)}"
        for _ in range(150)
    ]
    texts += [
        " ".join([*page[:i], make_filler(1), *page[i + 1 :]])
        for i in rng.choices(range(200), k=100)
    ]
    texts += [" ".join(page)] * 100
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_removal_matches_reference(
            spark, list(zip(rng.sample(range(1000), len(texts)), texts)), 50
        )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny "), (3, "a b\n"), (4, None)]
    deduplicated_df = substrings.remove_repeats(make_dataframe(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert dict(deduplicated_df.collect()) == {
        1: "a b c",
        2: " x\n\n\ny ",
        3: "a b\n",
        4: "",
    }


def test_empty_table_returns_no_rows(spark):
    assert substrings.remove_repeats(make_dataframe(spark, [])).collect() == []


def test_repeated_passages_query_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    support.assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        connection,
        queries_sql.REPEATED_PASSAGES,
    )
