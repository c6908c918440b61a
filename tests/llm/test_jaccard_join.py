"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectorwise.llm import chosen_path, corpus, exact_links, queries
from sectorwise.llm.chosen_path import Target
from sectorwise.llm.jaccard_join import drop_near_duplicates, similarity_classes
from sectorwise.llm.shingles import compute_minhashes
from sectorwise.runtime import stage
from tests.llm.support import make_dataframe, make_edge_case_documents, random_prose
from tests.support import assert_same_rows


def brute_force_pairs(docs: list[tuple]) -> list[tuple]:
    tokenized = [re.findall("[^ \t-\r]+", (text or "").lower()) for _, text in docs]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    adjacency = []
    for shingles in shingle_sets:
        overlaps = Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        )
        adjacency.append(
            {
                other
                for other, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[other]) - n)
            }
        )

    expected = []
    for (doc_id, _), neighbors in zip(docs, adjacency):
        component, frontier = set(), neighbors
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[row] for row in frontier)) - component
        ids = [docs[row][0] for row in component if docs[row][0] is not None]
        expected.append(
            (doc_id, min(ids, default=None), len(component), len(neighbors) - 1)
        )
    return expected


def mutate_words(rng: random.Random, text: str, num_words: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_words):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic near-duplicates: a dense cluster with outliers, a chain, pairs at and below the threshold, and templated pages."""
    rng = random.Random(9)
    cluster_text = random_prose(rng, 150)
    template = random_prose(rng, 60)
    long_text = random_prose(rng, 100_000)
    chain = [random_prose(rng, 200)]
    for _ in range(12):
        chain.append(mutate_words(rng, chain[-1], 3))
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(
            mutate_words(rng, cluster_text, rng.choice([0, 1, 1, 1, 2, 3, 4]))
            for _ in range(120)
        ),
        *(f"{template} {random_prose(rng, 60)}" for _ in range(120)),
        *chain,
        *(" ".join(unique_words[:size]) for size in (104, 84, 67)),
        long_text,
        mutate_words(rng, long_text, 500),
        long_text[:100_000] + random_prose(rng, 30_000),
        cluster_text.upper().replace(" ", "\n "),
    ]
    return [
        *make_edge_case_documents(ordinary=5),
        *enumerate(texts, 1),
        (None, cluster_text),
        (1, texts[0]),
    ]


def test_pairs_at_threshold_meet_target_recall():
    rng = np.random.default_rng(0)
    num_pairs = 3000
    target = Target(recall=0.9)
    depth = 3
    shingles = rng.integers(0, 2**63, (num_pairs, 100), np.uint64)
    minhashes = compute_minhashes(
        [subset for row in shingles for subset in (row[:90], row[10:])]
    )
    num_runs = target.runs(depth)
    rows = np.repeat(np.arange(2 * num_pairs), num_runs)
    paths = rows // 2 * num_runs + np.tile(np.arange(num_runs), 2 * num_pairs)
    for _ in range(depth):
        paths, rows = target.children(paths, rows, minhashes)
    candidate_pairs = {
        pair
        for (pair, _), count in Counter(zip(rows // 2, paths)).items()
        if count == 2
    }
    similar_pairs = np.flatnonzero(
        (minhashes[::2] == minhashes[1::2]).sum(axis=1) >= target.agreeing_tokens()
    )
    assert 0.9 <= len(candidate_pairs.intersection(similar_pairs)) / num_pairs < 0.98
    assert num_runs < Target().runs(depth) < Target().runs(2 * depth)


def test_classes_and_link_counts_match_brute_force(spark, planted):
    expected = brute_force_pairs(planted)
    assert len({row[3] for row in expected}) > 10
    assert_same_rows(similarity_classes(make_dataframe(spark, planted)), expected)


def test_deep_splits_and_small_blocks_do_not_affect_results(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(chosen_path, "BUCKET_LIMIT", 25)
    monkeypatch.setattr(chosen_path, "FIRST_SPLITS", 1)
    monkeypatch.setattr(exact_links, "BLOCK_ROWS", 10)
    monkeypatch.setattr(corpus, "SIEVE_WORDS", 1)
    assert_same_rows(
        similarity_classes(make_dataframe(spark, planted)), brute_force_pairs(planted)
    )


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "intersections", None)
    rng = random.Random(10)
    text = random_prose(rng, 200)
    rows = [(0, node, 2, 0.02, mutate_words(rng, text, 1)) for node in range(500)]
    members_df = stage(
        spark.createDataFrame(
            rows, "group bigint, node bigint, copies bigint, share double, text string"
        )
    )
    assert_same_rows(
        exact_links.find_exact_links(members_df, 5, 0.8),
        [(node, 0, 998) for node in range(500)],
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "BLOCK_ROWS", 20)
    rng = random.Random(11)
    tile_row_counts = []
    original_fringe_tiles = exact_links._fringe_tiles

    def fringe_tiles_spy(df):
        tile_row_counts.append(original_fringe_tiles(df).count())
        return original_fringe_tiles(df)

    monkeypatch.setattr(exact_links, "_fringe_tiles", fringe_tiles_spy)
    template = random_prose(rng, 200)
    for num_pages in (100, 400):
        pages = [f"{template} {random_prose(rng, 40)}" for _ in range(num_pages)]
        docs = list(
            enumerate(
                [*pages, template, mutate_words(rng, pages[0], 2), pages[1][:-40]]
            )
        )
        assert_same_rows(
            similarity_classes(make_dataframe(spark, docs)), brute_force_pairs(docs)
        )
    assert (
        tile_row_counts[1] < 5 * tile_row_counts[0] and tile_row_counts[1] < 1.5 * 400
    )


def test_deduplication_keeps_one_row_per_class(spark, planted):
    docs_df = make_dataframe(spark, planted)
    deduplicated_df = drop_near_duplicates(docs_df)
    row_counts_by_class = Counter(row[1:3] for row in brute_force_pairs(planted))
    expected = [
        (class_id,)
        for (class_id, size), num_rows in row_counts_by_class.items()
        for _ in range(num_rows // size)
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_dataframe(spark, [])).count() == 0


def test_near_duplicate_query_matches_brute_force_on_sample(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir), brute_force_pairs(docs)
    )
