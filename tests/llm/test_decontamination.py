"""Test Smith-Waterman against the textbook recurrence and seeded search against all-pairs alignment."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectorwise.llm import decontamination, queries
from sectorwise.llm.chunks import sizes_to_offsets
from sectorwise.llm.decontamination import drop_leaks, find_leaks, smith_waterman
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    physical_plan,
    random_prose,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def best_score(passage, item) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if word == item_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def paraphrase(rng: random.Random, text: str) -> str:
    """Apply a random substitution, deletion or insertion to about 20% of the words."""
    edited_words = (
        rng.choices([word, "changed", "", f"{word} indeed"], [12, 1, 1, 1])[0]
        for word in text.split()
    )
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic documents and the benchmark items that contaminate them."""
    rng = random.Random(4)
    items = [
        (item_id, random_prose(rng, size))
        for item_id, size in enumerate((60, 45, 30, 20, 12, 5))
    ]
    first, second = items[0][1], items[1][1]
    copies = [
        *(text for _, text in items),
        *(paraphrase(rng, text) for _, text in items[:4] for _ in range(3)),
        first.upper().replace(" ", " —\n"),
        " ".join(first.split()[20:33]),
        " ".join(first.split()[20:28]),
        f"{first} {random_prose(rng, 5)} {second} {random_prose(rng, 200)} {first}",
        " ".join(rng.sample(second.split(), 45)),
        *[""] * 10,
    ]
    docs = list(
        enumerate(
            [
                *(
                    f"{random_prose(rng, 40)} {copy} {random_prose(rng, 40)}"
                    for copy in copies
                ),
                second,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs += [(None, first), docs[0], (1000, f"{random_prose(rng, 8000)} {second}")]
    return docs, [
        *items,
        items[0],
        (None, items[2][1]),
        (7, None),
        (8, ""),
        (9, "the of"),
        (10, "the of and to"),
    ]


def test_smith_waterman_matches_reference_scores_and_returns_minimal_spans():
    rng = random.Random(5)
    passages, items = (
        [rng.choices(range(4), k=rng.randint(1, max_length)) for _ in range(200)]
        for max_length in (40, 15)
    )
    sizes = np.array(list(map(len, items)))
    flat_inputs = (
        np.concatenate(passages),
        sizes_to_offsets(list(map(len, passages))),
        np.concatenate(items),
        sizes_to_offsets(sizes)[:-1],
    )
    for passage, item, (score, first, last) in zip(
        passages, items, smith_waterman(*flat_inputs, sizes).T
    ):
        assert score == best_score(passage, item)
        if score:
            assert best_score(passage[first : last + 1], item) == score
            assert (
                max(
                    best_score(passage[first + 1 : last + 1], item),
                    best_score(passage[:last], item),
                )
                < score
            )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 900])
def test_seeded_search_matches_all_pairs_alignment(
    spark, planted, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs, items = planted
    distinctive_items = [
        (item_id, words(text))
        for item_id, text in set(items)
        if item_id not in (7, 8, 9, 10)
    ]
    expected = [
        (doc_id, item_id, score, score / (2 * len(item)))
        for doc_id, text in docs
        for item_id, item in distinctive_items
        if (score := best_score(words(text), item))
        >= min(max(len(item), 16), 26, 2 * len(item))
    ]
    assert len(expected) > 25 and sum(row[3] < 0.9 for row in expected) > 10
    corpus_df = make_dataframe(spark, docs)
    benchmark_df = make_dataframe(spark, items, ITEMS_SCHEMA)
    leaks = find_leaks(corpus_df, benchmark_df).collect()
    assert_same_rows([leak[:4] for leak in leaks], expected)
    for leak in (leak for leak in leaks if leak.similarity == 1):
        assert (
            words(dict(docs)[leak.doc_id][leak.start : leak.stop])
            == dict(distinctive_items)[leak.item_id]
        )

    clean_df = drop_leaks(corpus_df, benchmark_df)
    contaminated_ids = {row[0] for row in expected}
    assert clean_df.columns == corpus_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in docs if row[0] not in contaminated_ids],
    )


def test_detects_frequently_duplicated_edited_item(spark):
    rng = random.Random(6)
    item = random_prose(rng, 50).split()
    edited = " ".join("other" if i % 5 == 4 else word for i, word in enumerate(item))
    docs = [
        (doc_id, random_prose(rng, 100) + (f" {edited}" if doc_id % 3 == 0 else ""))
        for doc_id in range(3000)
    ]
    leaks_df = find_leaks(
        make_dataframe(spark, docs),
        make_dataframe(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    )
    assert_same_rows(
        leaks_df.select("doc_id"), [(doc_id,) for doc_id in range(0, 3000, 3)]
    )


def test_empty_tables_have_no_leaks(spark, planted):
    docs, items = planted
    assert (
        find_leaks(
            make_dataframe(spark, []), make_dataframe(spark, items, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert drop_leaks(
        make_dataframe(spark, docs), make_dataframe(spark, [], ITEMS_SCHEMA)
    ).count() == len(docs)


def test_benchmark_leaks_query_matches_ngram_overlap_on_sample(spark, sample_dir):
    def read_ngrams(table: str) -> list[tuple[int, set]]:
        ids, texts = pq.read_table(f"{sample_dir}/{table}.parquet").columns[:2]
        return [
            (row_id.as_py(), set(zip(*(words(text.as_py())[i:] for i in range(10)))))
            for row_id, text in zip(ids, texts)
        ]

    items = read_ngrams("benchmark")
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    expected = [
        (doc_id, item_id)
        for doc_id, doc_ngrams in read_ngrams("documents")
        for item_id, item_ngrams in items
        if doc_ngrams & item_ngrams
    ]
    assert len(expected) > 10 and physical_plan(leaks_df).count("ArrowEvalPython") == 1
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


def test_detects_cjk_and_short_items(spark, caplog):
    rng = random.Random(7)
    question, prefix, suffix = (
        "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(36)) for _ in range(3)
    )
    items = [
        (1, question),
        (2, "Vorelwick"),
        (3, "the of"),
        (4, "?!"),
        (5, None),
        (6, prefix[:4]),
    ]
    docs = [
        question,
        prefix + question + suffix,
        f"{prefix}{question[:15]}改，{question[17:]}",
        prefix + question[:12],
    ]
    docs += [
        "VORELWICK!",
        "so, the of it",
        f"{random_prose(rng, 30)} the of Vorelwick",
        "?!",
        prefix[:4],
    ]
    leaks_df = find_leaks(
        make_dataframe(spark, enumerate(docs)),
        make_dataframe(spark, items, ITEMS_SCHEMA),
    )
    expected = [
        (0, 1, 0, 36),
        (1, 1, 36, 72),
        (2, 1, 36, 72),
        (4, 2, 0, 9),
        (5, 3, 4, 10),
        (8, 6, 0, 4),
    ]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "start", "stop"), expected)
    assert re.search(r"cannot be searched: \[(4, 5|5, 4)]", caplog.text)


def test_detects_copies_without_an_intact_trigram(spark):
    rng = random.Random(8)
    items = [words(random_prose(rng, rng.randint(30, 70))) for _ in range(40)]
    edits = [(3, "other"), (3, ""), (2, "{} other"), (2, "other")]
    copies = [
        (
            item_id,
            " ".join(
                replacement.format(word) if i % period == period - 1 else word
                for i, word in enumerate(item)
            ),
        )
        for item_id, item in enumerate(items)
        for period, replacement in edits
    ]
    copies += [
        (item_id, " ".join(rng.choice([word, word, "other"]) for word in item))
        for item_id, item in enumerate(items)
    ]
    docs = [
        f"{random_prose(rng, 20)} {copy} {random_prose(rng, 20)}" for _, copy in copies
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, (item_id, _) in enumerate(copies)
        if best_score(words(docs[doc_id]), items[item_id]) >= 26
    ]
    leaks_df = find_leaks(
        make_dataframe(spark, enumerate(docs)),
        make_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert len(expected) > 160
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)
