"""Test importance resampling against a pure-Python reference. The texts generated here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest

from sectorwise.llm import queries
from sectorwise.llm.corpus import read_table
from sectorwise.llm.resampling import Draw, FeatureConfig, importance_scores, resample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_edge_case_documents,
    random_prose,
)
from tests.support import assert_same_rows


def reference_scores(rows, target, features=FeatureConfig(), draw=Draw()):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, features.longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]

    corpus_counts = Counter(b for _, text in rows for b in hash_ngrams(text))
    target_counts = Counter(b for t in target for b in hash_ngrams(t))
    corpus_total = corpus_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    scored_rows = []
    for doc_id, text in rows:
        id_hash = int(
            hashlib.sha256(
                f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        log_weights = [log_ratios[b] for b in hash_ngrams(text)]
        scored_rows.append(
            [
                doc_id,
                len(tokenize(text)),
                len(log_weights),
                sum(log_weights),
                sum(log_weights) + gumbel_noise,
                None,
            ]
        )
    ranked_rows = sorted(
        (row for row in scored_rows if row[1] >= draw.least_words),
        key=lambda r: (-r[4], r[0] is None, r[0]),
    )
    for rank, row in enumerate(ranked_rows[: int(draw.share * len(ranked_rows))], 1):
        row[5] = rank
    return scored_rows


def make_target_df(spark, target):
    return make_dataframe(
        spark, [(None, text) for text in target], "item_id bigint, text string"
    )


@pytest.mark.parametrize(
    ("features", "draw", "target"),
    [
        (
            FeatureConfig(),
            Draw(),
            [*EDGE_CASE_TEXTS, random_prose(random.Random(4), 500)],
        ),
        (
            FeatureConfig(2, 70_000),
            Draw(Fraction(2, 3), 1, 7),
            ["Two words", "Two words"],
        ),
        (FeatureConfig(5, 200), Draw(Fraction(1), 0), []),
    ],
)
def test_scores_match_reference_on_edge_case_documents(spark, features, draw, target):
    rows = [
        *make_edge_case_documents(long_words=100_000),
        (5, "É" * 9000 + "_[x]`{" + "y" * 41 + "@Z:9/\x7f" + "z" * 40),
    ]
    scores_df = importance_scores(
        make_dataframe(spark, rows), make_target_df(spark, target), features, draw
    )
    assert_same_rows(scores_df, reference_scores(rows, target, features, draw))


def test_score_ties_are_broken_by_smaller_doc_id(spark):
    rows = [(doc_id, "one text for all") for doc_id in range(2000)]
    sampling_config = Draw(Fraction(1, 2), 1)
    scores = importance_scores(
        make_dataframe(spark, rows),
        make_target_df(spark, ["text"]),
        draw=sampling_config,
    ).collect()
    assert len({row.score for row in scores if row.rank}) < 1000
    assert_same_rows(scores, reference_scores(rows, ["text"], draw=sampling_config))


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(5)

    def make_target_text():
        return " ".join(
            rng.choices("tide moon ebb flood shore wave salt".split(), k=40)
        )

    docs_df = make_dataframe(
        spark,
        [
            (doc_id, make_target_text() if doc_id % 10 == 0 else random_prose(rng, 40))
            for doc_id in range(200)
        ],
    )
    sample_df = resample(
        docs_df, make_target_df(spark, [make_target_text() for _ in range(100)])
    )
    assert sample_df.columns == docs_df.columns
    assert [row.doc_id % 10 for row in sample_df.collect()] == [0] * 10


def test_empty_corpus_returns_no_rows(spark):
    assert (
        importance_scores(
            make_dataframe(spark, []), make_target_df(spark, ["text"])
        ).collect()
        == []
    )


def test_importance_sample_query_matches_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    target = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    expected = [(doc_id, *rest) for doc_id, _, *rest in reference_scores(rows, target)]
    assert_same_rows(queries.importance_sample(spark, sample_dir), expected)
