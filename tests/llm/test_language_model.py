"""Test context-tree weighting against its recursive definition and the unigram model against Python and SQL references."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from sectorwise.llm import item_tables, queries, queries_sql
from sectorwise.llm.language_model import code_lengths, score_documents, unigram_scores
from tests.llm.support import make_dataframe, make_edge_case_documents, random_prose
from tests.support import assert_matches_sql, assert_same_rows

DOCUMENTS = make_edge_case_documents(ordinary=3, long_words=100)


class SequentialTree:
    """Reference implementation of context-tree weighting that updates block probabilities one bit at a time."""

    def __init__(self, depth: int):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def log10_probability(self, text: str | None, learn: bool) -> float:
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        total = 0.0
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            total += sum(
                self._bit(bits[:n], data[i - self.depth : i], int(bits[n]), learn)
                for n in range(8)
            )
        return total / math.log(10)

    def _bit(self, bit_prefix: str, context: bytes, bit: int, learn: bool) -> float:
        delta = 0.0
        for start in range(self.depth + 1):
            counts, log_estimate, log_children, log_weighted = self.nodes[
                bit_prefix, context[start:]
            ]
            log_estimate = log_estimate + math.log(
                (counts[bit] + 0.5) / (sum(counts) + 1)
            )
            log_children = log_children + delta
            delta = (
                np.logaddexp(log_estimate, log_children) - math.log(2)
                if start
                else log_estimate
            ) - log_weighted
            if learn:
                counts = (counts[0] + 1 - bit, counts[1] + bit)
                self.nodes[bit_prefix, context[start:]] = (
                    counts,
                    log_estimate,
                    log_children,
                    log_weighted + delta,
                )
        return delta


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


@pytest.mark.parametrize(
    "depth, broadcast_items", [(5, item_tables.MAX_BROADCAST_ITEMS), (2, 20), (6, 500)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, monkeypatch, depth, broadcast_items
):
    monkeypatch.setattr(item_tables, "MAX_BROADCAST_ITEMS", broadcast_items)
    monkeypatch.setattr(item_tables, "_TALLY_ITEMS", broadcast_items)
    training_texts = [
        text for doc_id, text in DOCUMENTS if doc_id is not None and doc_id % 3
    ]
    tree = SequentialTree(depth)
    counts = Counter(token for text in training_texts for token in tokens(text))
    for text in training_texts:
        tree.log10_probability(text, learn=True)

    expected = []
    for doc_id, text in DOCUMENTS:
        token_counts, ctw_score = [
            counts[token] for token in tokens(text)
        ], tree.log10_probability(text, learn=False)
        unigram_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        bits_per_byte = -ctw_score / math.log10(2) / (len((text or "").encode()) + 1)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                unigram_score,
                float(ctw_score),
                float(bits_per_byte),
            )
        )
    assert_same_rows(
        score_documents(
            make_dataframe(spark, DOCUMENTS), col("doc_id") % 3 != 0, depth
        ),
        expected,
    )


def test_combined_scoring_scans_input_twice_and_matches_individual_models(spark):
    docs_df = make_dataframe(spark, DOCUMENTS).select("doc_id", "text").distinct()
    is_training = col("doc_id") % 3 != 0
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    combined_scores = score_documents(
        docs_df.mapInArrow(count_rows, docs_df.schema), is_training, depth=1
    ).collect()
    assert rows_read.value == 2 * len(set(DOCUMENTS))
    assert_same_rows(
        unigram_scores(docs_df, is_training).drop("text_hash"),
        [row[:5] for row in combined_scores],
    )
    assert_same_rows(
        code_lengths(docs_df, is_training, 1).drop("text_hash"),
        [(row[0], *row[5:]) for row in combined_scores],
    )


def test_unseen_prose_of_any_length_compresses_better_than_shuffled_text(spark):
    rng = random.Random(8)
    short_text = random_prose(rng, 300)
    long_text = random_prose(rng, 200_000)
    docs = [
        (-1, short_text),
        (-2, long_text),
        (-3, "".join(rng.sample(short_text, len(short_text)))),
        (0, random_prose(rng, 20_000)),
    ]
    bits_per_byte = dict(
        code_lengths(make_dataframe(spark, docs), col("doc_id") == 0)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert (
        bits_per_byte[-1] == pytest.approx(bits_per_byte[-2], rel=0.1)
        and bits_per_byte[-2] < 2
        and bits_per_byte[-3] > 5
    )


def test_untrained_models_are_uniform_and_empty_input_returns_no_scores(spark):
    untrained_df = score_documents(
        make_dataframe(spark, [(1, "ab c"), (2, None)]), lit(False)
    )
    byte_log_prob = math.log10(1 / 256)
    assert_same_rows(
        untrained_df,
        [
            (1, 3, 0, 0, 0.0, 5 * byte_log_prob, 8.0),
            (2, 1, 0, 0, 0.0, byte_log_prob, 8.0),
        ],
    )
    assert score_documents(make_dataframe(spark, []), lit(True)).count() == 0


def test_rejects_context_depth_above_maximum(spark):
    with pytest.raises(ValueError, match="from 1 to 6"):
        code_lengths(make_dataframe(spark, []), lit(True), depth=7)


def test_language_model_query_matches_unigram_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    connection.register(
        "folds",
        pa.table(
            {
                "doc_id": ids,
                "held_out": [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in ids],
            }
        ),
    )
    scores_df = queries.language_model_scores(spark, sample_dir).filter(
        "score < 0 AND bits_per_byte < 8"
    )
    assert_matches_sql(
        scores_df.drop("score", "bits_per_byte"), connection, queries_sql.UNIGRAM_SCORES
    )
