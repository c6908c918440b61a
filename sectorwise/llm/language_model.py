"""Score text likelihood under corpus language models: context-tree weighting and a word unigram baseline.

Both models train on the rows where ``is_training`` is true, score all rows, and lowercase ASCII letters. Null text is
treated as empty, and its end-of-text token is still scored. A null ``is_training`` is treated as false, and a null
``doc_id`` is preserved. Duplicate rows each count toward training. Texts are never truncated, so each must fit in a
task's memory. Without training rows the models are uniform, and empty input returns no scores.

The texts are scanned twice regardless of how many models are used: once to count and once to score.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, log10

from sectorwise.llm.chunks import Chunk, Words
from sectorwise.llm.context_tree import (
    DEFAULT_DEPTH,
    SUPPORTED_DEPTHS,
    byte_ngrams,
    compute_ngram_costs,
)
from sectorwise.llm.item_tables import (
    ItemExtractor,
    WeightSpec,
    count_items,
    sum_weights,
)
from sectorwise.runtime import stage

_END_TOKEN = 0
# N-gram keys are never negative, so setting the sign bit lets tokens share the counts table without collisions.
_TOKEN_FLAG_BIT = np.int64(-(2**63))

_CODE_LENGTH_EXPRS = (
    f"bits * {-math.log10(2)}D AS score",
    "bits / n_grams AS bits_per_byte",
)


def _lowercase_ngrams(chunk: Chunk, depth: int) -> tuple[np.ndarray, np.ndarray]:
    return byte_ngrams(chunk.ascii_lower(), depth)


def _make_ngram_extractor(depth: int) -> ItemExtractor:
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(
            f"the depth must be from {SUPPORTED_DEPTHS[0]} to {SUPPORTED_DEPTHS[-1]} bytes"
        )
    return partial(_lowercase_ngrams, depth=depth)


def _tokenize(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(chunk.ascii_lower(), ~chunk.is_space())
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens | _TOKEN_FLAG_BIT, words.offsets + np.arange(len(words.offsets))


def _fit_context_tree(counts: DataFrame, depth: int) -> WeightSpec:
    return WeightSpec(
        _make_ngram_extractor(depth),
        "n_grams",
        stage(compute_ngram_costs(counts.filter("item >= 0"), depth)),
        ["bits"],
    )


def _fit_unigram(counts: DataFrame) -> tuple[WeightSpec, tuple[str, ...]]:
    """Fit the unigram model and return its token weights and the SQL expressions for its output columns."""
    counts = counts.filter("item < 0")
    is_known = col("learned") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("learned"), lit(0)), count_if(is_known)
    ).first()
    log_probability = log10(
        (col("learned") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    )
    weight_table = counts.withColumns(
        {"n_known": is_known.cast("double"), "base_score": log_probability}
    )
    output_exprs = (
        "n_tokens",
        "bigint(n_known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score",
    )
    return (
        WeightSpec(_tokenize, "n_tokens", weight_table, ["n_known", "base_score"]),
        output_exprs,
    )


def code_lengths(
    docs: DataFrame, is_training: Column, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return ``doc_id, text_hash, score, bits_per_byte`` per distinct row under the context-tree model.

    ``score`` is the log10 probability. Both metrics include the end-of-text token.
    """
    counts = stage(count_items(docs, [_make_ngram_extractor(depth)], is_training))
    return sum_weights(docs, _fit_context_tree(counts, depth)).selectExpr(
        "doc_id", "text_hash", *_CODE_LENGTH_EXPRS
    )


def unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return ``doc_id, text_hash, n_tokens, n_known, train_tokens`` and the log10 ``base_score`` per distinct row.

    Tokens are words split on ASCII whitespace and identified by 63-bit hashes, plus one end-of-text token. Additive
    smoothing adds 0.5 to the count of each known token and of a single out-of-vocabulary token.
    """
    unigram, output_exprs = _fit_unigram(
        stage(count_items(docs, [_tokenize], is_training))
    )
    return sum_weights(docs, unigram).selectExpr("doc_id", "text_hash", *output_exprs)


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the :func:`unigram_scores` and :func:`code_lengths` scores for every row, including duplicates."""
    counts = stage(
        count_items(docs, [_make_ngram_extractor(depth), _tokenize], is_training)
    )
    unigram, output_exprs = _fit_unigram(counts)
    weight_sums = sum_weights(docs, unigram, _fit_context_tree(counts, depth))
    exploded_sums = weight_sums.withColumn(
        "copies", expr("explode(sequence(1, copies))")
    )
    return exploded_sums.selectExpr("doc_id", *output_exprs, *_CODE_LENGTH_EXPRS)
