"""Test text statistics against a Python reference, rule extraction from trees, and the classifier on held-out labels."""

from __future__ import annotations

import math
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectorwise.llm import quality, queries
from sectorwise.llm.corpus import SCHEMAS
from sectorwise.llm.quality import RuleModel, fit_lasso_logistic, parse_tree_paths
from sectorwise.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    make_dataframe,
    make_edge_case_documents,
    physical_plan,
    random_prose,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text: str) -> tuple[float, ...]:
    def is_letter(character: str) -> bool:
        return (
            unicodedata.category(character)[0] in "LMN"
            and character not in "0123456789"
        )

    def mean(values: list) -> float:
        return sum(values) / max(len(values), 1)

    def duplicate_ratio(values: list) -> float:
        return (len(values) - len(set(values))) / max(len(values), 1)

    words = re.findall("[^ \t-\r]+", text)
    lines = re.findall("[^\n]+", text)
    non_space_chars = "".join(words)
    letter_counts = [sum(map(is_letter, word)) for word in words]
    return (
        float(len(words)),
        mean(list(map(len, words))),
        len(words) / max(len(lines), 1),
        len(words) / max(sum(word[-1] in ".!?" for word in words), 1),
        mean(list(map(is_letter, non_space_chars))),
        mean(
            [
                unicodedata.category(c) == "Lu"
                for c in filter(is_letter, non_space_chars)
            ]
        ),
        mean([c in "0123456789" for c in non_space_chars]),
        mean(
            [
                not is_letter(c) and c not in "0123456789.,;:'\"-()"
                for c in non_space_chars
            ]
        ),
        mean([0 < count <= 3 for count in letter_counts]),
        mean([count == 0 for count in letter_counts]),
        len(set(words)) / max(len(words), 1),
        max(Counter(words).values(), default=0) / max(len(words), 1),
        mean([word == prev_word for word, prev_word in zip(words, [None, *words])]),
        duplicate_ratio(list(zip(words, words[1:], words[2:]))),
        duplicate_ratio(lines),
    )


@pytest.fixture(scope="module")
def labelled():
    """Return synthetic documents and labels covering clean prose and three kinds of low-quality text."""
    rng, docs, labels = random.Random(7), [], []
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: (text.split()[0] + " ") * 50,
    ]
    for doc_id in range(400):
        text, is_good = random_prose(rng, rng.randint(20, 200)), rng.random() < 0.7
        docs.append((doc_id, text if is_good else rng.choice(corruptions)(text)))
        labels.append((doc_id, int(is_good)))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs, labels = labelled
    dirty_labels = [
        *labels[:300],
        *labels[:20],
        (None, 1),
        (350, None),
        (351, 7),
        (-1, 0),
    ]
    return RuleModel.fit(
        make_dataframe(spark, docs + docs[:5]),
        make_dataframe(spark, dirty_labels, LABELS_SCHEMA),
        max_training_rows=250,
    )


def test_statistics_match_reference(spark):
    docs = make_edge_case_documents(long_words=100_000)
    stats_df = (
        make_dataframe(spark, docs)
        .select("text", text_statistics("text").alias("of"))
        .select("text", "of.*")
    )
    assert_same_rows(
        stats_df, [(text, *reference_statistics(text or "")) for _, text in docs]
    )


def test_extracts_one_rule_per_non_root_tree_node():
    tree = """
    If (feature 0 <= 9.5)
     If (feature 0 <= 2.5E-1)
      Predict: 0.0
     Else (feature 0 > 2.5E-1)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0"""
    root_split = ("words", "<=", 9.5)
    child_split = ("words", "<=", 0.25)
    assert list(parse_tree_paths(tree)) == [
        (root_split,),
        (child_split,),
        (root_split, ("words", ">", 0.25)),
        (("words", ">", 9.5),),
    ]


def test_lasso_converges_and_zeroes_uninformative_rules():
    rng = np.random.default_rng(0)
    rule_matrix = rng.random((3000, 30)) < 0.4
    labels = (
        rng.logistic(size=3000) < 3 * rule_matrix[:, 0] - 2 * rule_matrix[:, 1] + 0.5
    ).astype(float)
    intercept, *weights = fit_lasso_logistic(rule_matrix, labels, 0.015)
    errors = 1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - labels
    gradient = errors @ rule_matrix / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1] and abs(errors.mean()) < 1e-4
    assert (
        gradient[:2] == pytest.approx([-0.015, 0.015], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.015
    )


def test_lasso_warns_when_not_converged(monkeypatch, caplog):
    rule_matrix = np.random.default_rng(1).random((200, 5)) < 0.5
    fit_lasso_logistic(rule_matrix, rule_matrix[:, 0] * 1.0, 0.01)
    assert not caplog.text
    monkeypatch.setattr(quality, "_MAX_STEPS", 2)
    fit_lasso_logistic(rule_matrix, rule_matrix[:, 0] * 1.0, 0.01)
    assert "not converged" in caplog.text


def test_filters_low_quality_documents_from_held_out_data(spark, labelled, model):
    docs, labels = labelled
    corpus_df = make_dataframe(spark, docs[300:])
    filtered_df = model.keep_good(corpus_df)
    assert (
        filtered_df.columns == corpus_df.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, is_good in labels[300:] if is_good],
    )


def test_model_round_trips_and_compiled_scores_match_rule_weights(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "rules.json"))
    assert RuleModel.load(spark, str(tmp_path / "rules.json")) == model
    corpus_df = make_dataframe(spark, make_edge_case_documents())
    expected = []
    for doc_id, stats in corpus_df.select("doc_id", text_statistics("text")).collect():
        matched_rules = [rule for rule in model.rules if rule.is_met(stats)]
        score = 1 / (
            1 + math.exp(-model.intercept - sum(rule.weight for rule in matched_rules))
        )
        expected.append((doc_id, f"{score:.9f}", int(score >= 0.3)))
    scored_rows = model.score(corpus_df).collect()
    assert_same_rows(
        [(row.doc_id, f"{row.score:.9f}", row.predicted) for row in scored_rows],
        expected,
    )


def test_scores_match_lasso_optimum_on_reference_statistics(spark, labelled):
    docs, rng = labelled[0], random.Random(3)
    labels = [(doc_id, label ^ (rng.random() < 0.1)) for doc_id, label in labelled[1]]
    fitted_model = RuleModel.fit(
        make_dataframe(spark, docs), make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    doc_stats = [dict(zip(STATISTICS, reference_statistics(text))) for _, text in docs]
    rule_matrix = np.array(
        [[rule.is_met(stats) for rule in fitted_model.rules] for stats in doc_stats]
    )
    weights = np.array([rule.weight for rule in fitted_model.rules])
    scores = 1 / (1 + np.exp(-fitted_model.intercept - rule_matrix @ weights))
    assert [
        row.score
        for row in sorted(fitted_model.score(make_dataframe(spark, docs)).collect())
    ] == pytest.approx(scores)

    errors = np.array([label for _, label in labels]) - scores
    l1_penalty = 0.1 / math.sqrt(len(docs))
    assert abs(errors.mean()) < l1_penalty / 100
    assert errors @ rule_matrix / len(docs) == pytest.approx(
        l1_penalty * np.sign(weights), rel=0.02
    )


def test_scores_are_constant_without_both_label_classes(spark, labelled):
    docs_df = make_dataframe(spark, labelled[0][:5])
    assert (
        RuleModel.fit(
            make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
        )
        .score(make_dataframe(spark, []))
        .count()
        == 0
    )
    assert {
        row.score
        for row in RuleModel.fit(docs_df, make_dataframe(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    } == {0.5}
    assert RuleModel.fit(
        docs_df, make_dataframe(spark, [(0, 1)], LABELS_SCHEMA)
    ) == RuleModel(math.log(3))


def test_held_out_labels_are_excluded_from_training(spark, labelled, tmp_path):
    docs, labels = labelled
    held_out = [
        (doc_id, is_good, 0)
        for doc_id, is_good in labels
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    make_dataframe(spark, held_out, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.fit_quality_model(
        spark, make_dataframe(spark, docs), str(tmp_path)
    ) == RuleModel(0.0)


def test_quality_query_predicts_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) and 0 < row.score < 1
        for row in scores
    )
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion[1, 1] >= 20 * confusion[1, 0]
        and confusion[0, 0] >= 2 * confusion[0, 1]
        and confusion[0, 0]
    )
