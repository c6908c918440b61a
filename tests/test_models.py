"""Model decision rules and persistence, tested on a small set of synthetic names."""

from __future__ import annotations

import pytest

from sectorwise import search
from sectorwise.models.concept_knn import ConceptModel, ConceptSettings
from sectorwise.models.level_knn import LevelModel, LevelSettings
from sectorwise.operators.tfidf import Vocabulary
from sectorwise.search import routed
from tests.support import assert_same_rows

LABELED_SCHEMA = "row_id bigint, name_org string, oc_id bigint, business string, grp string, industry string"
LABELED_ROWS = [
    (1, "Corvane Dairy", 30, "dairy", "farm", "livestock"),
    (2, "Corvane Creamery", 30, "cream", "farm", "livestock"),
    (3, "Brannock Savings", 20, "bank", "money", "lending"),
    (4, "Brannock Loans", 20, "bank", "money", "lending"),
    (5, "Twin", 40, "first", "one", "uno"),
    (6, "Twin", 50, "second", "two", "due"),
]


@pytest.fixture(scope="module")
def labeled(spark):
    return spark.createDataFrame(LABELED_ROWS, LABELED_SCHEMA)


def collect_predictions(spark, model, *names):
    query_df = spark.createDataFrame(
        list(enumerate(names)), "position int, name_org string"
    )
    return model.predict(query_df).orderBy("position").collect()


def test_level_model_tie_breaking_neighbour_padding_and_char_fallback(spark, labeled):
    model = LevelModel.fit(labeled, [], LevelSettings(k=2, min_conf=0.5))
    exact, misspelt, tied, unknown = collect_predictions(
        spark, model, "BRANNOCK savings", "Brannok Savigs", "Twin", None
    )

    assert (exact.pred_business, exact.confidence, exact.model_used) == (
        "bank",
        1.0,
        "word_ngram",
    )
    assert (
        misspelt.pred_business,
        misspelt.model_used,
        misspelt.word_vote.confidence,
    ) == ("bank", "char_ngram", 0)
    assert (tied.pred_business, tied.confidence, tied.model_used) == (
        "second",
        0.5,
        "char_ngram",
    )
    assert [(n.row_id, n.similarity) for n in unknown.neighbours] == [
        (6, 0),
        (5, 0),
    ] and unknown.confidence == 0


def test_level_model_supports_approximate_char_search(spark, labeled):
    model = LevelModel.fit(labeled, [], LevelSettings(exact_chars=False))
    confident, misspelt = collect_predictions(spark, model, "Dairy", "Brannok Savigs")
    assert (confident.model_used, misspelt.model_used, misspelt.pred_business) == (
        "word_ngram",
        "char_ngram",
        "bank",
    )


def test_concept_model_predicts_concept_labels_or_falls_back_to_most_frequent_concept(
    spark, labeled
):
    creamery, tied, unknown = collect_predictions(
        spark, ConceptModel.fit(labeled, []), "Creamery", "Twin", "Zzyzx"
    )

    assert (creamery.pred_oc_id, creamery.pred_business, creamery.confidence) == (
        30,
        "dairy",
        1.0,
    )
    assert tied.pred_oc_id == 50 and [tuple(alt) for alt in tied.alternatives] == [
        (40, "first", "one", "uno", 0.5)
    ]
    assert (
        unknown.pred_oc_id,
        unknown.confidence,
        unknown.is_fallback,
        unknown.neighbours,
    ) == (20, 0, True, [])


def test_concept_model_ignores_neighbours_below_its_threshold(spark, labeled):
    [prediction] = collect_predictions(
        spark, ConceptModel.fit(labeled, [], ConceptSettings(threshold=0.9)), "Creamery"
    )
    assert prediction.is_fallback


def make_duplicate_names_df(spark):
    rows = (
        [("Twin Mill", "a")] * 160
        + [("Twin Mill", "b")] * 40
        + [("Corvane Works", "a")] * 800
    )
    return spark.createDataFrame(
        [(n, name, 1, label, label, label) for n, (name, label) in enumerate(rows)],
        LABELED_SCHEMA,
    )


@pytest.mark.parametrize("model_type", [LevelModel, ConceptModel])
def test_large_model_queries_saved_index_without_reading_training_table(
    spark, labeled, tmp_path, monkeypatch, model_type
):
    expected = model_type.fit(labeled, []).predict(labeled).collect()
    with monkeypatch.context() as patch:
        patch.setattr(search, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(routed, "SHARD_ROWS", 2)
        model_type.fit(labeled, []).save(str(tmp_path))
        patch.setattr(search, "exact_index", None)
        loaded = model_type.load(spark, str(tmp_path))
        for part in tmp_path.glob("training/part-*"):
            part.write_bytes(b"a search that reads the training table fails")
        assert sorted(loaded.predict(labeled).collect()) == sorted(expected)

    model_type.fit(labeled, []).save(str(tmp_path))
    assert not list(tmp_path.glob("*index/entries/**/*.parquet"))


@pytest.mark.parametrize("model_type", [LevelModel, ConceptModel])
def test_model_without_training_rows_warns_and_predicts_null(
    spark, labeled, tmp_path, caplog, model_type
):
    model_type.fit(labeled.filter("row_id < 0"), []).save(str(tmp_path))
    [prediction] = collect_predictions(
        spark, model_type.load(spark, str(tmp_path)), "Dairy"
    )
    assert prediction.pred_business is None
    assert "no usable training rows" in caplog.text


def test_save_fully_overwrites_model_and_partial_save_is_not_loadable(
    spark, labeled, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "new" / "model")
    original_model = LevelModel.fit(labeled, ["twin"])
    original_model.metrics = [{"accuracy": 1.0}]
    original_model.save(model_dir)
    LevelModel.fit(labeled.filter("row_id IN (1, 5)"), [], LevelSettings(k=1)).save(
        model_dir
    )

    loaded = LevelModel.load(spark, model_dir)
    assert (loaded.settings, loaded.metrics, loaded.training.stop_words) == (
        LevelSettings(k=1),
        [],
        (),
    )
    terms = loaded.word.vocabulary.entries["term"].to_pylist()
    assert sorted(terms) == ["corvane", "dairy", "industry_technology", "twin"]
    assert loaded.training.rows.count() == 2

    with pytest.raises(ValueError, match="holds a level_knn model"):
        ConceptModel.load(spark, model_dir)
    with pytest.raises(ValueError, match="holds a level_knn model"):
        ConceptModel.fit(labeled, []).save(model_dir)

    def fail_save(*_):
        raise OSError("stopped")

    monkeypatch.setattr(Vocabulary, "save", fail_save)
    with pytest.raises(OSError, match="stopped"):
        original_model.save(model_dir)
    with pytest.raises(FileNotFoundError):
        LevelModel.load(spark, model_dir)


def test_level_model_indexes_are_built_from_saved_training_files(
    labeled, tmp_path, monkeypatch
):
    input_files = []
    monkeypatch.setattr(search, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        search, "save_index", lambda df, *_: input_files.append(df.inputFiles())
    )
    LevelModel.fit(labeled, []).save(str(tmp_path))
    saved_files = sorted(part.as_uri() for part in tmp_path.glob("training/part-*"))
    assert saved_files and list(map(sorted, input_files)) == [saved_files, saved_files]
