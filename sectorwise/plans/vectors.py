"""Plans that fit vocabularies and convert names to TF-IDF vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sectorwise.functions.labels import LABELS
from sectorwise.models.level_knn import LevelModel
from sectorwise.models.name_space import TrainingNames
from sectorwise.operators.tfidf import (
    CHAR_NGRAMS,
    PHRASES,
    WORD_BIGRAMS,
    WORDS,
    TermRule,
)
from sectorwise.plans.fitting import (
    load_concept_training_names,
    read_holdout_names,
    load_level_training_names,
    fit_and_save_level_model,
)
from sectorwise.runtime import run_concurrently
from sectorwise.sources.tables import read_table


def _build_vocabulary_table(training: TrainingNames, settings: TermRule) -> DataFrame:
    return training.vocabulary(settings).table().drop("term_id")


def _compute_training_weights(training: TrainingNames, settings: TermRule) -> DataFrame:
    return training.vocabulary(settings).weights(training.rows, "combined")


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level model's word vocabulary with counts and inverse document frequencies."""
    return _build_vocabulary_table(load_level_training_names(spark, data_dir), WORDS)


def phrase_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base concept model's word n-grams (n = 1 to 3), filtered by min and max document frequency."""
    return _build_vocabulary_table(
        load_concept_training_names(spark, data_dir), PHRASES
    )


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level model's character n-grams (n = 3 to 5), which are used to match misspelled names."""
    return _build_vocabulary_table(
        load_level_training_names(spark, data_dir), CHAR_NGRAMS
    )


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized word vector of each training name, one row per weight."""
    return _compute_training_weights(
        load_level_training_names(spark, data_dir), WORDS
    ).drop("term_index")


def char_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized character n-gram vector of each training name, one row per weight."""
    return _compute_training_weights(
        load_level_training_names(spark, data_dir), CHAR_NGRAMS
    ).drop("term_index")


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed unigram and bigram weights used to train the forest models."""
    return _compute_training_weights(
        load_concept_training_names(spark, data_dir), WORD_BIGRAMS
    ).drop("term_count")


def transform_unseen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the holdout names using the word vocabulary fitted on the training names."""
    training = load_level_training_names(spark, data_dir)
    weights = training.vocabulary(WORDS).weights(
        training.with_text(read_holdout_names(spark, data_dir)), "combined"
    )
    return weights.select("row_id", "term", "weight")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each register name's distinct words and character n-grams, in total and in the level model's vocabulary."""
    training = load_level_training_names(spark, data_dir)
    df = training.with_text(
        read_table(spark, data_dir, "organizations").select("row_id", "name"), "name"
    )
    for vocabulary in run_concurrently(
        spark,
        *[partial(training.vocabulary, settings) for settings in (WORDS, CHAR_NGRAMS)],
    ):
        df = vocabulary.with_coverage(df, "combined")
    return df.drop("name", "combined")


def level_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a level model, then summarize each of its training rows."""
    model = LevelModel.load(spark, fit_and_save_level_model(spark, data_dir))
    summary_columns = []
    for stage in ("word", "char"):
        summary_columns += [
            expr(f"bigint(size({stage}_vector.terms)) AS {stage}_terms"),
            expr(
                f"aggregate({stage}_vector.weights, 0D, (sum, weight) -> sum + weight) AS {stage}_weight_sum"
            ),
        ]
    base_columns = ["row_id", "name_org", "oc_id", *LABELS, "group_key", "combined"]
    return model.training.rows.select(
        *base_columns, *summary_columns, lit(model.settings.k).alias("k")
    )
