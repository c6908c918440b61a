"""Shared query helpers for loading training names and fitting models on the labeled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwise.models import concept_knn, level_knn
from sectorwise.models.concept_knn import ConceptModel, ConceptSettings
from sectorwise.models.level_knn import LevelModel, LevelSettings
from sectorwise.models.name_space import TrainingNames
from sectorwise.runtime import create_scratch_folder
from sectorwise.sources.tables import read_holdout, read_labeled, read_stop_words


def read_holdout_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_holdout(spark, data_dir).select("row_id", "name_org")


def load_level_training_names(spark: SparkSession, data_dir: str) -> TrainingNames:
    return level_knn.training_names(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir)
    )


def load_concept_training_names(spark: SparkSession, data_dir: str) -> TrainingNames:
    return concept_knn.prepare_training_names(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir)
    )


def fit_concept_model(
    spark: SparkSession,
    data_dir: str,
    settings: ConceptSettings = concept_knn.TUNED_SETTINGS,
) -> ConceptModel:
    return ConceptModel.fit(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir), settings
    )


def fit_level_model(
    spark: SparkSession, data_dir: str, settings: LevelSettings = LevelSettings()
) -> LevelModel:
    return LevelModel.fit(
        read_labeled(spark, data_dir), read_stop_words(spark, data_dir), settings
    )


def fit_and_save_level_model(
    spark: SparkSession, data_dir: str, settings: LevelSettings = LevelSettings()
) -> str:
    """Fit the level model, save it to a scratch folder and return the folder's path."""
    model_dir = create_scratch_folder(spark, "level-model")
    fit_level_model(spark, data_dir, settings).save(model_dir)
    return model_dir
