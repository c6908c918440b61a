"""Concept k-NN model: predicts a concept by nearest-neighbour vote and returns that concept's labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, desc, expr, lit, struct

from sectorwise import search
from sectorwise.functions import names
from sectorwise.functions.labels import LABELS, has_uncoded_label, is_concept_trainable
from sectorwise.functions.votes import rank_candidates_sql, vote_share_sql
from sectorwise.models.name_space import NameVectorSpace, TrainingNames
from sectorwise.operators.skew import skew_join
from sectorwise.operators.tfidf import PHRASES, WORDS, TermRule, Vocabulary
from sectorwise.runtime import materialize, run_concurrently
from sectorwise.sources import files, model_folder
from sectorwise.sources.tables import read_output, write_output

NUM_ALTERNATIVES = 3


@dataclass(frozen=True)
class ConceptSettings:
    """Concept model hyperparameters. Up to ``k`` neighbours with a similarity of at least ``threshold`` vote."""

    k: int = 3
    terms: TermRule = WORDS
    threshold: float = 0.05

    @classmethod
    def from_dict(cls, config: dict[str, Any]) -> ConceptSettings:
        return cls(**config | {"terms": TermRule(**config["terms"])})


TUNED_SETTINGS = ConceptSettings()
BASE_SETTINGS = ConceptSettings(k=7, terms=PHRASES)


def prepare_training_names(
    labeled_df: DataFrame, stop_words: Sequence[str]
) -> TrainingNames:
    """Filter a processed table to concept-trainable rows and add the text used by the concept and forest models."""
    return TrainingNames.prepare(
        labeled_df.filter(is_concept_trainable()), stop_words, names.BASIC
    )


def get_concept_labels(labeled_df: DataFrame) -> DataFrame:
    """Return each concept's first non-null label per level and its row count, excluding unnamed and uncoded rows."""
    first_labels = [
        expr(f"min_by({label}, if({label} IS NULL, NULL, row_id)) AS {label}")
        for label in LABELS
    ]
    valid_df = labeled_df.filter(
        expr("name_org IS NOT NULL AND oc_id IS NOT NULL") & ~has_uncoded_label()
    )
    return valid_df.groupBy("oc_id").agg(*first_labels, count("*").alias("row_count"))


def get_most_frequent_concept(concepts_df: DataFrame) -> DataFrame:
    """Return the most frequent concept from :func:`get_concept_labels`, the fallback for names without neighbours."""
    return concepts_df.orderBy(desc("row_count"), "oc_id").limit(1)


class ConceptModel:
    """A k-NN classifier whose three labels come from one concept. Trains only on organizations with a concept."""

    KIND = "concept_knn"

    def __init__(
        self,
        settings: ConceptSettings,
        training: TrainingNames,
        vocabulary: Vocabulary,
        fallback: dict[str, Any],
    ):
        """``training.rows`` must contain a ``vector`` column and per-concept labels in place of per-row labels."""
        vectors_df = training.rows.select(
            "row_id", "vector", "name_org", "oc_id", *LABELS
        )
        self.settings = settings
        self.training = training
        self.space = NameVectorSpace(vocabulary, vectors_df, training.size, settings.k)
        self.fallback = fallback
        self.metrics: list[dict[str, Any]] = []

    @property
    def is_trained(self) -> bool:
        return self.training.size.rows > 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        stop_words: Sequence[str],
        settings: ConceptSettings = TUNED_SETTINGS,
    ) -> ConceptModel:
        """Fit on the concept-trainable rows of a processed table."""
        return cls.from_names(prepare_training_names(df, stop_words), settings)

    @classmethod
    def from_names(
        cls, training: TrainingNames, settings: ConceptSettings
    ) -> ConceptModel:
        """Fit on prepared names. Concept labels are joined here to avoid a join at prediction time."""
        concepts_df = get_concept_labels(training.rows)
        vocabulary, fallback_rows = run_concurrently(
            concepts_df.sparkSession,
            lambda: training.vocabulary(settings.terms),
            get_most_frequent_concept(concepts_df).collect,
        )
        # Vectorize after the join to avoid shuffling and sorting the vectors.
        labeled_df = skew_join(
            training.rows.drop(*LABELS), concepts_df.drop("row_count"), "oc_id"
        )
        df = vocabulary.with_vector(labeled_df, "combined").select(
            *labeled_df.drop(*LABELS).columns, "vector", *LABELS
        )
        return cls(
            settings,
            replace(training, rows=df),
            vocabulary,
            fallback_rows[0].asDict() if fallback_rows else {},
        )

    def materialized(self) -> ConceptModel:
        """Return a copy with materialized training rows, for jobs that read them more than once."""
        training = replace(self.training, rows=materialize(self.training.rows))
        return ConceptModel(
            self.settings, training, self.space.vocabulary, self.fallback
        )

    def with_vocabulary(self, vocabulary: Vocabulary, k: int) -> ConceptModel:
        """Return a copy using ``k`` and ``vocabulary``, which must already be fitted on the same training rows."""
        vectorized_df = vocabulary.with_vector(
            self.training.rows.drop("vector"), "combined"
        )
        settings = replace(self.settings, k=k, terms=vocabulary.rule)
        return ConceptModel(
            settings,
            replace(self.training, rows=vectorized_df),
            vocabulary,
            self.fallback,
        )

    def release(self) -> None:
        """Free the index's memory and temporary files. Call only after all pending predictions are materialized."""
        self.space.release()

    def predict(self, df: DataFrame, name_col: str = "name_org") -> DataFrame:
        """Classify the names in ``name_col``, treating nulls as empty strings.

        Adds ``pred_oc_id``, ``pred_business``, ``pred_grp``, ``pred_industry``, ``confidence``, ``is_fallback``,
        the voting ``neighbours``, and ``alternatives``: the runner-up concepts with labels and ``score_share``.
        """
        return self.vote(
            self.space.with_neighbours(self.training.with_text(df, name_col)),
            df.columns,
        )

    def answer(self, name: str | None) -> dict[str, Any]:
        """Classify a single name and return the columns added by :meth:`predict` as a dict."""
        return (
            self.vote(self.space.look_up(self.training.single_text(name)), [])
            .first()
            .asDict(recursive=True)
        )

    def vote(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        label_cols: Sequence[str] = LABELS,
    ) -> DataFrame:
        """Predict the concept and its ``label_cols`` from each row's ``neighbours``, retaining ``passthrough_cols``."""
        threshold_filter_sql = f"filter(neighbours, n -> n.similarity >= double({self.settings.threshold}))"
        return (
            df.withColumn("neighbours", expr(threshold_filter_sql))
            .withColumn("concepts", _rank_concepts(label_cols))
            .withColumn(
                "winner",
                coalesce(expr("get(concepts, 0)"), self._fallback_concept(label_cols)),
            )
            .selectExpr(
                *[f"`{column}`" for column in passthrough_cols],
                *[
                    f"winner.{field} AS pred_{field}"
                    for field in ("oc_id", *label_cols)
                ],
                "winner.score_share AS confidence",
                "size(concepts) = 0 AS is_fallback",
                "neighbours",
                f"slice(concepts, 2, {NUM_ALTERNATIVES}) AS alternatives",
            )
        )

    def _fallback_concept(self, label_cols: Sequence[str]) -> Column:
        oc_id = lit(self.fallback.get("oc_id")).cast("bigint").alias("oc_id")
        label_fields = [
            lit(self.fallback.get(label)).cast("string").alias(label)
            for label in label_cols
        ]
        return struct(oc_id, *label_fields, lit(0.0).alias("score_share"))

    def save(self, folder: str, for_lookups: bool = False) -> None:
        """Save all artifacts needed for scoring, overwriting any existing concept model in ``folder``.

        The index is included if the model is too large to broadcast or ``for_lookups`` is set.
        """
        spark = self.training.rows.sparkSession
        manifest = {
            "settings": asdict(self.settings),
            "metrics": self.metrics,
            "fallback": self.fallback,
            "size": asdict(self.training.size),
            "stop_words": self.training.stop_words,
            "style": asdict(self.training.style),
            "has_index": self.space.needs_saved_index or for_lookups,
        }
        with model_folder.saving(spark, folder, self.KIND, manifest):
            df, _ = run_concurrently(
                spark,
                lambda: write_output(self.training.rows, folder, "training"),
                lambda: self.space.vocabulary.save(folder, "vocabulary"),
            )
            # Build the index from the written rows to avoid recomputing the vectors and the label join.
            saved = ConceptModel(
                self.settings,
                replace(self.training, rows=df),
                self.space.vocabulary,
                self.fallback,
            )
            saved.space.save_index(
                files.join_path(folder, "index"), manifest["has_index"]
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ConceptModel:
        manifest = model_folder.read_manifest(spark, folder, cls.KIND)
        settings = ConceptSettings.from_dict(manifest["settings"])
        df, vocabulary = run_concurrently(
            spark,
            lambda: read_output(spark, folder, "training"),
            lambda: Vocabulary.load(spark, folder, "vocabulary", settings.terms),
        )
        style = (
            names.NormalizationConfig(**manifest["style"])
            if "style" in manifest
            else names.BASIC
        )
        training = TrainingNames(
            df, search.Size(**manifest["size"]), tuple(manifest["stop_words"]), style
        )
        model = cls(settings, training, vocabulary, manifest["fallback"])
        if manifest.get("has_index"):
            model.space = replace(
                model.space, saved_index=files.join_path(folder, "index")
            )
        model.metrics = manifest["metrics"]
        return model


def _rank_concepts(label_cols: Sequence[str]) -> Column:
    """Return the neighbours' concepts by descending score, each with its ``label_cols`` and vote share."""
    neighbour_sql = (
        "get(neighbours, int(array_position(neighbours.oc_id, ranked.choice)) - 1)"
    )
    fields_sql = ", ".join(
        [
            "ranked.choice AS oc_id",
            *[f"{neighbour_sql}.{label} AS {label}" for label in label_cols],
        ]
    )
    concept_sql = f"struct({fields_sql}, {vote_share_sql('ranked.score', 'neighbours')} AS score_share)"
    return expr(
        f"transform({rank_candidates_sql('neighbours', 'oc_id')}, ranked -> {concept_sql})"
    )
