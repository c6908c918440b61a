"""Level k-NN model: predicts each label level from word n-grams, with a character fallback on low confidence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when

from sectorwise import search
from sectorwise.functions import names
from sectorwise.functions.expressions import evaluate_once
from sectorwise.functions.labels import LABELS, is_trainable
from sectorwise.functions.votes import is_low_confidence_sql, level_vote
from sectorwise.models.name_space import (
    NameVectorSpace,
    TrainingNames,
    materialize_names,
)
from sectorwise.operators.ordering import add_global_row_number
from sectorwise.operators.tfidf import CHAR_NGRAMS, WORDS, TermRule, Vocabulary
from sectorwise.runtime import (
    COMPACT_PARQUET_OPTIONS,
    content_id,
    materialize,
    run_concurrently,
    stage,
)
from sectorwise.search.compact import restore_vectors, compact_vectors
from sectorwise.sources import files, model_folder
from sectorwise.sources.tables import read_output, write_output

WORD_STAGE = "word_ngram"
CHAR_STAGE = "char_ngram"


@dataclass(frozen=True)
class LevelSettings:
    """Level model hyperparameters.

    ``k`` neighbours vote. A word vote with confidence at or below ``min_conf`` falls back to the character stage.
    Disable ``exact_chars`` if the training set is too large for an exact character search.
    """

    k: int = 3
    word: TermRule = WORDS
    char: TermRule = CHAR_NGRAMS
    min_conf: float = 0.47
    exact_chars: bool = True

    @classmethod
    def from_dict(cls, config: dict[str, Any]) -> LevelSettings:
        return cls(
            **config
            | {"word": TermRule(**config["word"]), "char": TermRule(**config["char"])}
        )


TUNED_SETTINGS = LevelSettings()


def training_names(
    labeled_df: DataFrame,
    stop_words: Sequence[str],
    style: names.NormalizationConfig = names.FULL,
    *extra_cols: str,
) -> TrainingNames:
    """Filter a processed table to trainable rows and add the level model's text, retaining ``extra_cols``."""
    return TrainingNames.prepare(
        labeled_df.filter(is_trainable()), stop_words, style, *extra_cols
    )


class LevelModel:
    """A k-NN classifier that predicts the three levels separately. Also trains on organizations without a concept."""

    KIND = "level_knn"

    def __init__(
        self,
        settings: LevelSettings,
        training: TrainingNames,
        words: Vocabulary,
        chars: Vocabulary,
    ):
        """``training.rows`` must contain the ``word_vector`` and ``char_vector`` columns."""

        def build_space(
            vocabulary: Vocabulary, vector_col: str, exact: bool
        ) -> NameVectorSpace:
            vectors_df = training.rows.selectExpr(
                "row_id", f"{vector_col} AS vector", "name_org", *LABELS
            )
            return NameVectorSpace(
                vocabulary, vectors_df, training.size, settings.k, exact
            )

        self.settings = settings
        self.training = training
        self.word = build_space(words, "word_vector", exact=True)
        self.char = build_space(chars, "char_vector", exact=settings.exact_chars)
        self.metrics: list[dict[str, Any]] = []
        self.additions: list[str] = []

    @property
    def is_trained(self) -> bool:
        return self.training.size.rows > 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        stop_words: Sequence[str],
        settings: LevelSettings = TUNED_SETTINGS,
    ) -> LevelModel:
        """Fit on the trainable rows of a processed table."""
        return cls.from_names(training_names(df, stop_words), settings)

    @classmethod
    def from_names(
        cls, training: TrainingNames, settings: LevelSettings = TUNED_SETTINGS
    ) -> LevelModel:
        """Fit on names prepared with any normalization config."""
        words, chars = run_concurrently(
            training.rows.sparkSession,
            lambda: training.vocabulary(settings.word),
            lambda: training.vocabulary(settings.char),
        )
        return cls.from_vocabularies(settings, training, words, chars)

    @classmethod
    def from_vocabularies(
        cls,
        settings: LevelSettings,
        training: TrainingNames,
        words: Vocabulary,
        chars: Vocabulary,
    ) -> LevelModel:
        """Build a model from vocabularies already fitted on ``training``."""
        vectorized_df = words.with_vector(training.rows, "combined", "word_vector")
        vectorized_df = chars.with_vector(vectorized_df, "combined", "char_vector")
        return cls(settings, replace(training, rows=vectorized_df), words, chars)

    def _stored(self, persist_fn: Callable[[DataFrame], DataFrame]) -> LevelModel:
        """Return a copy backed by rows written by ``persist_fn``. Large models store compacted character vectors."""
        idf = self.char.vocabulary.idf if self.char.is_large else ()
        df = restore_vectors(
            persist_fn(compact_vectors(self.training.rows, idf, "char_vector")),
            idf,
            "char_vector",
        )
        return LevelModel(
            self.settings,
            replace(self.training, rows=df),
            self.word.vocabulary,
            self.char.vocabulary,
        )

    def materialized(self) -> LevelModel:
        """Return a copy with materialized training vectors, for jobs that both search and save them."""
        return self._stored(stage if self.char.is_large else materialize)

    def extended(self, labeled_df: DataFrame) -> LevelModel:
        """Return a model refitted on the existing training rows plus the trainable rows of ``labeled_df``.

        New rows keep their relative order and get ids above the current maximum ``row_id``, so they win ties.
        Idempotent per batch: a batch identical to one already added is skipped.
        """
        batch_df = labeled_df.filter(is_trainable()).select(
            "row_id", "name_org", "oc_id", *LABELS
        )
        if (batch_id := content_id(batch_df)) in self.additions:
            return self
        existing_df = self.training.rows.select(*batch_df.columns, "combined")
        new_df, new_row_count = add_global_row_number(batch_df, ["row_id"], "row_id")
        max_row_id = existing_df.agg(F.max("row_id")).first()[0] or 0
        if max_row_id + new_row_count >= 2**63:
            existing_df, max_row_id = add_global_row_number(
                existing_df, ["row_id"], "row_id"
            )
        new_df = self.training.with_text(
            new_df.withColumn("row_id", col("row_id") + 1 + max_row_id)
        )
        training_df, size = materialize_names(existing_df.unionByName(new_df))
        model = self.from_names(
            replace(self.training, rows=training_df, size=size), self.settings
        )
        model.additions = [*self.additions, batch_id]
        return model

    def leaving_one_out(self) -> LevelModel:
        """Return a leave-one-out copy that excludes neighbours with the same ``oid`` as the query.

        Both the training rows and the query rows must have an ``oid`` column.
        """

        def exclude_same_oid(
            space: NameVectorSpace, vector_col: str
        ) -> NameVectorSpace:
            vectors_df = self.training.rows.selectExpr(
                "row_id", f"{vector_col} AS vector", "oid", "name_org", *LABELS
            )
            return replace(space, vectors=vectors_df, other_oids=True)

        model = copy(self)
        model.word, model.char = exclude_same_oid(
            self.word, "word_vector"
        ), exclude_same_oid(self.char, "char_vector")
        return model

    def release(self) -> None:
        """Free the indexes' memory. Call only after all pending predictions are materialized."""
        self.word.release()
        self.char.release()

    def predict(self, df: DataFrame, name_col: str = "name_org") -> DataFrame:
        """Classify the names in ``name_col``, treating nulls as empty strings.

        Adds ``pred_business``, ``pred_grp``, ``pred_industry``, ``confidence``, ``model_used``, the selected
        stage's ``neighbours``, and ``word_vote``, the word stage's own prediction. The expensive character
        search runs only for names with a low-confidence word vote.
        """
        run_concurrently(
            df.sparkSession, lambda: self.word.index, lambda: self.char.index
        )
        low_conf_sql = is_low_confidence_sql(
            "word_vote.confidence", self.settings.min_conf
        )
        word_df = self.word.with_neighbours(
            self.training.with_text(df, name_col), "combined", "word_neighbours"
        )
        pred_cols = {
            "answer": when(expr(low_conf_sql), level_vote("char_neighbours")).otherwise(
                col("word_vote")
            ),
            "model_used": expr(f"if({low_conf_sql}, '{CHAR_STAGE}', '{WORD_STAGE}')"),
            "neighbours": expr(f"if({low_conf_sql}, char_neighbours, word_neighbours)"),
        }
        matched_df = self._with_char_neighbours(word_df, low_conf_sql)
        return matched_df.withColumns(pred_cols).select(
            *df.columns, "answer.*", "model_used", "neighbours", "word_vote"
        )

    def _with_char_neighbours(self, df: DataFrame, low_conf_sql: str) -> DataFrame:
        """Add ``word_vote`` and ``char_neighbours``. The latter is empty unless the row matches ``low_conf_sql``."""
        vote = level_vote("word_neighbours")
        if not isinstance(self.word.index, search.StoredIndex):
            masked_text = expr(f"if({low_conf_sql}, combined, NULL)")
            masked_df = df.withColumn("word_vote", vote).withColumn(
                "combined", masked_text
            )
            return self.char.with_neighbours(masked_df, "combined", "char_neighbours")
        # A search persists and shuffles its input. Persisted matches can be read twice, so confident rows bypass it.
        voted_df = df.withColumn("word_vote", evaluate_once(vote))
        is_low_conf = expr(f"({low_conf_sql}) IS TRUE")
        char_df = self.char.with_neighbours(
            voted_df.filter(is_low_conf), "combined", "char_neighbours"
        )
        return char_df.unionByName(
            voted_df.filter(~is_low_conf).withColumn("char_neighbours", array())
        )

    def answer(self, name: str | None) -> dict[str, Any]:
        """Classify a single name and return the columns added by :meth:`predict`, except ``word_vote``, as a dict.

        The character index is read only if the word vote has low confidence.
        """
        query_df = self.training.single_text(name)
        for space, stage_name in ((self.word, WORD_STAGE), (self.char, CHAR_STAGE)):
            voted_df = space.look_up(query_df).withColumn(
                "vote", level_vote("neighbours")
            )
            low_conf_sql = f"{is_low_confidence_sql('vote.confidence', self.settings.min_conf)} AS is_unsure"
            prediction_df = voted_df.selectExpr(
                "vote.*", f"'{stage_name}' AS model_used", "neighbours", low_conf_sql
            )
            prediction = prediction_df.first().asDict(recursive=True)
            if not prediction.pop("is_unsure"):
                break
        return prediction

    def save(self, folder: str, for_lookups: bool = False) -> None:
        """Save all artifacts needed for scoring, overwriting any existing level model in ``folder``.

        Indexes are included if the model is too large to broadcast. ``for_lookups`` always includes the word index.
        """
        has_index = {
            "word": self.word.needs_saved_index or for_lookups,
            "char": self.char.needs_saved_index,
        }
        spark = self.training.rows.sparkSession
        group_key = names.group_key(
            names.normalize_name(
                "name_org", self.training.stop_words, self.training.style
            )
        )
        manifest = {
            "settings": asdict(self.settings),
            "metrics": self.metrics,
            "size": asdict(self.training.size),
            "stop_words": self.training.stop_words,
            "style": asdict(self.training.style),
            "has_index": has_index,
            "has_compact_chars": self.char.is_large,
            "additions": self.additions,
        }

        def write_training_rows(df: DataFrame) -> DataFrame:
            return write_output(
                df.withColumn("group_key", group_key),
                folder,
                "training",
                **COMPACT_PARQUET_OPTIONS,
            )

        with model_folder.saving(spark, folder, self.KIND, manifest):
            # Build the indexes from the written vectors, which are much faster to read than to recompute.
            saved, *_ = run_concurrently(
                spark,
                lambda: self._stored(write_training_rows),
                lambda: self.word.vocabulary.save(folder, "word_vocabulary"),
                lambda: self.char.vocabulary.save(folder, "char_vocabulary"),
            )
            run_concurrently(
                spark,
                lambda: saved.word.save_index(
                    files.join_path(folder, "word_index"), has_index["word"]
                ),
                lambda: saved.char.save_index(
                    files.join_path(folder, "char_index"), has_index["char"]
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LevelModel:
        manifest = model_folder.read_manifest(spark, folder, cls.KIND)
        settings = LevelSettings.from_dict(manifest["settings"])
        df, words, chars = run_concurrently(
            spark,
            lambda: read_output(spark, folder, "training"),
            lambda: Vocabulary.load(spark, folder, "word_vocabulary", settings.word),
            lambda: Vocabulary.load(spark, folder, "char_vocabulary", settings.char),
        )
        df = restore_vectors(
            df, chars.idf if manifest.get("has_compact_chars") else (), "char_vector"
        )
        style = (
            names.NormalizationConfig(**manifest["style"])
            if "style" in manifest
            else names.FULL
        )
        training = TrainingNames(
            df, search.Size(**manifest["size"]), tuple(manifest["stop_words"]), style
        )
        model = cls(settings, training, words, chars)
        has_index = manifest.get("has_index", {})
        model.word, model.char = (
            (
                replace(space, saved_index=files.join_path(folder, f"{kind}_index"))
                if has_index.get(kind)
                else space
            )
            for kind, space in (("word", model.word), ("char", model.char))
        )
        model.metrics, model.additions = manifest["metrics"], manifest.get(
            "additions", []
        )
        return model
