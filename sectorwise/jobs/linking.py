"""Suggest a concept for each unlinked stored organization, based on the names that are already linked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorwise import search
from sectorwise.functions import names
from sectorwise.functions.votes import rank_candidates_sql, vote_share_sql
from sectorwise.models.concept_knn import ConceptSettings
from sectorwise.models.name_space import with_model_text
from sectorwise.operators.graphs import resolve_merges
from sectorwise.operators.register import core_columns
from sectorwise.operators.skew import skew_join
from sectorwise.operators.tfidf import with_open_vocabulary_vectors
from sectorwise.runtime import materialize, run_concurrently
from sectorwise.sources.tables import write_output


def suggest_links(
    organizations: DataFrame,
    concepts: DataFrame,
    stop_words: Sequence[str],
    output_dir: str,
    settings: ConceptSettings = ConceptSettings(),
) -> DataFrame:
    """Predict concepts by a k-nearest-neighbour vote over linked names; write and return the ``suggestions`` table.

    A name linked to a merged concept votes for the surviving concept. The vocabulary size is unbounded because rare
    terms are the most discriminative. A name without neighbours gets a null concept and a confidence of 0.
    """
    is_linked = expr("name_org IS NOT NULL AND oc_id IS NOT NULL")

    def vectorize() -> DataFrame:
        texts = materialize(
            with_model_text(
                core_columns(organizations), "name_org", stop_words, names.BASIC
            )
        )
        return materialize(
            with_open_vocabulary_vectors(
                texts, "combined", is_linked, settings.terms
            ).drop("combined")
        )

    vectors, merges = run_concurrently(
        organizations.sparkSession, vectorize, lambda: resolve_merges(concepts)
    )
    linked_df = skew_join(
        vectors.filter(is_linked), merges.select("oc_id", "final_oc_id"), "oc_id"
    )
    training_df = linked_df.selectExpr(
        "row_id", "vector", "coalesce(final_oc_id, oc_id) AS oc_id"
    )
    index = search.build_open_vocabulary_index(
        training_df, settings.k, settings.threshold
    )
    suggestions = (
        index.with_neighbours(
            vectors.filter("oc_id IS NULL").select("row_id", "oid", "vector"),
            "neighbours",
        )
        .withColumn(
            "neighbours",
            expr(
                f"filter(neighbours, n -> n.similarity >= double({settings.threshold}))"
            ),
        )
        .withColumn(
            "winner", expr(f"get({rank_candidates_sql('neighbours', 'oc_id')}, 0)")
        )
        .withColumn(
            "nearest", expr("get(filter(neighbours, n -> n.oc_id = winner.choice), 0)")
        )
        .selectExpr(
            "row_id",
            "oid",
            "winner.choice AS suggested_oc_id",
            f"{vote_share_sql('winner.score', 'neighbours')} AS confidence",
            "nearest.row_id AS match_row_id",
            "nearest.similarity",
        )
    )
    return write_output(suggestions, output_dir, "suggestions")
