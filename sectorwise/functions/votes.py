"""Similarity-weighted voting over a row's nearest neighbours.

Each row stores its neighbours in a small array, nearest first, so voting needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sectorwise.functions.labels import LABELS

# Compare similarities, scores and confidences at this precision so floating-point summation order has no effect.
DECIMALS = 9


def rank_candidates_sql(neighbours: str, field: str) -> str:
    """Rank the distinct values of ``field`` as structs of ``score`` and ``choice``, highest score first.

    A candidate's score is the total similarity of its neighbours. Ties are broken by the nearest neighbour.
    """
    score = f"aggregate({neighbours}, 0D, (total, n) -> total + if(n.{field} = choice, n.similarity, 0D))"
    candidate = f"struct(round({score}, {DECIMALS}) AS score, -seen AS nearness, choice AS choice)"
    return f"sort_array(transform(array_distinct({neighbours}.{field}), (choice, seen) -> {candidate}), false)"


def vote_share_sql(score: str, neighbours: str) -> str:
    """Return ``score`` as a fraction of the total neighbour similarity, or 0 if the total is zero."""
    total = f"aggregate({neighbours}.similarity, 0D, (total, similarity) -> total + similarity)"
    return f"coalesce(try_divide({score}, round({total}, {DECIMALS})), 0D)"


def level_vote(neighbours: str) -> Column:
    """Return a struct of each level's top-voted label (``pred_*``) and their mean vote share (``confidence``)."""
    top_candidates = ", ".join(
        f"get({rank_candidates_sql(neighbours, label)}, 0) AS {label}"
        for label in LABELS
    )
    predicted_labels = ", ".join(
        f"winner.{label}.choice AS pred_{label}" for label in LABELS
    )
    mean_score = (
        f"({' + '.join(f'winner.{label}.score' for label in LABELS)}) / {len(LABELS)}"
    )
    prediction = f"struct({predicted_labels}, least({vote_share_sql(mean_score, neighbours)}, 1D) AS confidence)"
    return expr(
        f"transform(array(struct({top_candidates})), winner -> {prediction})[0]"
    )


def is_low_confidence_sql(confidence: str, min_conf: str | float) -> str:
    """True if the word stage's confidence is at most ``min_conf``, so prediction falls back to the character stage."""
    return f"round({confidence}, {DECIMALS}) <= double({min_conf})"
