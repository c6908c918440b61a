"""Interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and the decision path to each node becomes a rule. Logistic regression
with a lasso penalty selects and weights a few rules, which are compiled into a single column expression. Training uses
a bounded sample of the labels; scoring is a single pass over all texts with no shuffle.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, expr, lit, xxhash64

from sectorwise.llm.corpus import select_text_columns
from sectorwise.llm.text_statistics import STATISTICS, text_statistics
from sectorwise.runtime import materialize, ensure_parallelism
from sectorwise.sources import files

log = logging.getLogger(__name__)

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

# A statistic name, an operator ('<=' or '>') and a split threshold.
Condition = tuple[str, str, float]

_MAX_STEPS = 5000
_TOLERANCE = 1e-3
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log-odds of good quality when all its conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float = 1.0

    def is_met(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.all(
            [
                (features[name] <= bound) == (op == "<=")
                for name, op, bound in self.conditions
            ],
            axis=0,
        )

    def sql(self, stats_col: str) -> str:
        predicate = " AND ".join(
            f"{stats_col}.{name} {op} {bound!r}D" for name, op, bound in self.conditions
        )
        return f"if({predicate}, {self.weight!r}D, 0D)"


def parse_tree_paths(description: str) -> Iterator[tuple[Condition, ...]]:
    """Yield the decision path to each node in a Spark ML tree debug string, dropping redundant conditions."""
    path: dict[int, Condition] = {}
    for indent, feature, op, bound in _BRANCH_PATTERN.findall(description):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = (STATISTICS[int(feature)], op, float(bound))
        tightest_bounds = {(name, op): bound for name, op, bound in path.values()}
        yield tuple(sorted((*key, bound) for key, bound in tightest_bounds.items()))


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, reg_param: float
) -> np.ndarray:
    """Return the intercept and rule weights that minimize mean log loss plus ``reg_param`` times the weights' L1 norm.

    Examples that match the same rules are aggregated, and the reduced problem is solved by accelerated proximal
    gradient descent with restarts. Rules are not standardized, so rare rules are penalized more for the same effect.
    """
    _, unique_idx, group_ids = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_index=True, return_inverse=True
    )
    group_freq = np.bincount(group_ids) / len(labels)
    positive_freq = np.bincount(group_ids, labels) / len(labels)
    means = rule_matrix.mean(axis=0)
    design_matrix = np.column_stack(
        [np.ones(len(unique_idx)), rule_matrix[unique_idx] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(design_matrix.T * group_freq @ design_matrix)[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * reg_param))

    weights = lookahead = np.zeros(len(shrinkage))
    steps_since_restart = 0
    for _ in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ lookahead / 2)) / 2
        unpenalized = (
            lookahead
            - step_size * (group_freq * probabilities - positive_freq) @ design_matrix
        )
        prev_weights = weights
        weights = unpenalized - np.clip(unpenalized, -shrinkage, shrinkage)
        if np.abs(weights - lookahead).max() <= step_size * reg_param * _TOLERANCE:
            break
        steps_since_restart = (
            0
            if (lookahead - weights) @ (weights - prev_weights) > 0
            else steps_since_restart + 1
        )
        lookahead = weights + (weights - prev_weights) * steps_since_restart / (
            steps_since_restart + 3
        )
    else:
        log.warning(
            "the lasso has not converged in %d steps, so its weights are approximate",
            _MAX_STEPS,
        )
    return np.append(weights[0] - means @ weights[1:], weights[1:])


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        trees: int = 24,
        depth: int = 4,
        penalty: float = 0.1,
        seed: int = 42,
    ) -> RuleModel:
        """Fit the model using only documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Up to ``max_training_rows`` labels are sampled by a seeded hash. The L1 regularization strength is ``penalty``
        divided by the square root of the number of examples. Other label values, null labels and null IDs are ignored,
        and rows are deduplicated. Unless both classes are present, the model has no rules and scores every text with
        the smoothed positive rate, which is 0.5 if there are no examples.
        """
        examples = _sample_training_examples(docs, labels, max_training_rows, seed)
        sample = examples.select("label", "statistics.*").toArrow()
        columns = {name: sample[name].to_numpy() for name in sample.column_names}
        n_examples = len(sample)
        n_positive = columns["label"].sum()
        intercept_only_model = cls(
            math.log((n_positive + 0.5) / (n_examples - n_positive + 0.5))
        )
        if n_positive in (0, n_examples):
            return intercept_only_model

        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
        )
        forest_model = forest.setMaxBins(64).fit(
            examples.withColumn("features", array_to_vector(array("statistics.*")))
        )
        # Deduplicate rules that match the same examples, keeping the shortest.
        paths = {}
        for path in sorted(parse_tree_paths(forest_model.toDebugString), key=len):
            paths.setdefault(Rule(path).is_met(columns).tobytes(), path)
        if not paths:
            return intercept_only_model

        rule_matrix = (
            np.frombuffer(b"".join(paths), bool).reshape(len(paths), n_examples).T
        )
        intercept, *weights = fit_lasso_logistic(
            rule_matrix, columns["label"], penalty / math.sqrt(n_examples)
        ).tolist()
        rules = [
            Rule(path, weight)
            for path, weight in zip(paths.values(), weights)
            if weight
        ]
        return cls(intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight))))

    def probability(self, stats_col: str) -> Column:
        """Compile the model into a probability expression over the struct column ``stats_col``."""
        terms = [f"{self.intercept!r}D", *(rule.sql(stats_col) for rule in self.rules)]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least ``threshold``).

        Every row is scored, including duplicates and rows with a null ID. Null text is treated as empty, texts are
        never truncated, and empty input returns no rows.
        """
        with_stats = ensure_parallelism(select_text_columns(docs)).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
        scored = with_stats.select(
            "doc_id", self.probability("statistics").alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, keeping all columns. Edge cases follow :meth:`score`."""
        stats_col = f"statistics_{uuid.uuid4().hex}"
        with_stats = ensure_parallelism(docs).withColumn(
            stats_col, text_statistics("text")
        )
        return with_stats.filter(self.probability(stats_col) >= threshold).drop(
            stats_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleModel:
        if (model_dict := files.read_json(spark, path)) is None:
            raise FileNotFoundError(f"{path} holds no complete rule model")
        rules = (
            Rule(tuple(map(tuple, rule["conditions"])), rule["weight"])
            for rule in model_dict["rules"]
        )
        return cls(model_dict["intercept"], tuple(rules))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``label, statistics``, in an order independent of partitioning."""
    sample_key = xxhash64("doc_id", lit(seed))
    non_null_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS label"
    ).dropna()
    sampled_labels = (
        non_null_labels.filter("label IN (0, 1)")
        .distinct()
        .orderBy(sample_key, "label")
        .limit(limit)
    )
    labelled_docs = ensure_parallelism(select_text_columns(docs)).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    ).distinct()
    return materialize(
        examples.orderBy(sample_key, "label", "statistics").limit(limit).drop("doc_id")
    )
