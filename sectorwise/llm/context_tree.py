"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), trained on byte n-gram counts.

A byte is modeled as eight binary decisions. Each of the 255 possible decisions has a context tree, in which a node at
depth ``d`` represents the previous ``d`` bytes and counts the zeros and ones that followed them. A node's weighted
probability is the average of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities, which mixes all depths. Counts are frozen after training, so a byte's cost depends only on its n-gram:
the byte itself and its context.

The trees are split into *bands* of two depths, each stored as an n-gram table. Within a band, subtrees are independent
and have at most 65,536 n-grams regardless of context frequency, so they can be partitioned across Spark tasks.
Weighted probabilities are aggregated bottom-up from the deepest band, then the resulting mixtures are joined top-down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from sectorwise.llm.chunks import (
    Chunk,
    to_binary_array,
    find_run_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from sectorwise.llm.tasks import Columns, map_cogroups, map_groups
from sectorwise.runtime import stage

DEFAULT_DEPTH = 5
# An n-gram must fit into a 64-bit integer.
SUPPORTED_DEPTHS = range(1, 7)
GRAMS_PER_TASK = 250_000

# Never occurs in UTF-8. Used to pad the context before a text, and predicted as the end-of-text marker.
BOUNDARY_BYTE = 0xFF

# Dropping this many of an n-gram's oldest bits gives the corresponding n-gram in the parent band.
_BAND_BITS = 16
# One column per bit of an n-gram's last byte, holding its contribution to the log probability of its node's children.
_CHILD_COLUMNS = tuple(f"children_{bit_index}" for bit_index in range(8))
# A mixture stores (partial_prob, child_weight) per bit. The bit's probability is partial_prob plus child_weight times
# the probability predicted by deeper nodes.
_INITIAL_MIXTURE = np.tile([0.0, 1.0], 8).tobytes()


def byte_ngrams(chunk: Chunk, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a little-endian packed n-gram for each byte and end-of-text marker, and the offsets of each text."""
    sizes = np.diff(chunk.offsets) + 1
    padded = np.append(
        np.insert(chunk.data, np.repeat(chunk.offsets, depth), BOUNDARY_BYTE),
        np.zeros(8, np.uint8),
    )
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    ngrams = windows[
        concat_ranges(chunk.offsets[:-1] + np.arange(len(chunk)) * depth, sizes)
    ]
    return ngrams & (1 << 8 * (depth + 1)) - 1, sizes_to_offsets(sizes)


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    codes, unique_counts = pd.factorize(counts)
    return np.array([math.lgamma(count + shift) for count in unique_counts.tolist()])[
        codes
    ]


@dataclass(frozen=True)
class _Level:
    """The context-tree nodes at one depth, sorted by key.

    A key packs a leading 1, the preceding bits of the current byte, and the context bytes from newest to oldest.
    """

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def merge(
        cls, keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> tuple[_Level, np.ndarray]:
        """Aggregate each run of equal keys into a node, and return the level and each row's node index.

        The nodes are leaves if ``log_children`` is None.
        """
        run_offsets = find_run_offsets(keys)
        counts = segment_sums(counts, run_offsets)
        zeros, ones = counts.T
        log_kt = (
            _log_gamma(zeros, 0.5)
            + _log_gamma(ones, 0.5)
            - _log_gamma(zeros + ones, 1)
            - math.log(math.pi)
        )
        log_child_product = (
            log_kt
            if log_children is None
            else segment_sums(log_children, run_offsets, float)
        )
        log_sum = np.logaddexp(log_kt, log_child_product)
        kt_weight = (
            np.ones(len(counts)) if log_children is None else np.exp(log_kt - log_sum)
        )
        return cls(
            keys[run_offsets[:-1]], counts, log_sum - math.log(2), kt_weight
        ), offsets_to_segment_ids(run_offsets)

    def parents(self) -> tuple[_Level, np.ndarray]:
        return _Level.merge(self.keys >> 8, self.counts, self.log_weighted)

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, partial_prob=0.0, child_weight=1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Combine the KT estimates for ``bits`` at ``nodes`` with the mixture from their descendants."""
        estimates = (self.counts + 0.5) / (self.counts[:, :1] + self.counts[:, 1:] + 1)
        kt_weight = self.own_share[nodes]
        return (
            kt_weight * estimates[nodes, bits] + (1 - kt_weight) * partial_prob,
            (1 - kt_weight) * child_weight,
        )


def _weight_subtrees(
    rows: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """Compute weighted probabilities for complete subtrees of the band that ends at ``depth``.

    For each bit position, yields the root level, each n-gram's root index and its two mixture terms at that root.
    """
    ngrams = rows["item"].to_numpy()
    train_counts = rows["learned"].to_numpy()
    byte, context = np.divmod(ngrams, 1 << 8 * depth)
    for bit_index, child_col in enumerate(_CHILD_COLUMNS):
        keys = (byte | 256) >> bit_index + 1 << 8 * depth | context
        bits = byte >> bit_index & 1
        order = np.argsort(keys)
        nodes = np.empty(len(keys), np.int64)
        counts = np.stack([train_counts * (1 - bits), train_counts * bits], axis=1)
        log_children = (
            rows[child_col].to_numpy()[order]
            if child_col in rows.column_names
            else None
        )
        level, nodes[order] = _Level.merge(keys[order], counts[order], log_children)
        mixture = level.mix(nodes, bits)
        if depth:
            level, parent_idx = level.parents()
            nodes = parent_idx[nodes]
            mixture = level.mix(nodes, bits, *mixture)
        yield level, nodes, *mixture


def _assign_tasks(band_df: DataFrame, depth: int) -> DataFrame:
    """Add a ``task`` column that hash-partitions a materialized band by subtree."""
    num_tasks = max(
        band_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(band_df.count() / GRAMS_PER_TASK),
    )
    root_context = shiftright("item", 8).bitwiseAND((1 << 8 * depth) - 1 >> 8)
    return band_df.withColumn("task", pmod(xxhash64(root_context), num_tasks))


def _aggregate_parent_band(band_df: DataFrame, depth: int) -> DataFrame:
    """Build the parent band by truncating the n-grams and summing their counts.

    Each subtree root's log probability is stored only on its largest truncated n-gram, so it is counted once.
    """

    def aggregate_group(rows: pa.Table) -> Columns:
        parent_ngrams, parent_idx = np.unique(
            rows["item"].to_numpy() >> _BAND_BITS, return_inverse=True
        )
        sums = {
            "item": parent_ngrams,
            "learned": np.zeros(len(parent_ngrams), np.int64),
        }
        np.add.at(sums["learned"], parent_idx, rows["learned"].to_numpy())
        for child_col, (roots, nodes, _, _) in zip(
            _CHILD_COLUMNS, _weight_subtrees(rows, depth)
        ):
            max_parent_idx = np.zeros(len(roots.keys), np.int64)
            np.maximum.at(max_parent_idx, nodes, parent_idx)
            sums[child_col] = np.bincount(
                max_parent_idx, roots.log_weighted, len(parent_ngrams)
            )
        return sums

    schema = ", ".join(
        [
            "item bigint",
            "learned bigint",
            *(f"{name} double" for name in _CHILD_COLUMNS),
        ]
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("learned", *_CHILD_COLUMNS))
    return (
        map_groups(band_df, ["task"], aggregate_group, schema)
        .groupBy("item")
        .agg(*sum_exprs)
    )


def _iter_bit_mixtures(
    rows: pa.Table, parent_mixtures: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit position, yield the n-grams' mixtures, extended from the parent band down to ``depth``."""
    parent_idx = pd.Index(parent_mixtures["shorter"].to_numpy()).get_indexer(
        rows["item"].to_numpy() >> _BAND_BITS
    )
    parent_terms = (
        Chunk.of(parent_mixtures["mixture"].combine_chunks())
        .data.view(float)
        .reshape(-1, 8, 2)
        .transpose(1, 2, 0)
    )
    for (parent_prob, parent_weight), (_, _, partial_prob, child_weight) in zip(
        parent_terms, _weight_subtrees(rows, depth)
    ):
        yield parent_prob[parent_idx] + parent_weight[
            parent_idx
        ] * partial_prob, parent_weight[parent_idx] * child_weight


def _get_parent_mixtures(band_df: DataFrame, mixtures_df: DataFrame) -> DataFrame:
    """Look up the parent-band mixtures that each task needs.

    Each mixture has at most 256 subtrees below it, so the join has no hot keys.
    """
    parent_keys_df = band_df.select(
        col("task").alias("task"), shiftright("item", _BAND_BITS).alias("shorter")
    )
    return parent_keys_df.distinct().join(mixtures_df, "shorter")


def _compute_mixtures(
    band_df: DataFrame, mixtures_df: DataFrame, depth: int
) -> DataFrame:
    def mix_group(rows: pa.Table, parent_mixtures: pa.Table) -> Columns:
        terms = np.column_stack(
            [
                term
                for mixture in _iter_bit_mixtures(rows, parent_mixtures, depth)
                for term in mixture
            ]
        )
        offsets = np.arange(len(rows) + 1) * terms.shape[1]
        return {
            "shorter": rows["item"],
            "mixture": to_binary_array(terms.ravel(), offsets),
        }

    return map_cogroups(
        band_df,
        _get_parent_mixtures(band_df, mixtures_df),
        ["task"],
        mix_group,
        "shorter bigint, mixture binary",
    )


def compute_ngram_costs(counts_df: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Compute the cost in bits of each n-gram's last byte.

    Takes a materialized table of ``item, seen, learned`` and returns ``item, seen, bits``. An n-gram absent from the
    training data is scored like any other, using the contexts it shares with training n-grams.
    """
    depths = range(depth, -1, -_BAND_BITS // 8)
    bands = {depth: _assign_tasks(counts_df, depth)}
    for child_depth, parent_depth in zip(depths, depths[1:]):
        bands[parent_depth] = _assign_tasks(
            stage(_aggregate_parent_band(bands[child_depth], child_depth)), parent_depth
        )

    mixtures_df = counts_df.sparkSession.range(1).select(
        col("id").alias("shorter"), lit(_INITIAL_MIXTURE).alias("mixture")
    )
    for parent_depth in reversed(depths[1:]):
        mixtures_df = stage(
            _compute_mixtures(bands[parent_depth], mixtures_df, parent_depth)
        )

    def compute_costs(rows: pa.Table, parent_mixtures: pa.Table) -> Columns:
        bits = -sum(
            np.log2(probability)
            for probability, _ in _iter_bit_mixtures(rows, parent_mixtures, depth)
        )
        return {"item": rows["item"], "seen": rows["seen"], "bits": bits}

    leaves_df = bands[depth]
    schema = "item bigint, seen bigint, bits double"
    return map_cogroups(
        leaves_df,
        _get_parent_mixtures(leaves_df, mixtures_df),
        ["task"],
        compute_costs,
        schema,
    )
