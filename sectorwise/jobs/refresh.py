"""Incrementally update the register and its processed table with each delivery."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, min_by, struct

from sectorwise.functions.labels import LABELS, LEVELS
from sectorwise.jobs.preparation import (
    select_valid_records,
    materialize_validated_records,
    write_quarantine,
)
from sectorwise.operators import register
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import content_id, run_concurrently, stage
from sectorwise.sources import files
from sectorwise.sources.commit_log import CommitLog
from sectorwise.sources.extracts import CATEGORIES, CONCEPTS, ORGANIZATIONS, Extract
from sectorwise.sources.keyed_table import KeyedTable
from sectorwise.sources.tables import read_output, write_output

VALUE_COLUMNS = ("name_org", "oc_id", *LABELS, "name_concept", "acronym", "canon_oid")


@dataclass(frozen=True)
class _StateTableSpec:
    """A state table's row filter (``counts``), key and value columns, and deduplication rule (keep first or last)."""

    extract: Extract
    counts: str
    key: tuple[str, ...]
    values: tuple[str, ...]
    last_wins: bool = False

    def reduced(self, df: DataFrame) -> DataFrame:
        dedup_expr = (max_by if self.last_wins else min_by)(
            struct(*self.values), "row_id"
        )
        return (
            df.filter(self.counts)
            .groupBy(*self.key)
            .agg(dedup_expr.alias("winner"))
            .select(*self.key, "winner.*")
        )


_STATE_TABLES = {
    "organizations": _StateTableSpec(
        ORGANIZATIONS, "oid IS NOT NULL", ("oid",), ("name", "oc_id"), last_wins=True
    ),
    "codings": _StateTableSpec(
        CATEGORIES,
        f"oid IS NOT NULL AND category_level IN {tuple(LEVELS)}",
        ("oid", "category_level"),
        ("category",),
    ),
    "concepts": _StateTableSpec(
        CONCEPTS, "oc_id IS NOT NULL", ("oc_id",), ("name", "acronym", "canon_oid")
    ),
}


def _build_processed_table(
    organizations: DataFrame, codings: DataFrame, concepts: DataFrame
) -> DataFrame:
    labels = register.pivot_codings(codings.withColumn("row_id", lit(0)))
    labeled_df = stage(
        organizations.withColumnRenamed("name", "name_org").join(labels, "oid")
    )
    concept_lookup = concepts.withColumnRenamed("name", "name_concept")
    return skew_join(labeled_df, concept_lookup, "oc_id", row_id="oid").select(
        "oid", *VALUE_COLUMNS
    )


def _compute_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return added and changed rows with their new values, and removed rows with their previous values."""
    old_df, new_df = (
        df.select("oid", struct(*VALUE_COLUMNS).alias(side))
        for df, side in ((before, "old"), (after, "new"))
    )
    change_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
    diff_df = old_df.join(new_df, "oid", "full").filter("NOT old <=> new")
    return diff_df.selectExpr("oid", change_sql, "coalesce(new, old) AS shown").select(
        "oid", "change", "shown.*"
    )


class RegisterState:
    """Versioned organizations, codings and concepts, deduplicated by key, and the processed table derived from them.

    Each delivery upserts only its changed rows into the next version of all four keyed tables. A single commit then
    publishes that version atomically, so an interrupted run leaves either the old state or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._log = CommitLog(spark, self.folder)

    def start(
        self, organizations: DataFrame, codings: DataFrame, concepts: DataFrame
    ) -> None:
        """Initialize the state if needed. Raises ``ValueError`` if it was initialized from different tables."""
        sources = zip(_STATE_TABLES.values(), (organizations, codings, concepts))
        staging_tasks = [partial(stage, spec.reduced(df)) for spec, df in sources]
        tables = dict(zip(_STATE_TABLES, run_concurrently(self.spark, *staging_tasks)))
        content_ids = run_concurrently(
            self.spark, *[partial(content_id, df) for df in tables.values()]
        )
        if not (last_commit := self._log.last()):
            self._write({**tables, "processed": _build_processed_table(**tables)}, 0)
            self._log.commit(None, origin=content_ids)
        elif last_commit["origin"] != content_ids:
            raise ValueError(
                f"the state in {self.folder} was started from other tables; choose a new folder"
            )

    def apply(self, lines: DataFrame) -> DataFrame:
        """Upsert a delivery into the state tables and return the ``changes`` table.

        ``changes`` and ``quarantine`` are written to ``deliveries/<version>``. Only organizations whose own record,
        codings or concept changed are reprocessed, so applying a delivery is idempotent.
        """
        last_commit = self._last()
        validated_df = materialize_validated_records(lines)
        old_version = last_commit["number"]
        new_version = last_commit["number"] + 1

        def compute_delta(name: str) -> DataFrame:
            spec = _STATE_TABLES[name]
            return stage(
                spec.reduced(select_valid_records(validated_df, spec.extract)).subtract(
                    self._table(name, old_version).read()
                )
            )

        deltas = dict(
            zip(
                _STATE_TABLES,
                run_concurrently(
                    self.spark,
                    *[partial(compute_delta, name) for name in _STATE_TABLES],
                ),
            )
        )
        self._write(deltas, new_version)
        organizations, codings, concepts = (
            self._table(name, new_version).read() for name in _STATE_TABLES
        )
        affected_by_concept = skew_join(
            organizations,
            deltas["concepts"].select("oc_id"),
            "oc_id",
            "left_semi",
            row_id="oid",
        )
        oid_dfs = [
            df.select("oid")
            for df in (deltas["organizations"], deltas["codings"], affected_by_concept)
        ]
        affected_oids = stage(oid_dfs[0].union(oid_dfs[1]).union(oid_dfs[2]).distinct())

        before, organizations, codings = (
            df.join(affected_oids, "oid", "left_semi")
            for df in (self.processed(), organizations, codings)
        )
        after = _build_processed_table(organizations, codings, concepts)
        changes = write_output(
            _compute_changes(before, after), self._delivery(new_version), "changes"
        )
        # Soft delete: removed rows stay in the keyed table with null labels.
        updates = changes.withColumns(
            {label: expr(f"if(change = 'removed', NULL, {label})") for label in LABELS}
        )
        run_concurrently(
            self.spark,
            lambda: self._write({"processed": updates.drop("change")}, new_version),
            lambda: write_quarantine(validated_df, self._delivery(new_version)),
        )
        self._log.commit(last_commit, origin=last_commit["origin"])
        return changes

    def table(self, name: str) -> DataFrame:
        """Read the current version of 'organizations', 'codings' or 'concepts'."""
        return self._table(name, self._last()["number"]).read()

    def processed(self) -> DataFrame:
        """Return the current organizations that have at least one label, with their concepts."""
        return self.table("processed").filter(register.HAS_A_LABEL)

    def training_rows(self) -> DataFrame:
        """Return the processed table in the training schema, using ``oid`` as the ordering key ``row_id``."""
        return self.processed().selectExpr("oid AS row_id", "*")

    def report(self) -> DataFrame:
        """Return the latest delivery's changes, plus the remaining processed rows marked as 'unchanged'."""
        changes = read_output(
            self.spark, self._delivery(self._last()["number"]), "changes"
        )
        unchanged_df = self.processed().join(changes, "oid", "left_anti")
        return changes.unionByName(unchanged_df.withColumn("change", lit("unchanged")))

    def _last(self) -> dict:
        if not (last_commit := self._log.last()):
            raise FileNotFoundError(
                f"no register state has been started in {self.folder}"
            )
        return last_commit

    def _delivery(self, version: int) -> str:
        return files.join_path(self.folder, "deliveries", str(version))

    def _table(self, name: str, as_of: int) -> KeyedTable:
        key = _STATE_TABLES[name].key if name in _STATE_TABLES else ("oid",)
        return KeyedTable(self.spark, files.join_path(self.folder, name), key, as_of)

    def _write(self, tables: dict[str, DataFrame], version: int) -> None:
        upsert_tasks = [
            partial(self._table(name, version - 1).upsert, df, version)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *upsert_tasks)
