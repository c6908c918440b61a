"""Shared base for the two indexes for large training sets, which are written once and searched from storage."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    from_json,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from sectorwise.operators.copies import join_query_results, deduplicate_queries
from sectorwise.runtime import ScratchFolder, clean_up_shuffle_files
from sectorwise.search.finder import Quota
from sectorwise.sources import files

LAYOUT_FILE = "index.json"
# Both index types write these two tables, so a new index fully overwrites an earlier one.
ENTRIES, DIRECTORY = "entries", "directory"


def select_top_matches(matches: DataFrame, quota: Quota) -> DataFrame:
    """Return each query's top matches, ranked in ``place``. Input must be distinct. Spark limits map-side first."""

    def keep_top_n(df: DataFrame, limit: int, *group_keys: str) -> DataFrame:
        window = Window.partitionBy("_query", *group_keys).orderBy(
            desc("similarity"), desc("row_id")
        )
        return df.withColumn("place", row_number().over(window)).filter(
            f"place <= {limit}"
        )

    return keep_top_n(
        keep_top_n(matches, quota.per_oid, "oid") if quota.per_oid else matches, quota.k
    )


class StoredIndex(ABC):
    """An exact index stored in a folder. Queries read only the parts they need, and training rows are not shuffled."""

    KIND: str
    # Scratch folder of a temporary index built for this run only.
    scratch: ScratchFolder | None = None

    def __init__(self, spark: SparkSession, folder: str, layout: dict[str, Any]):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.quota = Quota(*layout["quota"])
        self.neighbour = StructType.fromDDL(layout["neighbour"])

    @classmethod
    def write(
        cls, training: DataFrame, quota: Quota, folder: str, **options: Any
    ) -> StoredIndex:
        """Index stored training rows, overwriting any index in ``folder``. ``options`` depend on the index type."""
        spark = training.sparkSession
        unmatched = training.selectExpr("0D AS similarity", "*").drop("vector")
        padding = (
            select_top_matches(unmatched.withColumn("_query", lit("")), quota)
            .orderBy("place")
            .select(unmatched.columns)
        )
        layout = {
            "kind": cls.KIND,
            "quota": quota,
            "neighbour": unmatched.schema.simpleString(),
            "fill": [row.asDict() for row in padding.collect()],
            **cls._write_tables(
                training.filter("size(vector.terms) > 0"), folder, **options
            ),
        }
        files.write_json(spark, files.join_path(folder, LAYOUT_FILE), layout)
        clean_up_shuffle_files(spark, folder)
        return cls(spark, folder, layout)

    @classmethod
    @abstractmethod
    def _write_tables(cls, training: DataFrame, folder: str) -> dict[str, Any]:
        """Write the index tables for rows with non-empty vectors, and return the metadata needed to read them."""

    @abstractmethod
    def _matches(self, queries: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return one row per distinct query vector and neighbour that shares a term with it, within the quota.

        ``queries`` and all other ``scratch`` files are deleted afterwards, so the result must not depend on them.
        """

    def release(self) -> None:
        """Delete the files of a temporary index. Stored indexes hold nothing in memory."""
        if self.scratch:
            self.scratch.remove()

    def with_neighbours(self, queries: DataFrame, name: str) -> DataFrame:
        scratch = ScratchFolder(self.spark, "search")
        try:
            query_rows, distinct = deduplicate_queries(queries, scratch.stage)
            matches = self._matches(distinct, scratch)
        finally:
            scratch.remove()
        ranked = sort_array(
            collect_list(
                struct("place", struct(*self.neighbour.names).alias("neighbour"))
            )
        )
        neighbours = matches.groupBy("_query").agg(ranked["neighbour"].alias(name))
        joined = join_query_results(
            query_rows.withColumn("_is_asked", col("_query").isNotNull()), neighbours
        )
        padded = when(
            col("_is_asked"), self._filled(coalesce(name, array()))
        ).otherwise(array())
        return joined.withColumn(name, padded).drop("_is_asked")

    def _literal(self, neighbours: list[dict[str, Any]]) -> Column:
        return from_json(lit(json.dumps(neighbours)), ArrayType(self.neighbour))

    def _filled(self, matches: Column) -> Column:
        """Pad a short neighbour list with zero-similarity rows. It already holds every match the quota allows."""
        padding = self._literal(self.layout["fill"])
        unmatched = F.filter(
            padding,
            lambda neighbour: ~array_contains(matches["row_id"], neighbour["row_id"]),
        )
        eligible = combined = concat(matches, unmatched)
        if self.quota.per_oid:

            def is_within_quota(neighbour: Column, position: Column) -> Column:
                preceding_oids = F.slice(combined["oid"], 1, position)
                return (
                    size(F.filter(preceding_oids, lambda oid: oid == neighbour["oid"]))
                    < self.quota.per_oid
                )

            eligible = F.filter(combined, is_within_quota)
        return F.slice(eligible, 1, self.quota.k)
