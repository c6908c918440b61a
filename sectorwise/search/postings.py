"""Exact search over many short vectors by joining queries to stored postings, without Python UDFs.

A posting is a training row indexed under one of its terms. Each term's postings are ordered by tail norm at that term,
as in :mod:`sectorwise.search.inverted`, and split into pages that double in size. A page's maximum tail norm times the
query's is an upper bound on similarity, so a query needs only the first few pages of each of its terms. Each pair is
scored only at its rarest shared term. The join produces one row per query and page, and only the top candidates that
can still enter the query's top k are exploded into rows, so the other pairs are never sorted or shuffled.
A posting never needs the weights of its row's rarer terms, so they are stored as zeros, which compress well.

The number of postings a query needs grows with the index, but doubling it adds only one page until pages reach their
maximum size. Shuffled and sorted rows therefore scale with the number of queries rather than queries times postings.

The table is bucketed by page, so the join doesn't shuffle it and a common term is spread over many tasks. Each bucket
is sorted by term and has small row groups, so a single-name lookup skips nearly all of it. The queries for a hot bucket
are split across several tasks, so the amount each task sorts doesn't grow with the number of queries.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    octet_length,
    struct,
)

from sectorwise.functions.expressions import array_literal_sql
from sectorwise.functions.votes import DECIMALS
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import (
    COMPACT_PARQUET_OPTIONS,
    ScratchFolder,
    materialize,
    stage,
)
from sectorwise.search.inverted import SIMILARITY_THRESHOLDS, BOUND_TOLERANCE
from sectorwise.search.stored import DIRECTORY, ENTRIES, StoredIndex, select_top_matches
from sectorwise.sources import files
from sectorwise.sources.tables import read_output, write_output

# Postings are approximately ordered by binning tail norms into this many bands, which needs counts but no sort.
BANDS = 256
# Size of a term's first two pages, and how many times later pages double it. Capped because a page becomes one row.
POSTINGS_PER_PAGE = 128
PAGE_DOUBLINGS = 7
# One task sorts each bucket. Long names have many postings, each with its vector and text, so bytes are limited too.
POSTINGS_PER_BUCKET = 250_000
BYTES_PER_BUCKET = 32 * 2**20
# Approximate limit on the query and match rows sorted by one join task. Each split of a bucket adds a join to the
# plan, so splits are capped at MAX_SHARES, beyond which tasks exceed the row limit.
ROWS_PER_TASK = 250_000
MAX_SHARES = 64
# Lookups of up to this many pages use an IN filter, which lets Spark prune buckets and row groups.
MAX_NAMED_PAGES = 512

# A page ID holds the page number within its term in these low bits, and the term in the high bits.
_PAGE_BITS = 32
_POSTINGS_PER_CORE = 2048
_BYTES_PER_WEIGHT = 12
_INITIAL_RUNS = 4
_FILE_OPTIONS = {
    **COMPACT_PARQUET_OPTIONS,
    "parquet.block.size": 2**20,
    "parquet.page.row.count.limit": POSTINGS_PER_PAGE,
}


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires the catalog. Dropping the table keeps its files."""
    name = f"postings_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _page_number_sql(position: str) -> str:
    """Return SQL for the page number of the posting at ``position`` within its term. Both are zero-based."""
    units = f"(({position}) DIV {POSTINGS_PER_PAGE})"
    max_units = 2**PAGE_DOUBLINGS
    return f"if({units} = 0, 0, least(length(bin({units})), {PAGE_DOUBLINGS}) + {units} DIV {max_units})"


def _tail_norm_sql(vector: str, start: str) -> str:
    tail_weights = f"slice({vector}.weights, {start}, size({vector}.weights))"
    return f"sqrt(aggregate({tail_weights}, 0D, (total, weight) -> total + weight * weight))"


def _page_term_position_sql(vector: str) -> str:
    return f"int(array_position({vector}.terms, int(shiftright(page, {_PAGE_BITS}))))"


def _page_tail_norm(vector: str) -> Column:
    return expr(_tail_norm_sql(vector, _page_term_position_sql(vector))).alias("_tail")


def _explode_tail_norms(vectors: DataFrame, vector: str) -> DataFrame:
    """Explode each vector into one row per ``term``, with the ``tail`` norm from that term onward."""
    tail_norms = f"transform({vector}.terms, (term, place) -> struct(term, {_tail_norm_sql(vector, 'place + 1')}))"
    return vectors.selectExpr("*", f"inline({tail_norms}) AS (term, tail)")


def _dot_product_sql(vector: str) -> str:
    query_weight = "get(asked.weights, int(array_position(asked.terms, term)) - 1)"
    products = f"zip_with({vector}.terms, {vector}.weights, (term, weight) -> weight * coalesce({query_weight}, 0D))"
    return f"aggregate({products}, 0D, (total, part) -> total + part)"


def _similarity_sql(vector: str) -> str:
    return f"round({_dot_product_sql(vector)}, {DECIMALS})"


def _is_rarest_shared_term_sql(vector: str) -> str:
    return f"array_min(array_intersect(asked.terms, {vector}.terms)) = shiftright(page, {_PAGE_BITS})"


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Keep postings at the rarest term shared with the query vector ``asked``, and add their ``similarity``."""
    return pairs.filter(_is_rarest_shared_term_sql("vector")).withColumn(
        "similarity", expr(_similarity_sql("vector"))
    )


class PostingsIndex(StoredIndex):
    """Inverted index with a directory of page ranges: ``term``, ``first``, ``last``, ``longest`` (max tail norm)."""

    KIND = "postings"

    @classmethod
    def _write_tables(cls, training: DataFrame, folder: str) -> dict[str, Any]:
        spark = training.sparkSession
        band = f"greatest(floor((1 - tail) * {BANDS}), 0) AS band"
        banded = _explode_tail_norms(training, "vector").selectExpr(
            f"struct(term, {band}) AS slot", *training.columns
        )
        start = expr(
            "sum(count) OVER (PARTITION BY slot.term ORDER BY slot.band) - count"
        )
        text = concat_ws(
            "", *[name for name, dtype in training.dtypes if dtype == "string"]
        )
        size = F.sum(
            octet_length(text) + F.size("vector.terms") * _BYTES_PER_WEIGHT
        ).alias("_bytes")
        band_stats = stage(
            banded.groupBy("slot")
            .agg(count("*").alias("count"), size)
            .withColumn("start", start)
        )

        def page_id_sql(position: str) -> str:
            return f"shiftleft(bigint(slot.term), {_PAGE_BITS}) + {_page_number_sql(position)}"

        first = f"{page_id_sql('greatest(start - 1, 0)')} + int(start > 0)"
        last = page_id_sql("start + count - 1")
        ranges = band_stats.selectExpr(
            "slot.term",
            f"1 - slot.band / {BANDS} AS longest",
            f"{first} first",
            f"{last} last",
        )
        write_output(ranges.filter("first <= last"), folder, DIRECTORY)
        total, total_bytes = (
            value or 0
            for value in band_stats.agg(F.sum("count"), F.sum("_bytes")).first()
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, total // _POSTINGS_PER_CORE
        )
        buckets = max(
            math.ceil(total / POSTINGS_PER_BUCKET),
            math.ceil(total_bytes / BYTES_PER_BUCKET),
            parallelism,
            1,
        )

        page = f"{page_id_sql('start + pmod(xxhash64(row_id), count)')} AS page"
        weights = expr(
            "zip_with(vector.terms, vector.weights, (term, weight) -> if(term < slot.term, 0D, weight))"
        )
        with_offsets = skew_join(banded, band_stats, "slot", "inner")
        masked = with_offsets.withColumn(
            "vector", col("vector").withField("weights", weights)
        )
        postings = masked.selectExpr(page, *training.columns)
        writer = (
            postings.repartition(buckets, "page")
            .write.bucketBy(buckets, "page")
            .sortBy("page")
        )
        with _temporary_table(spark) as name:
            path = files.join_path(files.to_absolute_path(spark, folder), ENTRIES)
            writer.saveAsTable(name, "parquet", "overwrite", path=path, **_FILE_OPTIONS)
        return {"buckets": buckets, "columns": postings.schema.toNullable().toDDL()}

    @cached_property
    def postings(self) -> DataFrame:
        path = files.join_path(files.to_absolute_path(self.spark, self.folder), ENTRIES)
        with _temporary_table(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({self.layout["columns"]}) USING parquet
                    CLUSTERED BY (page) SORTED BY (page) INTO {self.layout["buckets"]} BUCKETS LOCATION {{path}}""",
                path=path,
            )
            return self.spark.table(name).select("*")

    @cached_property
    def _directory(self) -> DataFrame:
        return read_output(self.spark, self.folder, DIRECTORY)

    def _matches(self, queries: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Search at decreasing thresholds. Later passes don't shuffle or write queries whose top k met a threshold."""
        pending = queries.selectExpr("_query", "vector AS asked", "0D AS to_beat")
        prev_threshold = 2.0
        kth_score = expr(
            f"max(if(place = {self.quota.k}, similarity, 0D)) OVER (PARTITION BY _query)"
        )
        final_matches, partial_matches = [], None
        for threshold in (1.0, *SIMILARITY_THRESHOLDS, 0.0):
            query_pages = scratch.stage(
                self._unread_pages(
                    pending, f"greatest(to_beat, {threshold})", prev_threshold
                )
            )
            matches = self.pairs_on(query_pages, "coalesce(to_beat, 0D)")
            top_k = select_top_matches(
                matches.unionByName(partial_matches) if partial_matches else matches,
                self.quota,
            )
            if threshold:
                top_k = scratch.stage(
                    top_k.withColumn("_is_settled", kth_score >= threshold)
                )
                final_matches.append(top_k.filter("_is_settled").drop("_is_settled"))
                partial_matches = top_k.filter("NOT _is_settled").drop(
                    "_is_settled", "place"
                )
                cutoffs = top_k.filter(f"place = {self.quota.k}").selectExpr(
                    "_query", "similarity AS to_beat"
                )
                pending = pending.drop("to_beat").join(cutoffs, "_query", "left")
                pending = scratch.stage(
                    pending.filter(f"coalesce(to_beat, 0) < {threshold}")
                )
                prev_threshold = threshold
        return materialize(reduce(DataFrame.unionByName, final_matches, top_k))

    def _unread_pages(
        self, queries: DataFrame, cutoff: str, prev_threshold: float
    ) -> DataFrame:
        """Return each query's pages whose upper bound reaches ``cutoff``, excluding those read at ``prev_threshold``.

        To seed a query's cutoff, the first page of its rarest term is read in the first pass regardless of its bound,
        and the first pages of its other terms are read before the last pass.
        """
        seed_bound = f"if(term = asked.terms[0], 1D, {SIMILARITY_THRESHOLDS[-1]}D)"
        terms = _explode_tail_norms(queries, "asked").filter(
            f"greatest(tail, {seed_bound}) + {BOUND_TOLERANCE} >= {cutoff}"
        )
        bound = f"greatest(tail * longest, if(first % {2**_PAGE_BITS} = 0, {seed_bound}, 0)) + {BOUND_TOLERANCE}"
        ranges = skew_join(terms, self._directory, "term", "inner", row_id="_query")
        unread = ranges.filter(f"{bound} >= {cutoff} AND {bound} < {prev_threshold}")
        return unread.selectExpr(
            "_query", "asked", "to_beat", "explode(sequence(first, last)) AS page"
        )

    def pairs_on(self, query_pages: DataFrame, min_score: str = "0D") -> DataFrame:
        """Join staged ``_query, asked, page`` rows to each page's top postings scoring at least ``min_score``."""
        bucket_sql = f"pmod(hash(page), {self.layout['buckets']})"
        split_counts = [1] * self.layout["buckets"]
        bucket_stats = (
            query_pages.groupBy(expr(bucket_sql))
            .agg(count("*"), collect_set("page"))
            .collect()
        )
        for bucket, row_count, _ in bucket_stats:
            split_counts[bucket] = min(
                math.ceil(row_count * (1 + self.quota.k) / ROWS_PER_TASK), MAX_SHARES
            )
        split_id = expr(
            f"pmod(xxhash64(_query), {array_literal_sql(split_counts, 'int')}[{bucket_sql}])"
        )

        def join_split(split: int) -> DataFrame:
            pages = [
                page
                for bucket, _, page_ids in bucket_stats
                if split < split_counts[bucket]
                for page in page_ids
            ]
            return self._best_pairs(
                query_pages.filter(split_id == split),
                self._on_named_pages(pages),
                min_score,
            )

        return reduce(DataFrame.union, map(join_split, range(max(split_counts))))

    def _best_pairs(
        self, query_pages: DataFrame, postings: DataFrame, min_score: str
    ) -> DataFrame:
        payload_columns = self.neighbour.names[1:]
        member = struct(_page_tail_norm("vector"), "vector", *payload_columns)
        grouped_pages = postings.groupBy("page").agg(
            collect_list(member).alias("members")
        )
        fields = ", ".join(f"member.`{name}` AS `{name}`" for name in payload_columns)
        candidates = self._leading_sql(min_score)
        scored = f"transform({candidates}, member -> struct({_similarity_sql('member.vector')} AS similarity, {fields}))"
        sorted_matches = f"sort_array(filter({scored}, pair -> pair.similarity >= {min_score}), false)"
        rarer_terms = expr(
            f"slice(asked.terms, 1, greatest({_page_term_position_sql('asked')} - 1, 0)) AS _rarer"
        )
        joined = (
            query_pages.select("*", _page_tail_norm("asked"), rarer_terms)
            .hint("merge")
            .join(grouped_pages, "page")
        )
        return joined.selectExpr(
            "_query", f"inline({self._within_quota_sql(sorted_matches)})"
        )

    def _leading_sql(self, min_score: str) -> str:
        """Return SQL that prunes ``members`` to top-k candidates by dot product, to avoid sorting the others' text.

        With a per-``oid`` limit, some of the top ``k`` may be ineligible, so only ``min_score`` is used for pruning.
        """
        eligible = f"member._tail * _tail + {BOUND_TOLERANCE} >= {min_score} AND NOT arrays_overlap(_rarer, member.vector.terms)"
        products = f"transform(members, member -> if({eligible}, {_dot_product_sql('member.vector')}, -1D))"
        kth_score = f"get(sort_array(filter(products, product -> product >= {min_score}), false), {self.quota.k - 1})"
        cutoff = (
            min_score if self.quota.per_oid else f"coalesce({kth_score}, {min_score})"
        )
        candidates = f"transform(array({cutoff} - {BOUND_TOLERANCE}), bar -> filter(members, (member, at) -> products[at] >= bar))[0]"
        return f"transform(array({products}), products -> {candidates})[0]"

    def _within_quota_sql(self, sorted_matches: str) -> str:
        k, per_oid = self.quota
        if not per_oid:
            return f"slice({sorted_matches}, 1, {k})"
        in_quota = f"size(kept) < {k} AND size(filter(kept, other -> other.oid <=> pair.oid)) < {per_oid}"
        empty = f"CAST(array() AS array<{self.neighbour.simpleString()}>)"
        return f"aggregate({sorted_matches}, {empty}, (kept, pair) -> if({in_quota}, concat(kept, array(pair)), kept))"

    def on_pages(self, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Return the postings in the given inclusive page ranges, using predicate pushdown."""
        if sum(last - first + 1 for first, last in ranges) > MAX_NAMED_PAGES:
            return self.postings.filter(
                " OR ".join(
                    f"page >= {first}L AND page <= {last}L" for first, last in ranges
                )
            )
        return self._on_named_pages(
            [page for first, last in ranges for page in range(first, last + 1)]
        )

    def _on_named_pages(self, pages: Sequence[int]) -> DataFrame:
        """Filter to ``pages`` to avoid sorting the rarely read late pages of common terms, which hold most postings."""
        return self.postings.filter(
            f"page IN ({', '.join(f'{page}L' for page in pages)})" if pages else "false"
        )

    @cached_property
    def _listed_runs(self) -> pa.Table:
        """The directory, collected to the driver. It has at most ``BANDS`` rows per term, regardless of index size."""
        return self._directory.toArrow()

    def look_up(self, query: DataFrame, name: str) -> DataFrame:
        """Single-row :meth:`with_neighbours`, using a few small scans of the highest-bound pages and no shuffle."""
        [(vector,)] = query.select("vector").collect()
        if vector is None or self.quota.per_oid:
            return self.with_neighbours(query, name)
        terms = array_literal_sql(vector.terms, "int")
        weights = array_literal_sql(vector.weights, "double")
        query_vector = expr(f"struct({terms} AS terms, {weights} AS weights)")
        tail_norms = {
            term: math.hypot(*vector.weights[position:])
            for position, term in enumerate(vector.terms)
        }
        ranges = self._listed_runs.filter(
            pc.field("term").isin(pa.array(vector.terms, pa.int32()))
        ).to_pylist()
        unread = sorted(
            ranges, key=lambda entry: -tail_norms[entry["term"]] * entry["longest"]
        )

        top_k, batch_size = [], _INITIAL_RUNS
        while unread:
            ranges_by_term = {}
            for entry in unread[:batch_size]:
                ranges_by_term.setdefault(entry["term"], [entry["first"], None])[1] = (
                    entry["last"]
                )
            scored = _score_pairs(
                self.on_pages(list(ranges_by_term.values())).withColumn(
                    "asked", query_vector
                )
            )
            top_k += (
                scored.select(self.neighbour.names)
                .sort("similarity", "row_id", ascending=False)
                .take(self.quota.k)
            )
            top_k = sorted(
                top_k, key=lambda row: (row.similarity, row.row_id), reverse=True
            )[: self.quota.k]
            cutoff = (
                top_k[-1].similarity - BOUND_TOLERANCE
                if len(top_k) == self.quota.k
                else 0
            )
            unread = [
                entry
                for entry in unread[batch_size:]
                if tail_norms[entry["term"]] * entry["longest"] >= cutoff
            ]
            batch_size *= _INITIAL_RUNS
        return query.drop("vector").withColumn(
            name, self._filled(self._literal([row.asDict() for row in top_k]))
        )
