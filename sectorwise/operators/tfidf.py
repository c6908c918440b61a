"""TF-IDF: fit a vocabulary with one aggregation, then convert texts to L2-normalized vectors without a shuffle.

Spark ML's estimators are not used for fitting, because their IDF formula lacks the final ``+ 1`` and they
break ties between equally frequent terms nondeterministically.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    unwrap_udt,
)

from sectorwise.functions.expressions import array_literal_sql, is_in_sql
from sectorwise.functions.terms import ANALYZERS
from sectorwise.operators.ordering import add_global_row_number
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import materialize, stage
from sectorwise.sources import files
from sectorwise.sources.tables import write_output

_VOCABULARY_SCHEMA = "term string, term_index int, doc_freq bigint, total_count bigint, idf double, term_id int"


@dataclass(frozen=True)
class TermRule:
    """Settings for tokenization, vocabulary selection and term frequency weighting.

    ``min_df`` and ``max_df`` bound a term's document frequency: an int is a row count and a float is
    a fraction of all rows. Within the bounds, the ``max_terms`` most frequent terms are kept.
    """

    analyzer: str = "word"
    shortest: int = 1
    longest: int = 1
    min_df: int | float = 1
    max_df: int | float = 0.8
    max_terms: int = 5000
    sublinear_tf: bool = True

    def __post_init__(self):
        if self.analyzer not in ANALYZERS:
            raise ValueError(
                f"analyzer must be one of {sorted(ANALYZERS)}, not {self.analyzer!r}"
            )
        if not 1 <= self.shortest <= self.longest:
            raise ValueError(
                f"not a range of term lengths: {self.shortest} to {self.longest}"
            )

    def terms(self, text: str) -> Column:
        return ANALYZERS[self.analyzer](text, self.shortest, self.longest)

    def frequency_sql(self, count: str) -> str:
        return f"(1 + ln({count}))" if self.sublinear_tf else count

    def doc_freq_bounds(self, row_count: int) -> list[float]:
        return [
            bound * row_count if isinstance(bound, float) else bound
            for bound in (self.min_df, self.max_df)
        ]


WORDS = TermRule()
PHRASES = TermRule(longest=3, min_df=2, max_df=0.9)
WORD_BIGRAMS = TermRule(longest=2, min_df=2)
CHAR_NGRAMS = TermRule("char", 3, 5)


def count_terms(rows: DataFrame, terms: Column) -> DataFrame:
    """Compute each term's document frequency (``doc_freq``) and total occurrences (``total_count``).

    Each row emits its distinct terms followed by all its terms, so both counts come from one aggregation with a
    map-side combine, however common a term is. Supports streaming.
    """
    return (
        rows.select(terms.alias("terms"))
        .selectExpr("terms", "array_distinct(terms) AS present")
        .selectExpr(
            "size(present) AS present_count", "concat(present, terms) AS listed"
        )
        .selectExpr("present_count", "posexplode_outer(listed) AS (position, term)")
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            expr("count_if(position < present_count) AS doc_freq"),
            expr("count_if(position >= present_count) AS total_count"),
        )
    )


def _l2_normalize_sql(weights: str) -> str:
    return f"aggregate({weights}, 0D, (sum, w) -> sum + w * w, sum -> transform({weights}, w -> w / sqrt(sum)))"


def with_open_vocabulary_vectors(
    rows: DataFrame, text: str, is_training: Column, settings: TermRule
) -> DataFrame:
    """Add a TF-IDF ``vector`` over all terms within the document frequency bounds.

    ``rows`` must be materialized and have a unique ``row_id``. ``max_terms`` is not applied, so the vocabulary
    grows with the training data and is joined as a table rather than collected to the driver.
    """
    training = rows.filter(is_training)
    row_count = training.count()
    is_in_bounds = col("doc_freq").between(*settings.doc_freq_bounds(row_count))
    terms, _ = add_global_row_number(
        count_terms(training, settings.terms(text)).filter(is_in_bounds),
        ["doc_freq", "term"],
        "term_id",
    )
    idf_sql = f"ln({1 + row_count}D / (1 + doc_freq)) + 1 AS idf"
    vocabulary = stage(terms.selectExpr("term", "int(term_id) AS term_id", idf_sql))

    occurrences = rows.select("row_id", explode(settings.terms(text)).alias("term"))
    term_counts = materialize(occurrences.groupBy("row_id", "term").count())
    entries = expr(
        f"sort_array(collect_list(struct(term_id, {settings.frequency_sql('count')} * idf AS raw)))"
    )
    raw_vectors = (
        skew_join(term_counts, vocabulary, "term", "inner")
        .groupBy("row_id")
        .agg(entries.alias("_entries"))
    )
    return (
        rows.join(raw_vectors, "row_id", "left")
        .withColumn("_entries", expr("coalesce(_entries, array())"))
        .withColumn(
            "vector",
            expr(
                f"struct(_entries.term_id AS terms, {_l2_normalize_sql('_entries.raw')} AS weights)"
            ),
        )
        .drop("_entries")
    )


class Vocabulary:
    """A fitted vocabulary of at most ``max_terms`` terms, with their counts and inverse document frequencies.

    ``entries`` has two indexes: ``term_index`` in code point order, for display, and ``term_id`` by ascending
    document frequency, which vectors use because the nearest-neighbour search needs rare terms first.
    """

    def __init__(self, spark: SparkSession, settings: TermRule, entries: pa.Table):
        self.spark = spark
        self.rule = settings
        self.entries = entries.sort_by("term_id")

    @classmethod
    def fit(
        cls, rows: DataFrame, text: str, row_count: int, settings: TermRule
    ) -> Vocabulary:
        return cls.from_counts(
            count_terms(rows, settings.terms(text)), row_count, settings
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, row_count: int, settings: TermRule
    ) -> Vocabulary:
        """Build the vocabulary from the result of :func:`count_terms`, breaking ties by ascending term."""
        top_terms = (
            counts.filter(col("doc_freq").between(*settings.doc_freq_bounds(row_count)))
            .orderBy(desc("total_count"), "term")
            .limit(settings.max_terms)
            .toArrow()
            .sort_by("term")
        )
        indices = pa.array(range(len(top_terms)), pa.int32())
        idf = [
            math.log((1 + row_count) / (1 + doc_freq)) + 1
            for doc_freq in top_terms["doc_freq"].to_pylist()
        ]
        entries = top_terms.add_column(1, "term_index", indices).append_column(
            "idf", pa.array(idf, pa.float64())
        )
        return cls(
            counts.sparkSession,
            settings,
            entries.sort_by("doc_freq").append_column("term_id", indices),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, name: str, settings: TermRule
    ) -> Vocabulary:
        return cls(
            spark,
            settings,
            spark.read.schema(_VOCABULARY_SCHEMA)
            .parquet(files.join_path(folder, name))
            .toArrow(),
        )

    def save(self, folder: str, name: str) -> None:
        write_output(self.table().coalesce(1), folder, name)

    def __len__(self) -> int:
        return len(self.entries)

    @property
    def weight_count(self) -> int:
        """The total number of nonzero weights in the vectors of the training rows."""
        return sum(self.entries["doc_freq"].to_pylist())

    @property
    def idf(self) -> list[float]:
        """The inverse document frequencies, indexed by term id."""
        return self.entries["idf"].to_pylist()

    def table(self) -> DataFrame:
        return self.spark.createDataFrame(self.entries)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # CountVectorizerModel.from_vocabulary() makes one JVM call per term, so pass all terms in one call instead.
        jvm = self.spark._jvm
        terms = jvm.java.util.regex.Pattern.compile("\n").split(
            "\n".join(self.entries["term"].to_pylist())
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return vectorizer.setInputCol("_terms").setOutputCol("_known")

    def with_coverage(self, rows: DataFrame, text: str) -> DataFrame:
        """Add counts of a text's distinct terms (``<analyzer>_terms``) and in-vocabulary ones (``<analyzer>_known``)."""
        in_vocabulary_sql = is_in_sql("term", self.entries["term"].to_pylist())
        counts = {
            f"{self.rule.analyzer}_terms": expr("bigint(size(_terms))"),
            f"{self.rule.analyzer}_known": expr(
                f"bigint(size(filter(_terms, term -> {in_vocabulary_sql})))"
            ),
        }
        return (
            rows.withColumn("_terms", array_distinct(self.rule.terms(text)))
            .withColumns(counts)
            .drop("_terms")
        )

    def with_vector(
        self,
        rows: DataFrame,
        text: str,
        output_col: str = "vector",
        counts: bool = False,
    ) -> DataFrame:
        """Add the L2-normalized TF-IDF vector of ``text``: a struct of ascending ``terms`` ids and their ``weights``.

        Out-of-vocabulary terms are dropped before normalization. A null text produces a null vector.
        """
        idf_sql = array_literal_sql(self.idf, "double")
        tf_sql = self.rule.frequency_sql("count")
        tfidf_sql = f"zip_with(_known.indices, _known.values, (id, count) -> {tf_sql} * {idf_sql}[id])"
        counts_sql = (
            ", CAST(_known.values AS array<bigint>) AS counts" if counts else ""
        )
        vector_sql = f"if({text} IS NULL, NULL, struct(_known.indices AS terms, {_l2_normalize_sql('_raw')} AS weights{counts_sql}))"
        return (
            self._counter.transform(
                rows.withColumn("_terms", self.rule.terms(f"coalesce({text}, '')"))
            )
            .withColumn("_known", unwrap_udt("_known"))
            .withColumn("_raw", expr(tfidf_sql))
            .withColumn(output_col, expr(vector_sql))
            .drop("_terms", "_known", "_raw")
        )

    def weights(self, rows: DataFrame, text: str) -> DataFrame:
        """Return the vectors in long format: ``row_id, term_index, term, term_count, weight``."""
        entries_sql = "inline(arrays_zip(vector.terms, vector.counts, vector.weights)) AS (term_id, term_count, weight)"
        return (
            self.with_vector(rows, text, counts=True)
            .selectExpr("row_id", entries_sql)
            .join(broadcast(self.table()), "term_id")
            .select("row_id", "term_index", "term", "term_count", "weight")
        )
