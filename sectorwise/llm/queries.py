"""Predefined queries that run the corpus operators on a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2

from sectorwise.llm import (
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    packing,
    resampling,
    substrings,
    token_shards,
    warc,
)
from sectorwise.llm.corpus import assign_fold, read_table
from sectorwise.llm.quality import RuleModel
from sectorwise.runtime import create_scratch_folder

# Folds held out from training the quality model and the language model.
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's payload size, digest and revisit target."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark, "warc")
    )
    records = warc.read_archives(archives).filter(
        "record_type IN ('response', 'revisit')"
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    return warc.resolve_revisits(
        records.select(*columns, "record_id", "refers_to_record")
    ).select(*columns, "refers_to")


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards and read them back, returning each one's offset, length and checksum."""
    folder = create_scratch_folder(spark, "token-shards")
    token_shards.write_shards(read_table(spark, data_dir, "documents"), folder)
    documents = token_shards.read_documents(spark, folder)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning each span's source, position and checksum."""
    return packing.pieces(
        packing.pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a verbatim or edited benchmark item, with the item, alignment score and position."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their most restrictive kind and the supporting sentence IDs."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def fit_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> RuleModel:
    """Fit the rule ensemble on the stored labels, excluding the test fold."""
    return RuleModel.fit(
        docs,
        read_table(spark, data_dir, "labels").filter(
            assign_fold() != QUALITY_TEST_FOLD
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, prediction at threshold 0.3, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_quality_model(spark, docs, data_dir).score(docs)
    return scores.select(
        "doc_id",
        (assign_fold() == QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and unigram models trained on four folds."""
    held_out = assign_fold() == LANGUAGE_TEST_FOLD
    scores = language_model.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, returning word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 5% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resampling.importance_scores(docs, target).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
