"""Ingestion queries that repair, parse, quarantine, prepare, export and upsert delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwise.jobs import preparation
from sectorwise.jobs.refresh import RegisterState
from sectorwise.operators import scan
from sectorwise.runtime import create_scratch_folder
from sectorwise.sources.extracts import (
    CATEGORIES,
    CONCEPTS,
    ORGANIZATIONS,
    Extract,
    read_line_tables,
)
from sectorwise.sources.processed import read_processed_text, write_processed_text
from sectorwise.sources.tables import read_table


def _read_validated_records(
    spark: SparkSession, data_dir: str, *extracts: Extract
) -> DataFrame:
    return preparation.validate_records(read_line_tables(spark, data_dir, *extracts))


def clean_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline records in the three extracts, write the cleaned files and return all records."""
    return preparation.clean(
        read_line_tables(spark, data_dir), create_scratch_folder(spark, "clean")
    )


def scan_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid organization records, parsed into their twelve columns."""
    return scan.get_valid_records(
        _read_validated_records(spark, data_dir, ORGANIZATIONS), ORGANIZATIONS
    )


def scan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid category records; ``record_id`` preserves the source order for deduplication."""
    return scan.get_valid_records(
        _read_validated_records(spark, data_dir, CATEGORIES), CATEGORIES
    )


def scan_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid concept records with ``record_id`` and the four columns the preparation job needs."""
    concepts = scan.get_valid_records(
        _read_validated_records(spark, data_dir, CONCEPTS), CONCEPTS
    )
    return concepts.select("record_id", "oc_id", "name", "acronym", "canon_oid")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed records and their rejection reasons to the quarantine table and return them."""
    return preparation.write_quarantine(
        _read_validated_records(spark, data_dir),
        create_scratch_folder(spark, "quarantine"),
    )


def extract_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and records per input file, including reassembled, padded, accepted and rejected records."""
    return scan.build_load_report(_read_validated_records(spark, data_dir))


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the raw lines and return the processed table."""
    return preparation.prepare(
        read_line_tables(spark, data_dir), create_scratch_folder(spark, "prepare")
    )


def processed_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labeled table as tab-separated text and read it back."""
    export_path = write_processed_text(
        read_table(spark, data_dir, "labeled_orgs"),
        create_scratch_folder(spark, "export"),
    )
    return read_processed_text(spark, export_path)


def upsert_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered organizations into the register and return one row per oid."""
    output_dir = create_scratch_folder(spark, "register")
    preparation.initialize_register(
        read_table(spark, data_dir, "organizations"), output_dir
    )
    return preparation.upsert_delivery(
        read_line_tables(spark, data_dir, ORGANIZATIONS), output_dir
    )


def refresh_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery to the stored register and return the processed table with each row's change type."""
    state = RegisterState(spark, create_scratch_folder(spark, "state"))
    state.start(
        *[
            read_table(spark, data_dir, name)
            for name in ("organizations", "org_categories", "org_concepts")
        ]
    )
    state.apply(read_line_tables(spark, data_dir))
    return state.report()
