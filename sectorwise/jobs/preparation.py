"""Jobs that clean a raw delivery, build the processed table from it, or upsert it into the register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sectorwise.operators import register, scan
from sectorwise.operators.repair import repair_records, map_lines_to_records
from sectorwise.runtime import content_id, materialize, run_concurrently
from sectorwise.sources import files
from sectorwise.sources.extracts import (
    EXTRACTS,
    IGNORED_FILE_PATTERNS,
    ORGANIZATIONS,
    Extract,
    read_delivery_folder,
)
from sectorwise.sources.keyed_table import KeyedTable
from sectorwise.sources.processed import write_processed_text
from sectorwise.sources.tables import write_output


def clean(lines: DataFrame, output_dir: str) -> DataFrame:
    """Repair malformed records, then write and return the ``records`` table.

    Also writes the records as text, one per line, to ``clean/kind=<kind>/file_name=<file>``. Reading a partition's
    part files in name order gives the original record order.
    """
    records = write_output(
        repair_records(lines).drop("invalid_lines"), output_dir, "records"
    )
    sorted_df = records.orderBy("kind", "file_name", "record_no").select(
        "kind", "file_name", "record_text"
    )
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("kind", "file_name").text(files.join_path(output_dir, "clean"))
    return records


def clean_folder(spark: SparkSession, delivery_dir: str, output_dir: str) -> DataFrame:
    """Run :func:`clean` on a folder of raw text files."""
    return clean(read_delivery_folder(spark, delivery_dir), output_dir)


def trace_record_lineage(
    spark: SparkSession,
    delivery_dir: str,
    ignore: Sequence[str] = IGNORED_FILE_PATTERNS,
) -> DataFrame:
    """Map each physical line in a folder of raw text files to its record number. Supports mixed line endings."""
    return map_lines_to_records(
        read_delivery_folder(spark, delivery_dir, ignore, universal_newlines=True)
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Repair records and parse their fields, adding a rejection reason to invalid ones."""
    return scan.check_records(repair_records(lines))


def write_quarantine(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected records to the ``quarantine`` table and return it."""
    return write_output(
        scan.get_rejected_records(validated_df), output_dir, "quarantine"
    )


def materialize_validated_records(lines: DataFrame) -> DataFrame:
    """Validate records and materialize them for reuse. Only rejected records retain ``record_text``."""
    return materialize(
        validate_records(lines).withColumn(
            "record_text", expr("nvl2(reason, record_text, NULL)")
        )
    )


def select_valid_records(validated_df: DataFrame, extract: Extract) -> DataFrame:
    return scan.get_valid_records(validated_df, extract).withColumnRenamed(
        "record_id", "row_id"
    )


def prepare(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build the table ``processed`` from the three extracts, with ``processed.tsv`` and ``quarantine`` beside it."""
    validated_df = materialize_validated_records(lines)
    processed_df = register.processed_table(
        *[select_valid_records(validated_df, extract) for extract in EXTRACTS]
    )
    output_df, _, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_output(processed_df, output_dir, "processed"),
        lambda: write_processed_text(processed_df, output_dir),
        lambda: write_quarantine(validated_df, output_dir),
    )
    return output_df


def prepare_folder(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Run :func:`prepare` on a folder of raw text files."""
    return prepare(read_delivery_folder(spark, delivery_dir), output_dir)


def get_register_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the register table that deliveries are upserted into, with columns ``oid, name, oc_id, origin``."""
    return KeyedTable(spark, files.join_path(output_dir, "register"), ["oid"])


def initialize_register(organizations: DataFrame, output_dir: str) -> None:
    """Write the latest stored row per oid as the register's first version, unless a version already exists.

    Raises ``ValueError`` if the register was initialized from different rows, because reinitializing it would lose
    the deliveries merged since.
    """
    spark = organizations.sparkSession
    metadata_path = files.join_path(output_dir, "register.json")
    table = get_register_table(spark, output_dir)
    metadata = {"rows": content_id(register.core_columns(organizations))}
    if not table.versions():
        files.write_json(spark, metadata_path, metadata)
        table.upsert(
            register.latest_per_oid(organizations).withColumn("origin", lit("stored"))
        )
    elif files.read_json(spark, metadata_path) != metadata:
        raise ValueError(
            f"the register in {output_dir} was started from other organizations; choose a new folder"
        )


def upsert_delivery(lines: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the latest delivered record per oid into the register, and return the register.

    ``origin`` records the source of each oid: 'stored', 'delivered' or 'both'.
    """
    table = get_register_table(lines.sparkSession, output_dir)
    validated_df = materialize_validated_records(lines)
    changes = (
        register.latest_per_oid(select_valid_records(validated_df, ORGANIZATIONS))
        .join(table.read().select("oid", "origin"), "oid", "left")
        .withColumn(
            "origin", expr("if(origin IN ('stored', 'both'), 'both', 'delivered')")
        )
    )
    run_concurrently(
        lines.sparkSession,
        lambda: table.upsert(changes),
        lambda: write_quarantine(validated_df, output_dir),
    )
    return table.read()
