"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Each result is materialized
as Parquet before the next stage reads it, so losing an executor recomputes only part of one stage.
"""

from __future__ import annotations

import argparse
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from sectorwise.llm import decontamination, jaccard_join, packing
from sectorwise.llm.corpus import read_table
from sectorwise.llm.queries import fit_quality_model
from sectorwise.llm.tokenizer import read_definition
from sectorwise.runtime import build_session, content_id, stage
from sectorwise.sources import files

INPUTS = ("documents", "labels", "benchmark")
PROGRESS_FILE = "progress.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the rule ensemble on the labeled documents and filter out the documents it rejects.

    Null text is treated as empty, and long text is not truncated. Null ids, duplicate rows and extra columns pass
    through. Null labels are ignored, and empty input returns no rows.
    """
    return fit_quality_model(spark, docs, sf_dir).keep_good(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster, and repeated rows count as duplicates. Null ids sort last, and ties
    are broken by text hash. Long text is not truncated, extra columns are preserved, and empty input returns no rows.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item.

    Null and empty texts are kept, and long text is not truncated. Only the text is checked, even for duplicate rows
    and null ids. Extra columns are preserved. An empty benchmark drops nothing, and empty input returns no rows.
    """
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document chunk, with its token ids.

    Null or empty text yields only the EOS token, and long text is split into chunks. Duplicate rows are packed
    separately, and null ids pass through. Extra columns are dropped, and empty input returns no rows.
    """
    return packing.pieces(packing.pack_documents(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``output`` and resume after the last completed stage.

    ``progress.json`` records each completed stage's table and row count, plus hashes of the input tables and the
    tokenizer. If a hash changes, all stages are rerun. Every attempt writes a new table, so nothing is overwritten.
    """
    input_hashes = {
        name: content_id(read_table(spark, sf_dir, name)) for name in INPUTS
    }
    input_hashes["tokenizer"] = hashlib.sha256(read_definition().encode()).hexdigest()
    checkpoint = files.read_json(spark, files.join_path(output, PROGRESS_FILE)) or {}
    completed = checkpoint["stages"] if checkpoint.get("inputs") == input_hashes else {}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if name not in completed:
            table = f"{name}-{uuid.uuid4().hex[:8]}"
            stage_fn(spark, docs, sf_dir).write.parquet(files.join_path(output, table))
            completed[name] = {
                "table": table,
                "rows": spark.read.parquet(files.join_path(output, table)).count(),
            }
            files.write_json(
                spark,
                files.join_path(output, PROGRESS_FILE),
                {"inputs": input_hashes, "stages": completed},
            )
        docs = spark.read.parquet(files.join_path(output, completed[name]["table"]))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help=f"folder of <table>.parquet for {', '.join(INPUTS)}"
    )
    parser.add_argument(
        "output", help=f"folder for each stage's table and for {PROGRESS_FILE}"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args()
    run_with_checkpoints(build_session(args.master), args.tables, args.output)


if __name__ == "__main__":
    main()
