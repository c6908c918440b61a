"""Preparation, training and scoring as a single resumable job."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sectorwise.jobs import preparation, scoring
from sectorwise.models.level_knn import LevelModel, LevelSettings
from sectorwise.runtime import content_id, run_concurrently
from sectorwise.sources import files
from sectorwise.sources.processed import read_processed
from sectorwise.sources.tables import read_output

PROGRESS_FILE = "progress.json"


def run_end_to_end(
    lines_df: DataFrame,
    requests_df: DataFrame,
    stop_words: Sequence[str],
    output_dir: str,
    settings: LevelSettings = LevelSettings(),
) -> DataFrame:
    """Prepare a delivery, fit the level model on all of it, score the requests and return the predictions.

    Each stage reads the previous stage's output. ``progress.json`` records each completed stage with a hash of its
    input rows and settings. A rerun with the same ``output_dir`` resumes from the first stage that is incomplete or
    whose hash has changed, and reruns every stage after it.
    """
    spark = lines_df.sparkSession
    model_dir = files.join_path(output_dir, "model")

    def train() -> None:
        processed_df = read_processed(spark, files.join_path(output_dir, "processed"))
        LevelModel.fit(processed_df, stop_words, settings).save(model_dir)

    delivery_hash, requests_hash = run_concurrently(
        spark, lambda: content_id(lines_df), lambda: content_id(requests_df)
    )
    stages = [
        ("prepare", delivery_hash, lambda: preparation.prepare(lines_df, output_dir)),
        ("train", repr((sorted(stop_words), settings)), train),
        (
            "score",
            requests_hash,
            lambda: scoring.score_requests(requests_df, model_dir, output_dir),
        ),
    ]
    progress_path = files.join_path(output_dir, PROGRESS_FILE)
    completed = (files.read_json(spark, progress_path) or {}).get("finished", [])
    for index, (name, inputs, run_stage) in enumerate(stages):
        entry = {"stage": name, "inputs": hashlib.sha256(inputs.encode()).hexdigest()}
        if completed[index : index + 1] != [entry]:
            completed = completed[:index]
            files.write_json(spark, progress_path, {"finished": completed})
            run_stage()
            completed.append(entry)
            files.write_json(spark, progress_path, {"finished": completed})
    return read_output(spark, output_dir, "answers")
