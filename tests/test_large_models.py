"""Storage, shuffle and cleanup behaviour of models that are too large to broadcast, using synthetic data."""

from __future__ import annotations

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectorwise import runtime, search
from sectorwise.models import name_space
from sectorwise.models.concept_knn import ConceptModel
from sectorwise.models.level_knn import CHAR_STAGE, LevelModel, training_names
from sectorwise.operators import splits
from sectorwise.search import clusters, compact, matrices, shard
from sectorwise.search.finder import Quota
from tests.support import settings
from tests.test_models import LABELED_SCHEMA
from tests.test_search import name_like_vectors, with_row_ids
from tests.test_search_costs import collect_neighbours, measure_shuffles
from tests.test_stored_search import vectors


@pytest.fixture(scope="module")
def labeled(spark):
    rng = np.random.default_rng(1)
    syllables = [
        prefix + suffix
        for prefix in ("k", "br", "v", "th", "m")
        for suffix in ("ol", "an", "ev", "ur", "i")
    ]
    words = list(map("".join, rng.choice(syllables, (60, 3))))
    rows = [
        (
            n,
            " ".join(rng.choice(words, 3)),
            n % 500,
            f"b{n % 7}",
            f"g{n % 2}",
            f"i{n % 3}",
        )
        for n in range(2000)
    ]
    return runtime.materialize(spark.createDataFrame(rows, LABELED_SCHEMA))


@pytest.fixture
def nothing_fits(monkeypatch):
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)


def stored_bytes(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def test_large_model_vectors_round_trip_in_under_half_the_storage(
    spark, labeled, tmp_path, monkeypatch
):
    model = LevelModel.fit(labeled, [])
    model.save(str(tmp_path / "small"))
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    model.save(str(tmp_path / "large"))
    assert stored_bytes(tmp_path / "large/training") < 0.5 * stored_bytes(
        tmp_path / "small/training"
    )

    loaded = (
        LevelModel.load(spark, str(tmp_path / size)) for size in ("small", "large")
    )
    small, large = (
        saved_model.training.rows.sort("row_id").toArrow() for saved_model in loaded
    )
    assert large.schema == small.schema and large.drop_columns(
        "char_vector"
    ) == small.drop_columns("char_vector")
    expected, actual = (
        matrices.entries(table["char_vector"]) for table in (small, large)
    )
    assert np.array_equal(actual[1:3], expected[1:3]) and np.allclose(
        actual.weights, expected.weights, 2e-15, 0
    )


def test_staging_deletes_upstream_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MIN_BYTES_TO_FREE_SHUFFLES", 0, raising=False)
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    staged_df = runtime.stage(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files and staged_df.count() == 1000


def indexes_left_after_training(
    train, labeled, folder: Path, monkeypatch
) -> list[Path]:
    """Return the scratch indexes that remain after a training job has evaluated and saved its model."""
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(folder / "shared"))
    run = train(
        splits.by_row(labeled.where("row_id < 100")), [], str(folder / "output")
    )
    assert run.predictions.where("pred_grp IS NOT NULL").count() == 20
    return list(folder.glob("shared/index-*"))


def test_only_low_confidence_rows_query_the_stored_char_index(labeled, monkeypatch):
    training_df = labeled.where("row_id >= 100")
    query_df = labeled.where("row_id < 100").selectExpr(
        "row_id", "if(row_id > 1, name_org, NULL) AS name_org"
    )
    expected = sorted(LevelModel.fit(training_df, []).predict(query_df).collect())
    with_neighbours = search.RoutedIndex.with_neighbours
    query_counts = []

    def spy_with_neighbours(index, queries, name):
        query_counts.append(queries.count())
        return with_neighbours(index, queries, name)

    monkeypatch.setattr(search.RoutedIndex, "with_neighbours", spy_with_neighbours)
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    assert (
        sorted(LevelModel.fit(training_df, []).predict(query_df).collect()) == expected
    )
    assert (
        0
        < sum(query_counts)
        == sum(row.model_used == CHAR_STAGE for row in expected)
        < 100
    )


def test_concept_model_index_is_built_from_saved_training_files(
    labeled, tmp_path, monkeypatch, nothing_fits
):
    input_files = []
    monkeypatch.setattr(
        search, "save_index", lambda df, *_: input_files.append(sorted(df.inputFiles()))
    )
    ConceptModel.fit(labeled, []).save(str(tmp_path))
    saved_files = sorted(part.as_uri() for part in tmp_path.glob("training/part-*"))
    assert saved_files and input_files == [saved_files]


def test_later_passes_do_not_reshuffle_finalized_neighbour_lists(spark, tmp_path):
    single_term_expr = (
        "struct(array(int(id % 50)) AS terms, array(1D) AS weights) AS vector"
    )
    training_df = runtime.materialize(
        spark.range(450).selectExpr("id AS row_id", single_term_expr)
    )
    index = search.PostingsIndex.write(training_df, Quota(9), str(tmp_path))
    query_df = training_df.where("row_id < 50")
    actual, shuffle_writes = measure_shuffles(
        spark, lambda: collect_neighbours(index, query_df)
    )
    assert actual == collect_neighbours(
        search.BroadcastIndex(training_df, Quota(9)), query_df
    )
    # One shuffle ranks the matches, and another aggregates them into lists.
    assert sum(row_count >= 450 for row_count, _ in shuffle_writes) <= 2


def test_stored_max_weights_are_quantized_and_preserve_upper_bounds():
    training = name_like_vectors(1, 100, 30, 500)
    queries = name_like_vectors(2, 50, 30, 500)
    stored = shard.split_into_blocks(
        with_row_ids(training).to_struct_array().combine_chunks()
    )["cells"][0].values
    exact = clusters.pool_vectors(training, np.zeros(100, np.int64), np.maximum)
    assert not (matrices.entries(stored).weights * 2**11 % 1).any()
    assert np.array_equal(
        shard.upper_bounds(queries, stored), shard.upper_bounds(queries, exact)
    )


def test_staged_vectors_are_smaller_than_default_parquet(labeled, tmp_path):
    space = LevelModel.fit(labeled, []).char
    compact_df = compact.compact_vectors(
        space.vectors, space.vocabulary.entries["idf"].to_pylist()
    ).coalesce(1)
    compact_df.write.parquet(str(tmp_path / "default"))
    staged_df = runtime.stage(compact_df)
    [file] = staged_df.inputFiles()
    assert Path(urlparse(file).path).stat().st_size < 0.8 * stored_bytes(tmp_path)
    assert sorted(staged_df.collect()) == sorted(compact_df.collect())


def read_column_metadata(folder: Path) -> dict:
    """Return column metadata, keyed by column path, for the first row group of the folder's largest Parquet file."""
    row_group = pq.read_metadata(
        max(folder.rglob("*.parquet"), key=lambda file: file.stat().st_size)
    ).row_group(0)
    return {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }


def test_saved_model_uses_zstd_and_no_dictionary_encoding_for_char_terms(
    labeled, tmp_path
):
    LevelModel.fit(labeled, []).save(str(tmp_path), for_lookups=True)
    training = read_column_metadata(tmp_path / "training")
    postings = read_column_metadata(tmp_path / "word_index/entries")
    assert {
        column.compression for column in (*training.values(), *postings.values())
    } == {"ZSTD"}
    assert not training["char_vector.terms.list.element"].has_dictionary_page


def test_top_level_clustering_avoids_a_full_shuffle(spark):
    training_df = vectors(spark, 3, 12_000, 4, 5000)
    scratch = runtime.ScratchFolder(spark, "levels")
    (assigned_df, depth), shuffle_writes = measure_shuffles(
        spark, lambda: clusters.assign_leaf_nodes(training_df, 11_000, scratch, ())
    )
    cluster_sizes = [
        row["count"] for row in assigned_df.groupBy("node").count().collect()
    ]
    assert (
        depth == 1
        and max(cluster_sizes) <= 11_000
        and sum(row_count for row_count, _ in shuffle_writes) < 6000
    )
    assert sorted(assigned_df.select(training_df.columns).collect()) == sorted(
        training_df.collect()
    )


def test_shard_term_ids_compress_to_under_one_byte_each(spark, tmp_path):
    terms_expr = "concat(transform(sequence(0, 59), place -> int(id % 50 + 53 * place)), array(int(4000 + id % 997)))"
    terms_df = spark.range(3000).selectExpr(
        "id AS row_id", f"slice({terms_expr}, 1 + int(id % 7), 61) AS terms"
    )
    vector_expr = "struct(terms, array_repeat(1 / sqrt(size(terms)), size(terms)) AS weights) AS vector"
    search.RoutedIndex.write(
        runtime.materialize(terms_df.selectExpr("row_id", vector_expr)),
        Quota(3),
        str(tmp_path),
    )
    metadata = read_column_metadata(tmp_path / "entries")[
        "members.list.element.vector.terms.list.element"
    ]
    assert (
        not metadata.has_dictionary_page
        and metadata.total_compressed_size < metadata.num_values
    )


def test_partition_size_stays_bounded_as_training_data_grows(
    spark, labeled, monkeypatch
):
    names_per_task = 2000 // (4 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(name_space, "NAMES_PER_TASK", names_per_task, raising=False)
    model = LevelModel.fit(labeled.where("row_id < 1000"), [])
    for training, count in (
        (model.training, 1000),
        (model.extended(labeled.where("row_id >= 1000")).training, 2000),
    ):
        sizes = (
            training.rows.selectExpr("spark_partition_id() AS part")
            .groupBy("part")
            .count()
            .toPandas()["count"]
        )
        assert (
            sizes.sum() == training.size.rows == count
            and sizes.max() < 1.5 * names_per_task
        )


def test_concept_label_join_does_not_shuffle_vectors(spark, labeled):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        training_df = ConceptModel.fit(labeled, []).training.rows
        with_vectors, without_vectors = (
            measure_shuffles(spark, df.collect)[1]
            for df in (training_df, training_df.drop("vector"))
        )
    assert sum(size for _, size in with_vectors) == sum(
        size for _, size in without_vectors
    )
    assert training_df.columns == [
        "oc_id",
        "row_id",
        "name_org",
        "combined",
        "vector",
        "business",
        "grp",
        "industry",
    ]
