"""Tests for cleanup of intermediate files after searching a stored index, using synthetic vectors."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from sectorwise import search
from sectorwise.search.finder import Quota
from tests.test_search_costs import collect_neighbours
from tests.test_stored_search import vectors


@pytest.mark.parametrize("kind", [search.PostingsIndex, search.RoutedIndex])
def test_search_retains_only_query_and_match_checkpoints(
    spark, tmp_path, monkeypatch, kind
):
    training = vectors(spark, 1, 300, 4, 50)
    queries = vectors(spark, 2, 40, 4, 50)
    index = kind.write(training, Quota(3), str(tmp_path / "index"))
    expected = collect_neighbours(search.BroadcastIndex(training, Quota(3)), queries)
    monkeypatch.setattr(
        "sectorwise.runtime.shared_folder", lambda _: str(tmp_path / "shared")
    )
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())

    result = index.with_neighbours(queries, "found")
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 2 and not list(
        tmp_path.glob("shared/*")
    )
    assert sorted(result.collect()) == expected
