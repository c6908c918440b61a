"""Tests for the shared checkpoint directory and the stop word list size limit."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from sectorwise import runtime
from sectorwise.sources import tables


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [runtime.shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    session, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [runtime.shared_folder(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_fake_session("yarn", {})[0])


def test_rejects_oversized_stop_word_list(spark):
    with pytest.raises(ValueError, match="at most"):
        tables.collect_stop_words(
            spark.range(tables.MAX_STOP_WORDS + 1).selectExpr("string(id) AS word")
        )
