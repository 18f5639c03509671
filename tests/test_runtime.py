"""Tests for shared scratch directories, file utilities and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from crashmart.runtime import files
from crashmart.runtime.concurrency import map_concurrently, run_concurrently
from crashmart.runtime.scratch import ScratchDir, get_shared_folder


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_df = ScratchDir(spark).keep(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert other_df.count() == 3


def test_scratch_is_retained_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchDir(spark) as scratch:
        persisted_df = scratch.keep(spark.range(5))
        raise ZeroDivisionError
    assert persisted_df.count() == 5


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_reuses_fallback_dir_without_changing_conf():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_folder(session) == get_shared_folder(session) and not session.conf


def test_numbered_files_are_counted(spark, tmp_path):
    for count in range(20):
        assert (
            files.count_numbered_files(
                spark, lambda number: str(tmp_path / str(number))
            )
            == count
        )
        (tmp_path / str(count + 1)).touch()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text(spark, str(tmp_path), "note", "añ")
    with pytest.raises(FileExistsError):
        files.create_text(spark, str(tmp_path), "note", "other")
    assert files.read_text(spark, str(tmp_path / "note")) == "añ"


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("purpose", "nightly")
    actual = map_concurrently(
        spark, "ab", lambda _: context.getLocalProperty("purpose")
    )
    context.setLocalProperty("purpose", None)
    assert actual == {"a": "nightly", "b": "nightly"}


def test_action_error_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
