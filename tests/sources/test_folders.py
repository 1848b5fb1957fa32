from pathlib import Path
from types import SimpleNamespace

import pytest

from tallygate import ConfigError, StorageError, workspace
from tallygate.sources.folders import (
    SHARED_FOLDER_SETTING,
    change_suffixes,
    materialize,
    publish,
    get_shared_root,
)
from tests.support import Stopped, PublishFaultInjector, get_file_mtimes


def session_without_shared_folder(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_root_is_read_from_session_config(spark):
    assert get_shared_root(spark) == spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        get_shared_root(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_root(session_without_shared_folder("local[8]"))).is_dir()
    with pytest.raises(ConfigError, match=SHARED_FOLDER_SETTING):
        get_shared_root(session_without_shared_folder("yarn"))


def test_workspace_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(2))
    paths_before = set(Path(get_shared_root(spark)).iterdir())
    with workspace(spark):
        with workspace(spark) as retain:
            retained_df = retain(materialize(spark.range(5)))
        assert retained_df.count() == 5
    assert set(Path(get_shared_root(spark)).iterdir()) == paths_before
    assert existing_df.count() == 2


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    target = str(tmp_path / "table")
    fault_injector = PublishFaultInjector()
    fault_injector.stop_after(0)
    with pytest.raises(Stopped):
        fault_injector.publish(spark, target, spark.range(1).write.parquet)
    assert not list(tmp_path.iterdir())

    assert publish(spark, target, spark.range(2).write.parquet)
    assert not publish(spark, target, spark.range(3).write.parquet)
    assert spark.read.parquet(target).count() == 2


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(StorageError):
        publish(spark, str(tmp_path), spark.range(1).write.parquet)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_part_file_suffixes_are_changed_in_every_partition(spark, tmp_path):
    df = spark.createDataFrame(
        [("a/b: 100%", "one"), ("c.txt", "two")], "kind string, line string"
    )
    df.write.partitionBy("kind").text(str(tmp_path / "out"))
    change_suffixes(spark, str(tmp_path / "out"), ".txt", ".log")
    assert [file.suffix for file in tmp_path.glob("out/*/part-*")] == [".log", ".log"]
    assert (
        sorted(spark.read.text(str(tmp_path / "out")).select("kind", "value").collect())
        == df.collect()
    )
