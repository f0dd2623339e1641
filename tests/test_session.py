"""Tests for scoped Spark settings and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from milepost.plans.connectivity import track_connectivity
from milepost.session import (
    release,
    checkpoint_to_parquet,
    settings,
    get_shared_dir,
    new_scratch_path,
)


def test_settings_are_restored_after_a_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.milepost.unused": "1"}
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_stream_replay_restores_conf_and_leaves_no_active_queries(spark, small_fleet):
    original_conf = spark.conf.getAll
    track_connectivity(spark, small_fleet)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            paths = {new_scratch_path(spark, "trial"), new_scratch_path(spark, "trial")}
    assert len(paths) == 2 and all(
        path.startswith(f"{tmp_path}/trial-") for path in paths
    )


def test_cluster_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_release_deletes_only_scratch_tables(spark):
    retained_df = checkpoint_to_parquet(spark.range(3))
    released_df = checkpoint_to_parquet(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (retained_df, released_df)
    ]
    release(spark.read.parquet(str(files[0].parent)))
    release(released_df)
    assert [file.exists() for file in files] == [True, False]
