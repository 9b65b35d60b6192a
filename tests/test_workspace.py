"""Tests for the shared workspace folder and for encoding data values as path segments."""

from types import SimpleNamespace

import pytest

from tablewright.workspace import (
    encode_path_segment,
    path_exists,
    get_shared_folder,
    staging_folder,
    materialize_parquet,
)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_staging_uses_shared_folder_and_removes_only_its_subfolder(spark):
    with staging_folder(spark) as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir") + "/")
        assert materialize_parquet(spark.range(3), folder, "numbers").count() == 3
    assert not path_exists(spark, folder)
    assert path_exists(spark, get_shared_folder(spark))


def test_encoded_path_segments_are_unique_valid_and_not_hidden():
    names = [
        "",
        ".",
        "..",
        "_hidden",
        "a/b",
        "a%2Fb",
        "a:b",
        "*",
        "%",
        "x" * 300,
        "x" * 301,
    ]
    segments = [encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert all(
        segment[0] not in "._" and len(segment) <= 200 and not set(segment) & set("/:*")
        for segment in segments
    )
