from types import SimpleNamespace

import pytest

from stakeline.session import new_scratch_folder, get_shared_folder


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark)
    second = new_scratch_folder(spark)
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
