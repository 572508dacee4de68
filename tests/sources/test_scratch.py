from pathlib import Path
from unittest.mock import Mock

import pytest

from airside.sources.folders import Folder
from airside.sources.scratch import CHECKPOINT_SETTING, materialise, scratch_folder
from tests.compare import values


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(scratch_folder(spark).path) for _ in range(2))

    assert first != second
    assert first.parent == second.parent == Path(spark.conf.get(CHECKPOINT_SETTING))


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))

    df = materialise(spark.range(3))

    assert set(checkpoint_dir.glob("*/rdd-*/part-*")) - files_before
    assert values(df) == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master

    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(mock_spark)


def test_existing_folder_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_for_this_run()
