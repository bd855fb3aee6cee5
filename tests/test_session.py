import os

import pytest

from ticklake.session import new_work_dir, remove_work_dir


def test_only_own_work_folders_can_be_removed(spark, tmp_path):
    path = new_work_dir(spark, "numbers")
    spark.range(3).write.parquet(path)
    remove_work_dir(spark, path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
    kept = tmp_path / "kept"
    kept.mkdir()
    for other in (str(kept), path):
        with pytest.raises(ValueError):
            remove_work_dir(spark, other)
    assert os.path.isdir(kept)
