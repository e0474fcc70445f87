"""The shared work folder of a session."""

from types import SimpleNamespace

import pytest

from wattline import session


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.new_work_dir(cluster, "job")


def test_work_folders_lie_below_the_shared_folder(spark):
    root = spark.sparkContext.getCheckpointDir()
    first, second = (session.new_work_dir(spark, "job") for _ in range(2))
    assert first != second and first.startswith(root) and second.startswith(root)


def test_files_are_read_in_splits_that_a_task_can_sort(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for given, kept in (("128m", session.LARGEST_SPLIT), ("1m", 1 << 20)):
            spark.conf.set(setting, given)
            session.configure(spark)
            assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == kept
    finally:
        spark.conf.set(setting, before)
