from types import SimpleNamespace

import pytest

from casario.sources.storage import ScratchTable, exists, new_shared_folder


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes that `new_shared_folder` uses."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_new_shared_folder_returns_unique_paths_under_checkpoint_dir():
    spark = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    first = new_shared_folder(spark, "job")
    second = new_shared_folder(spark, "job")

    assert first.startswith("hdfs:///shared/casario/job-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(make_stub_session(master), "job")


def test_local_mode_does_not_require_checkpoint_dir():
    assert "/casario/job-" in new_shared_folder(make_stub_session("local[2]"), "job")


def test_scratch_table_removes_only_its_own_files(spark):
    source_table = ScratchTable(spark.range(5))
    derived_table = ScratchTable(source_table.rows)
    source_files = source_table.rows.inputFiles()
    source_table.remove()

    assert not any(exists(spark, path) for path in source_files)
    assert derived_table.rows.count() == 5
