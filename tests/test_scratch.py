from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from aforo.sinks import scratch


def session(master: str, configured_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_directory():
    assert scratch.shared_folder(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session(master, None))


def test_local_session_creates_scratch_directory():
    assert Path(scratch.shared_folder(session("local[2]", None))).is_dir()


def test_only_tables_written_by_this_process_are_discarded(spark, monkeypatch):
    def materialize_to_files(df) -> list[Path]:
        return [
            Path(urlsplit(file).path) for file in scratch.materialize(df).inputFiles()
        ]

    other_process_files = materialize_to_files(spark.range(1))
    monkeypatch.setattr(scratch, "_written", set())
    own_files = materialize_to_files(spark.range(1))
    scratch.discard_materialized(spark)
    assert own_files and not any(file.exists() for file in own_files)
    assert all(file.exists() for file in other_process_files)
