"""Tests for the CLI and the fallback scratch directory used by jobs."""

from types import SimpleNamespace

import pytest

from docketry import cli
from docketry.session import get_scratch_dir
from tests.support import at, values


def test_save_option_writes_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    output_path = str(tmp_path / "page")
    cli.main(
        [
            "overdue_queue_page",
            sample_dir,
            "--page=2",
            "--page-size=3",
            "--save",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "position") == [4, 5, 6]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
