"""The command-line runner lists every job and writes a job's result."""

import os
import tempfile

import pyarrow.parquet as pq

from conftest import data_dir
from tubetally import __main__ as cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert "class_accuracy" in names and "detection_metrics" in names and len(names) == len(cli.available_jobs())


def test_runs_a_job(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "steps")
    assert cli.main(["steps_per_epoch", data_dir("sf0.01"), out]) == 0
    table = pq.read_table(out).to_pydict()
    assert sorted(table["split"]) == ["test", "train", "valid"]


def test_rejects_unknown_jobs():
    assert cli.main(["no_such_job", "a", "b"]) == 2
