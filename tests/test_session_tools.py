"""Session helpers and the command-line runner."""

from __future__ import annotations

from feedlane.__main__ import JOBS, main
from feedlane.session import checkpoint_root, work_dir
from tests.conftest import data_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(checkpoint_root(spark)) and second.startswith(checkpoint_root(spark))


def test_runner_lists_and_runs_jobs(spark, capsys):
    assert "feeds.map_rename" in JOBS and "clicks.click_totals" in JOBS
    assert all(callable(job) for job in JOBS.values())
    main(["list"])
    assert "cells.cell_scan" in capsys.readouterr().out
    main(["map_rename", data_dir("sf0.001"), "--show", "3"])
    assert "BUSS_DIST_NM" in capsys.readouterr().out
