"""The command line lists the jobs and runs one into an output folder."""

from __future__ import annotations

import os
import tempfile

from keyloom.__main__ import jobs, main


def test_jobs_are_discovered():
    names = jobs()
    assert "unique_locations_per_product" in names and "relative_frequency" in names
    assert "landed" not in names  # needs a third argument


def test_run_one_job(spark, small, capsys):
    assert main(["--list"]) == 0
    assert "sum_by_key:" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="keyloom-cli-", dir="/tmp"), "totals")
    assert main(["sum_by_key", small, out]) == 0
    assert spark.read.parquet(out).columns == ["key", "total"]


def test_bad_arguments_exit_with_usage_errors():
    import pytest

    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp", "/tmp/out"])
    with pytest.raises(SystemExit):
        main(["sum_by_key"])
    for wrong in ("m=3", "n=x"):
        with pytest.raises(SystemExit):
            main(["top_n_by_sum", "/tmp", "/tmp/out", "--set", wrong])


def test_jobs_take_parameters_and_output_folders(spark, small, tmp_path):
    assert main(["top_n_by_sum", small, str(tmp_path / "top"), "--set", "n=3"]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    lines, counts = str(tmp_path / "lines"), []
    for window in ("2", "1"):  # the second run replaces the lines of the first
        given = [f"out={lines}", "mode=overwrite", f"window={window}"]
        assert main(["relative_frequency_clean_half_open", small, str(tmp_path / window), *[x for g in given for x in ("--set", g)]]) == 0
        counts.append(spark.read.text(lines).count())
        assert counts[-1] == spark.read.parquet(str(tmp_path / window)).count()
    assert counts[1] < counts[0]
