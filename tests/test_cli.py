"""Tests for the command-line interface."""

import pytest

from liftwright.cli import discover_jobs, main


def test_every_job_supports_help(capsys):
    for args in [[], *([name] for name in discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "run_campaign" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, sample_dir, tmp_path):
    main(
        [
            "uplift_at_k",
            sample_dir,
            "--rate",
            "1",
            "--cutoff",
            "2019-01-01",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    row = spark.read.parquet(str(tmp_path / "result")).first()
    assert row.k_treated == row.n_treated > 0


@pytest.mark.parametrize(
    "job", ["run_campaign", "feature_table_refresh", "stream_top_product"]
)
def test_jobs_that_write_output_require_output_dir(capsys, job):
    with pytest.raises(SystemExit, match="2"):
        main([job, "inputs"])
    assert "--output-dir" in capsys.readouterr().err
