"""Tests for the CLI and its settings validation."""

import pytest

from hedgerow import cli
from hedgerow.catalog import JOBS
from hedgerow.sources.stored import StoredTable
from tests.helpers import assert_same_rows, run_reference_query


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_applies_settings_and_stores_result(spark, awkward_dir, tmp_path):
    settings = '{"crossover_pair": [16, 64]}'
    cli.main(
        [
            "run",
            "crossover_signal",
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path),
            "--settings",
            settings,
        ]
    )
    result = StoredTable(spark, tmp_path / "results" / "crossover_signal").read()
    assert_same_rows(
        result,
        run_reference_query(awkward_dir, "crossovers")
        .to_pandas()
        .query("short_window == 16")[result.columns],
    )


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ('{"crossover_pair": [100, 10]}', "short < long"),
        ('{"smoothing_spans": [5, 5]}', "no repeats"),
        ('{"vol_window": 1}', "at least 2"),
        ('{"fixed_min_weight": 0.6}', "between 0 and 0.5"),
        ('{"colour": 1}', "colour"),
    ],
)
def test_rejects_invalid_settings(capsys, settings, complaint):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "trend_grid",
                "--data",
                "in",
                "--out",
                "out",
                "--settings",
                settings,
            ]
        )
    assert complaint in capsys.readouterr().err


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "trend_grid",
                "--data",
                "in",
                "--out",
                "out",
                "--cutoff",
                "2024-06-01",
            ]
        )
    assert "trend_grid takes no --cutoff" in capsys.readouterr().err
