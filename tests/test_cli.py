"""Tests for the command-line interface."""

import pytest

from tableferry import cli


def test_list_prints_jobs_with_settings(capsys):
    cli.main(["list"])
    assert "offset_page(offset, size)\n    Fetch one page" in capsys.readouterr().out


def test_run_syncs_to_destination_with_given_timestamp(target, sample_dir, capsys):
    options = [
        "--data",
        sample_dir,
        "--destination",
        target.path,
        "--now",
        "2025-02-03",
    ]
    cli.main(["run", "user_orders_json_sync", *options])
    target.reload()
    assert target.state == {"last_synced_at": "2025-02-03T00:00:00Z"}
    assert "orders_json" in capsys.readouterr().out


def test_settings_are_coerced_to_default_value_types(target, sample_dir):
    settings = '{"run_times": ["2024-05-01T02:00:00+02:00"], "buffer": 60}'
    cli.main(
        [
            "run",
            "replay_window_sync",
            "--data",
            sample_dir,
            "--destination",
            target.path,
            "--settings",
            settings,
        ]
    )
    target.reload()
    assert target.state["last_synced_at"] == "2024-05-01T00:00:00Z"


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--settings", '{"pages": 2}'], "has no setting pages"),
        (["--settings", '{"size": "ten"}'], "expected a value like 25"),
        (["--destination", "anywhere"], "only reads"),
    ],
)
def test_run_rejects_invalid_job_options(sample_dir, capsys, options, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", "offset_page", "--data", sample_dir, *options])
    assert complaint in capsys.readouterr().err
