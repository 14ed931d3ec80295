"""Tests for the command-line interface."""

import pytest

from matinee import cli


def test_options_match_job_parameters():
    argv = "als_parameter_search --data-dir tables --ranks 2 4 --penalties 0.5".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.data_dir, options.ranks, options.penalties, options.iterations) == (
        "tables",
        [2, 4],
        [0.5],
        10,
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_conf_requires_key_value_pairs(capsys):
    argv = ["user_summary", "--data-dir", "tables", "--conf"]
    assert cli.build_parser().parse_args([*argv, "a.b=c=d"]).conf == [("a.b", "c=d")]
    with pytest.raises(SystemExit):
        cli.main([*argv, "a.b"])
    assert "expected KEY=VALUE" in capsys.readouterr().err
