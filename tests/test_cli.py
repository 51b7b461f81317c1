"""Tests for the command-line interface."""

import pytest

from reelrank import cli, tables


def test_stream_trigger_interval_defaults_to_two_seconds():
    parse = cli.build_parser().parse_args
    assert parse("--store s stream-ratings events feed".split()).interval == "2 seconds"
    assert (
        parse("--store s stream-ratings events feed --drain".split()).interval is None
    )


@pytest.mark.parametrize(
    "arguments, missing", [("statistics", "--store"), ("query hot_movies", "--base")]
)
def test_error_names_missing_directory_option(arguments, missing, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert f"needs {missing}" in capsys.readouterr().err


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"{name} [-h]" in " ".join(capsys.readouterr().out.split())
