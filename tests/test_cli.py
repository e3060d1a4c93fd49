"""Tests for the CLI, using commands as an operator would enter them."""

import shlex

import pytest

from curbside.cli import build_parser


@pytest.mark.parametrize(
    "command",
    ["rides", "rides load --source x", "table read --table x --as-of yesterday"],
)
def test_rejects_incomplete_or_invalid_commands(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
