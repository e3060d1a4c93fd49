"""Load, maintain and report on ride, trip and order tables with Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from curbside.cli import datasets, orders, rides, tables, trips
from curbside.cli.options import add_command
from curbside.session import create_session

_GROUPS = {
    "rides": rides,
    "trips": trips,
    "orders": orders,
    "table": tables,
    "data": datasets,
}


def build_parser() -> argparse.ArgumentParser:
    """Return the parser for ``curbside <group> <command> <options>``."""
    parser = argparse.ArgumentParser(prog="curbside", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--shuffle-partitions", type=int, help="the number of partitions of a shuffle"
    )
    groups = parser.add_subparsers(required=True, metavar="group")
    for name, module in _GROUPS.items():
        commands = groups.add_parser(name, help=module.__doc__).add_subparsers(
            required=True, metavar="command"
        )
        for command in module.COMMANDS:
            add_command(commands, command)
    return parser
