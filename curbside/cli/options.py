"""The options of all commands.

A command is a function that takes a session, or a :class:`Subscription`, and then some of these options by name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.cli.subscription import Subscription
from curbside.table import Precedence, Storage, parse_instant

DEFAULT_SHOW_ROWS = 20

_OPTIONS = {
    "source": {"help": "a file, folder or glob to read"},
    "table": {"help": "the table's folder"},
    "name": {"help": "the name of the table or stream"},
    "view": {"help": "a name in the catalog, such as fleet.rides"},
    "output": {
        "help": "a new folder for the result as Parquet; if left out, the first rows are printed"
    },
    "totals": {"help": "the folder of the table of totals"},
    "model": {"help": "the model's folder"},
    "target": {
        "choices": ["fee", "minutes"],
        "help": "what the model learns to estimate",
    },
    "analysis": {"help": "one of the names above"},
    "ranges": {"help": "Parquet files of address ranges"},
    "infer": {
        "action": "store_true",
        "help": "take the columns from the header and their types from the values",
    },
    "overwrite": {"action": "store_true", "help": "replace all that the table holds"},
    "strict": {
        "action": "store_true",
        "help": "fail on an unknown code or an invalid time",
    },
    "recover_keys": {
        "action": "store_true",
        "help": "take the order id from the body where a message has no key",
    },
    "storage": {
        "type": Storage,
        "choices": list(Storage),
        "help": "whether writers or readers merge",
    },
    "precedence": {
        "type": Precedence,
        "choices": list(Precedence),
        "help": "the later commit or the later event wins",
    },
    "instant": {
        "type": parse_instant,
        "help": "a commit, as yyyyMMddHHmmssSSS or 'yyyy-MM-dd HH:mm:ss.SSS'",
    },
    "as_of": {
        "type": parse_instant,
        "help": "the instant of the version to use, in either spelling",
    },
    "since": {
        "type": parse_instant,
        "help": "the instant after which changes count, in either spelling",
    },
    "keep_from": {
        "type": date.fromisoformat,
        "help": "the first date to keep, as yyyy-MM-dd",
    },
    "first": {"type": date.fromisoformat, "help": "the first date, as yyyy-MM-dd"},
    "last": {"type": date.fromisoformat, "help": "the last date, as yyyy-MM-dd"},
    "keep": {"type": int, "help": "how many of the newest versions stay readable"},
    "count": {"type": int, "help": "how many rows"},
    "topic": {"help": "a topic's folder, or its name if --kafka is given"},
    "kafka": {"metavar": "SERVERS", "help": "Kafka's bootstrap servers"},
    "start": {
        "choices": ["earliest", "latest"],
        "help": "where a stream with a new checkpoint begins",
    },
    "max_messages": {"type": int, "help": "the most messages in one batch"},
    "checkpoint": {
        "help": "the stream's folder on shared storage; a restart with the same one resumes"
    },
    "drain": {
        "action": "store_true",
        "help": "stop when all that is waiting has been done",
    },
    "interval": {"help": "the time between batches, such as '1 minute'"},
    "kind": {"choices": ["csv", "json"], "help": "the format of the files"},
    "plan": {"help": "a name that 'curbside data plans' lists"},
    "data_dir": {"help": "a folder with each dataset as <name>.parquet"},
}


def add_command(commands, command: Callable[..., None]) -> None:
    """Add a function to a group of argparse subcommands. Its parameters without a default are required."""
    description = inspect.getdoc(command)
    parser = commands.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    first, *own = inspect.signature(command, eval_str=True).parameters.values()
    shared = (
        list(inspect.signature(Subscription).parameters.values())[1:]
        if first.annotation is Subscription
        else []
    )

    def run(spark: SparkSession, **options) -> None:
        subscription = {
            parameter.name: options.pop(parameter.name) for parameter in shared
        }
        command(Subscription(spark, **subscription) if shared else spark, **options)

    parser.set_defaults(command=run, app_name=parser.prog)
    for parameter in [*own, *shared]:
        presence = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **_OPTIONS[parameter.name],
            **presence,
        )


def get_job(
    name: str, choices: Mapping[str, Callable[..., DataFrame]]
) -> Callable[..., DataFrame]:
    """Look up a job by a name from the command line."""
    if name not in choices:
        raise SystemExit(f"curbside: {name!r} is not one of {', '.join(choices)}")
    return choices[name]


def deliver(rows: DataFrame, output: str | None) -> None:
    """Write a result to a new Parquet folder, or print its schema and its first rows."""
    if output:
        rows.write.parquet(output)
    else:
        rows.printSchema()
        rows.show(DEFAULT_SHOW_ROWS, truncate=False)
