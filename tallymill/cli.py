"""Command-line interface for schedulers and ``spark-submit``: ``tallymill GROUP NAME ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallymill.clock import first_day, last_closed_month, parse_instant, utc_now
from tallymill.commands import COMMAND_GROUPS
from tallymill.session import build_session
from tallymill.sources.location import Location
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.text_files import write_csv, write_json_lines


def month(text: str) -> str:
    """Validate a YYYY-MM month argument and return it unchanged."""
    first_day(text)
    return text


# argparse settings for each command parameter.
OPTIONS = {
    "source_dir": {"help": "folder of deliveries"},
    "warehouse_dir": {"help": "folder of stored tables", "required": True},
    "customer_db_dir": {"help": "folder with the tables of the customer database"},
    "sales_db_dir": {"help": "folder with the tables of the sales database"},
    "source_db": {"help": "name of a database under spark.tallymill.db"},
    "destination_db": {"help": "name of a database under spark.tallymill.db"},
    "run_at": {
        "help": "ISO 8601 time, in UTC unless it has an offset",
        "type": parse_instant,
    },
    "run_times": {
        "help": "ISO 8601 times",
        "type": parse_instant,
        "nargs": "+",
        "required": True,
    },
    "last_loaded_at": {
        "help": "ISO 8601 time",
        "type": parse_instant,
        "required": True,
    },
    "since": {
        "help": "ISO 8601 time of the earlier run",
        "type": parse_instant,
        "required": True,
    },
    "cursor": {"help": "ISO 8601 time from which to read again"},
    "state_id": {"help": "only this state: billing, balance or requests"},
    "month": {"help": "YYYY-MM", "type": month},
    "first_month": {"help": "YYYY-MM", "type": month},
    "last_month": {"help": "YYYY-MM", "type": month},
    "start_cycle": {"help": "01-MM-YYYY (default: %(default)s)"},
    "selection": {"help": "patterns of the form table.column", "nargs": "+"},
    "tables": {"help": "names of stored tables", "nargs": "+"},
    "field_types": {"help": "the fields and their types, as DDL"},
    "count": {"help": "rows per group (default: %(default)s)", "type": int},
    "files_per_batch": {"help": "most files in one micro-batch", "type": int},
    "interval": {
        "help": "keep running and look for files this often, as in '5 minutes'"
    },
    "reload_bills": {
        "help": "read the bills again and regroup all lines",
        "action": "store_true",
    },
    "retrain": {
        "help": "replace the stored model by a new one",
        "action": "store_true",
    },
    "models": {
        "help": "names of models; name+ adds all that depend on it",
        "nargs": "+",
    },
    "exclude": {"help": "models to leave alone, written like --models", "nargs": "+"},
    "target_dir": {
        "help": "folder in which other tools open the tables",
        "required": True,
    },
    "keys": {"help": "key columns, as table.column", "nargs": "+"},
    "replication_keys": {
        "help": "columns of change times, as table.column",
        "nargs": "*",
    },
    "statement": {"help": "Spark SQL"},
}

WRITERS = {
    "parquet": lambda df, location: df.write.parquet(location.path),
    "csv": write_csv,
    "json": write_json_lines,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands, using their docstrings as help text."""
    parser = argparse.ArgumentParser(prog="tallymill")
    groups = parser.add_subparsers(metavar="GROUP", required=True)
    for group, (group_help, commands) in COMMAND_GROUPS.items():
        subparsers = groups.add_parser(group, help=group_help).add_subparsers(
            metavar="NAME", required=True
        )
        for name, command in commands.items():
            description = inspect.getdoc(command)
            summary = description.partition("\n")[0]
            _add_options(
                subparsers.add_parser(name, help=summary, description=description),
                command,
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a command's options, deriving run time and month defaults from the current time."""
    now = utc_now()
    closed_month = last_closed_month(now)
    time_defaults = {"run_at": now, "month": closed_month, "last_month": closed_month}
    _, *command_params = inspect.signature(command).parameters.values()
    option_params = [
        param for param in command_params if param.kind != param.KEYWORD_ONLY
    ]
    for param in option_params:
        name, default = param.name, param.default
        if default is not None:
            default = time_defaults.get(name, default)
        kwargs = {"required": True} if default is param.empty else {"default": default}
        parser.add_argument(f"--{name.replace('_', '-')}", **(kwargs | OPTIONS[name]))
    parser.add_argument("--output", help="new folder for the whole result")
    parser.add_argument(
        "--format", choices=WRITERS, default="parquet", help="of the output"
    )
    parser.add_argument(
        "--expect-empty", action="store_true", help="fail if the result has rows"
    )
    parser.set_defaults(
        command=command, parameters=[param.name for param in option_params]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and write its result or show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)

    spark = build_session()
    result = args.command(
        spark, **{name: getattr(args, name) for name in args.parameters}
    )
    if not isinstance(result, DataFrame):
        return
    if not args.expect_empty:
        _output_result(result, args)
        return
    with scratch_folder(spark) as scratch_dir:
        result = materialize(result, scratch_dir)
        _output_result(result, args)
        if row_count := result.count():
            raise SystemExit(f"expected no rows but found {row_count}")


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        WRITERS[args.format](result, Location(result.sparkSession, args.output))
    else:
        result.show(truncate=60)
