"""Tests for the command-line interface."""

import importlib
import pkgutil

import pytest

from tallymill import cli, plans
from tallymill.clock import last_closed_month, utc_now
from tallymill.commands import COMMAND_GROUPS
from tests.support import collect_sorted_rows


def test_every_model_analysis_and_check_has_a_command():
    registered = {
        command
        for _, commands in COMMAND_GROUPS.values()
        for command in commands.values()
    }
    modules = pkgutil.walk_packages(plans.__path__, "tallymill.plans.")
    defined = {
        function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if name.startswith(("publish_", "query_"))
    }
    assert defined and defined <= registered


def test_month_defaults_to_last_closed_month():
    options = cli.build_parser().parse_args(
        ["query", "receivables-aging", "--source-dir", "in"]
    )
    assert options.month == last_closed_month(utc_now())


@pytest.mark.parametrize(
    "arguments",
    [
        "run daily-revenue --source-dir in",
        "run daily-revenue --source-dir in --warehouse-dir out --run-at soon",
        "run reconciliation --source-dir in --warehouse-dir out --month 2024-13",
        "run reset-cursors --source-dir in --warehouse-dir out",
    ],
)
def test_rejects_missing_and_malformed_options(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


def test_run_at_accepts_utc_offset(source, warehouse, warehouse_dir):
    source.deliver(
        "balances",
        {"id": 1, "_updated": "2024-06-02T19:00"},
        {"id": 2, "_updated": "2024-06-02T19:01"},
    )
    dir_args = ["--source-dir", source.folder, "--warehouse-dir", warehouse_dir]
    cli.main(
        [
            "run",
            "balance-sync",
            *dir_args,
            "--run-at",
            "2024-06-03T02:00+07:00",
            "--cursor=",
        ]
    )
    assert collect_sorted_rows(warehouse.read("balances"), "id") == [(1,)]
