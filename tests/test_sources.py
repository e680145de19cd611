"""Tests for the source catalog, selection patterns, text file I/O and seed loading."""

from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallymill.jobs.seeds import run_seed_load
from tallymill.plans.extract.stream_catalog import query_selected_streams_catalog
from tallymill.sources import text_files
from tallymill.sources.location import Location
from tests.support import at, sort_rows, collect_sorted_rows

# Synthetic edge-case strings for the round-trip tests.
TEXTS = [
    *(None, "", " ", " padded ", "null", "\\N", "#note", "đối soát 💳", "long " * 5000),
    *(
        '"',
        '""',
        'a,"b"',
        "\\",
        'ends in \\"',
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
    ),
]


def test_catalog_cutoff_returns_point_in_time_snapshot(source):
    source.deliver(
        "accounts",
        {"id": 1, "email": "new@example.com", "_updated": "2024-02-01"},
        {"id": 1, "email": "old@example.com", "_updated": "2024-01-01"},
    )
    cutoff = at("2024-02-01")
    inclusive = source.catalog.through(cutoff)
    exclusive = source.catalog.before(cutoff)
    assert collect_sorted_rows(inclusive.current("accounts"), "email") == [
        ("new@example.com",)
    ]
    assert collect_sorted_rows(exclusive.current("accounts"), "email") == [
        ("old@example.com",)
    ]


@pytest.mark.parametrize(
    "condition", ["_created >= '2024-06-01'", "id = 7", "amount > 1e20"]
)
def test_filtering_before_shuffle_does_not_return_stale_versions(dirty, condition):
    filtered_df = dirty.catalog.current_where("balance_adjustments", F.expr(condition))
    current_df = dirty.catalog.current("balance_adjustments")
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        current_df.filter(condition)
    )


def test_selection_matches_columns_and_ignores_unmatched_patterns(spark, source):
    source.deliver("whitelist_users", {"email": ""}, {"date": "2024-01-01"}, {})

    def describe_columns(*patterns):
        return collect_sorted_rows(
            query_selected_streams_catalog(spark, source.folder, patterns)
        )

    assert describe_columns("white*.date", "plans.*") == [
        ("whitelist_users", "date", "date", 3, 2)
    ]
    assert describe_columns("plans.*", "whitelist_users.phone") == []


@pytest.mark.parametrize("file_format", ["lf", "crlf", "json"])
def test_text_file_round_trip_is_lossless(spark, tmp_path, file_format):
    schema = "first string, amount decimal(28,4), share double, time timestamp_ntz, last string"
    amount = Decimal("-123456789012345678901234.0001")
    timestamp = at("2024-03-10T02:30:00.000001")
    rows = [(text, amount, 0.1 + 0.2, timestamp, text) for text in TEXTS] + [
        (None,) * 5
    ]
    df = spark.createDataFrame(rows, schema)
    folder = Location(spark, str(tmp_path / "files"))
    if file_format == "json":
        text_files.write_json_lines(df, folder)
        result_df = text_files.read_json_lines(folder)
    else:
        text_files.write_csv(df, folder, "\n" if file_format == "lf" else "\r\n")
        result_df = text_files.read_csv(folder, schema)
    assert collect_sorted_rows(result_df) == sort_rows(rows)


class TestSeeds:
    @pytest.fixture
    def seeds(self, tmp_path):
        files = {
            "dim_ignore_accounts": 'email,note\n QA@example.com,"test, internal"\n',
            "dim_invoice_due_postpaid": "billing_cycle,invoice_due\n01-03-2025,2025-03-20T23:59:59",
            "dim_invoice_due_prepaid": "invoice_created,invoice_due\r\n2025-04-01,\r\n",
        }
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_bytes(text.encode())
        return tmp_path

    def test_reload_overwrites_typed_tables(
        self, spark, seeds, warehouse, warehouse_dir
    ):
        run_seed_load(spark, str(seeds), warehouse_dir)
        assert collect_sorted_rows(run_seed_load(spark, str(seeds), warehouse_dir)) == [
            ("dim_ignore_accounts", " QA@example.com", "test, internal", None),
            ("dim_invoice_due_postpaid", "01-03-2025", None, at("2025-03-20T23:59:59")),
            ("dim_invoice_due_prepaid", "2025-04-01", None, None),
        ]
        assert collect_sorted_rows(warehouse.read("dim_invoice_due_prepaid")) == [
            (date(2025, 4, 1), None)
        ]

    @pytest.mark.parametrize(
        "text", ["day,due\n2025-04-02,", "invoice_created,invoice_due\nsoon,"]
    )
    def test_malformed_file_leaves_table_unchanged(
        self, spark, seeds, warehouse, warehouse_dir, text
    ):
        run_seed_load(spark, str(seeds), warehouse_dir)
        (seeds / "dim_invoice_due_prepaid.csv").write_text(text)
        with pytest.raises(Py4JJavaError):
            run_seed_load(spark, str(seeds), warehouse_dir)
        assert collect_sorted_rows(warehouse.read("dim_invoice_due_prepaid")) == [
            (date(2025, 4, 1), None)
        ]
