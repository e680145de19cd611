"""Tests for the daily run and the incremental jobs that persist state between runs."""

import random
from functools import partial

import pytest

from tallymill.jobs.customers import run_customer_snapshot
from tallymill.jobs.daily import run_daily_revenue
from tallymill.jobs.v4_sync import run_v4_invoice_sync
from tallymill.sources.schemas import BILLING_TABLES
from tests.support import (
    REFERENCE_QUERY_NAMES,
    StoppedByTest,
    assert_matches,
    at,
    run_with_simulated_crashes,
    collect_sorted_rows,
    stopping_after,
)

MARCH = at("2024-03-31T19:00")

# A first cycle is never updated once written, so these tables depend on when the job ran.
FIRST_CYCLE_TABLES = {"dim_first_cycle", "dim_sale_account", "report_revenue"}


def assert_tables_match(warehouse, dataset, table_names):
    for name in table_names:
        assert_matches(
            warehouse.read(name),
            dataset.expected(REFERENCE_QUERY_NAMES.get(name, name)),
        )


class TestCorrectedInvoice:
    """A paid invoice of 10, moved from billing version 3 to 4 by a row older than the bookmark."""

    @pytest.fixture(autouse=True)
    def deliveries(self, source):
        for name in BILLING_TABLES:
            source.deliver(name)
        common_fields = {
            "id": 1,
            "account_id": 1,
            "billing_cycle": "01-05-2024",
            "_updated": "2024-06-01",
        }
        self.invoice = common_fields | {
            "service_type": "dbaas",
            "status": "paid",
            "total": 10,
        }
        source.deliver("invoices", self.invoice, {"id": 2, "_updated": "2024-06-20"})
        source.deliver(
            "bills",
            common_fields
            | {"service_name": "dbaas", "bill_type": "usage", "status": "closed"},
        )
        source.deliver("invoice_lines", {"id": 1, "product_name": "dbaas", "total": 10})
        source.deliver("invoice_invoice_line", {"invoice_line_id": 1, "invoice_id": 1})

    def test_is_not_double_counted(self, spark, source, warehouse, warehouse_dir):
        run_daily_revenue(spark, source.folder, warehouse_dir)
        source.deliver(
            "invoices",
            self.invoice | {"billing_version": "4", "_updated": "2024-06-10"},
        )
        run_daily_revenue(spark, source.folder, warehouse_dir)
        assert collect_sorted_rows(warehouse.read("fact_usages"), "total_paid") == [
            (10,)
        ]

    def test_rerun_after_crash_ingests_new_source_data(
        self, spark, source, warehouse, warehouse_dir
    ):
        with stopping_after(24), pytest.raises(StoppedByTest):
            run_daily_revenue(spark, source.folder, warehouse_dir)
        source.deliver(
            "invoices", self.invoice | {"total": 12, "_updated": "2024-06-21"}
        )
        spark.range(3).write.parquet(f"{source.folder}/plans.parquet")
        run_daily_revenue(spark, source.folder, warehouse_dir)
        assert collect_sorted_rows(warehouse.read("fact_usages"), "total_paid") == [
            (12,)
        ]
        assert collect_sorted_rows(warehouse.read("plans")) == [(0,), (1,), (2,)]


def test_history_with_late_crm_rows_matches_full_load(
    spark, dirty, source, warehouse, warehouse_dir
):
    rows = dirty.rows("crm_customers")
    run_snapshot = partial(run_customer_snapshot, spark, source.folder)
    random.Random(1).shuffle(rows)
    for batch_index in range(3):
        source.deliver("crm_customers", *rows[batch_index::3])
        history_df = run_with_simulated_crashes(partial(run_snapshot, warehouse_dir))
    assert_matches(history_df, dirty.expected("customer_history"))

    source.deliver("crm_customers", *rows[:20])
    assert set(run_snapshot(warehouse_dir).inputFiles()) == set(history_df.inputFiles())


def test_customer_history_is_independent_of_run_schedule(spark, dirty, warehouse_dir):
    for run_at in (
        at("2020-01-01"),
        at("2023-12-31T17:00"),
        MARCH,
        MARCH,
        None,
        MARCH,
        None,
    ):
        history_df = run_customer_snapshot(spark, dirty.folder, warehouse_dir, run_at)
    assert_matches(history_df, dirty.expected("customer_history"))


class TestVersion4Sync:
    @staticmethod
    def invoice(invoice_id, month, day, **overrides):
        return {
            "id": invoice_id,
            "account_id": 7,
            "billing_version": "4.0",
            "billing_cycle": f"01-{month:02d}-2024",
            "status": "open",
            "_updated": f"2024-06-{day:02d}",
            **overrides,
        }

    @pytest.fixture
    def resync(self, spark, source, warehouse_dir):
        source.deliver("invoice_lines", {"id": 1, "product_name": "a|b", "total": 10})
        links = (
            {"invoice_line_id": 1, "invoice_id": invoice_id} for invoice_id in (1, 2, 3)
        )
        source.deliver("invoice_invoice_line", *links)

        def append_and_sync(*invoices):
            source.deliver("invoices", *invoices)
            synced_df = run_with_simulated_crashes(
                lambda: run_v4_invoice_sync(spark, source.folder, warehouse_dir)
            )
            return collect_sorted_rows(synced_df, "invoice_id", "account_id", "status")

        append_and_sync(
            self.invoice(1, 1, 1), self.invoice(2, 1, 1), self.invoice(3, 2, 1)
        )
        return append_and_sync

    def test_stale_keys_are_tombstoned_and_deleted(self, warehouse, resync):
        reassigned_invoice = self.invoice(1, 1, 2, account_id=8)
        null_account_invoice = self.invoice(2, 1, 2, account_id=None)
        assert resync(reassigned_invoice, null_account_invoice) == [
            (1, 8, "open"),
            (3, 7, "open"),
        ]
        tombstones_df = warehouse.read("v4_invoice_changes").filter(
            "_sdc_deleted_at IS NOT NULL"
        )
        assert collect_sorted_rows(tombstones_df, "invoice_id", "account_id") == [
            (1, 7),
            (2, 7),
        ]
        rejected_df = warehouse.read("v4_rejected_rows")
        assert collect_sorted_rows(rejected_df, "invoice_id", "missing_fields") == [
            (2, "account_id")
        ]

    def test_keeps_rows_of_cycle_missing_from_source(self, resync):
        paid_invoice = self.invoice(1, 1, 2, status="paid")
        v3_invoice = self.invoice(3, 2, 2, billing_version="3")
        assert resync(paid_invoice, v3_invoice) == [
            (1, 7, "paid"),
            (2, 7, "open"),
            (3, 7, "open"),
        ]
