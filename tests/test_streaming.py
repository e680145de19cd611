"""Tests that streaming results are independent of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.sources.schemas import SOURCE_TABLES
from tallymill.sources.warehouse import Table
from tallymill.streaming.accruals import stream_usage_accrual
from tallymill.streaming.customers import stream_customer_history
from tallymill.streaming.invoices import stream_invoice_upsert
from tallymill.streaming.movements import stream_daily_balance_movements
from tallymill.streaming.payment_requests import stream_open_payment_requests
from tallymill.streaming.topups import stream_topup_matching
from tests.support import at, collect_sorted_rows

# Maps each stream to the name of its reference SQL query and its streaming input tables.
STREAMS = {
    stream_invoice_upsert: ("current_invoices", ["invoices"]),
    stream_open_payment_requests: ("open_payment_requests", ["payment_requests"]),
    stream_daily_balance_movements: (
        "daily_balance_movements",
        ["balance_adjustments"],
    ),
    stream_usage_accrual: ("usage_accrual", ["bill_lines"]),
    stream_topup_matching: ("topup_matches", ["payments", "balance_adjustments"]),
    stream_customer_history: ("customer_history", ["crm_customers"]),
}

parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


def test_stream_with_trigger_interval_ingests_new_files_while_running(spark, source):
    source.deliver("invoices", {"id": 1, "_updated": "2024-06-01"})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_invoice_upsert, spark, source.folder, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            source.deliver("invoices", {"id": 2, "_updated": "2024-06-01"})
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "id") == [(1,), (2,)]


@pytest.fixture
def after(spark, source, warehouse_dir):
    """Return a helper that writes source rows, runs a stream and returns its result."""

    def ingest_rows(stream, table, *rows):
        source.deliver(table, *rows)
        return stream(spark, source.folder, warehouse_dir)

    return ingest_rows


def make_record(table, record_id, day):
    """Build a source row whose tenant, email or payment is unique to `record_id`."""
    timestamp = f"2024-06-{day:02d}"
    name = f"name {record_id}"
    return {"id": record_id, SOURCE_TABLES[table].version: timestamp} | {
        "payment_requests": {"tenant_id": name, "topup": day},
        "crm_customers": {"email": name, "sale": timestamp},
        "payments": {"_created": timestamp},
        "balance_adjustments": {
            "payment_id": record_id,
            "type": "increase",
            "_created": timestamp,
        },
    }[table]


def test_deleted_request_is_restored_only_by_newer_version(after):
    def ingest_request(day, **columns):
        row = {"id": 1, "_updated": f"2024-06-{day:02d}", **columns}
        return collect_sorted_rows(
            after(stream_open_payment_requests, "payment_requests", row), "tenant_id"
        )

    assert ingest_request(1, tenant_id="a") == [("a",)]
    assert ingest_request(3, _sdc_deleted_at="2024-06-03") == []
    assert ingest_request(2, tenant_id="a") == []
    assert ingest_request(4, tenant_id="b") == [("b",)]


def test_late_arriving_extract_splits_history_version(after):
    def ingest_extracts(*assignments):
        extracts = (
            {"id": 1, "email": "e", "extracted_at": ts, "sale": owner}
            for ts, owner in assignments
        )
        history_df = after(stream_customer_history, "crm_customers", *extracts)
        return collect_sorted_rows(history_df, "valid_from", "sale", "valid_to")

    first = at("2023-12-01")
    second = at("2023-12-20")
    third = at("2024-01-10")
    assert ingest_extracts((first, "a"), (third, "a")) == [(first, "a", None)]
    assert ingest_extracts((second, "b")) == [
        (first, "a", second),
        (second, "b", third),
        (third, "a", None),
    ]


def test_topup_matching_handles_early_and_retracted_credit(source, after):
    def ingest_and_match(table, row):
        return collect_sorted_rows(
            after(stream_topup_matching, table, row), "payment_id", "adjustment_id"
        )

    credit = {
        "id": 9,
        "payment_id": 1,
        "type": "increase",
        "_created": "2024-06-01T11:00",
    }
    payment = {"id": 1, "_created": "2024-06-01T10:00", "_updated": "2024-06-01"}
    source.deliver("payments")
    assert (
        ingest_and_match("balance_adjustments", credit | {"_updated": "2024-06-01"})
        == []
    )
    assert ingest_and_match("payments", payment) == [(1, 9)]
    retracted_credit = credit | {"type": "hold", "_updated": "2024-06-02"}
    assert ingest_and_match("balance_adjustments", retracted_credit) == [(1, None)]


def test_accruals_apply_bill_corrections_only_on_reload(
    spark, source, warehouse_dir, after
):
    bill = {"id": 1, "bill_type": "usage", "status": "active"}
    source.deliver("bills", bill | {"account_id": 1, "_updated": "2024-06-01"})
    line = {"id": 1, "bill_id": 1}
    after(
        stream_usage_accrual,
        "bill_lines",
        line | {"total": 5, "_updated": "2024-06-01"},
    )

    source.deliver("bills", bill | {"account_id": 2, "_updated": "2024-06-02"})
    unrated_df = after(
        stream_usage_accrual, "bill_lines", line | {"_updated": "2024-06-02"}
    )
    assert collect_sorted_rows(unrated_df, "account_id", "line_count", "total") == [
        (1, 1, None)
    ]
    reloaded_df = stream_usage_accrual(
        spark, source.folder, warehouse_dir, reload_bills=True
    )
    assert collect_sorted_rows(reloaded_df, "account_id", "line_count", "total") == [
        (2, 1, None)
    ]
