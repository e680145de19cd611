"""Tests for month-end snapshots, the balance report and reconciliation on a hand-built ledger."""

from decimal import Decimal

import pytest

from tallymill.clock import add_months, month_close_utc
from tallymill.jobs import accountant, balances, closing
from tallymill.jobs.daily import run_daily_revenue
from tallymill.jobs.reconciliation import (
    reconcile_exports,
    run_month_end_reconciliation,
)
from tallymill.plans.accounting.balances import derive_report_customer_balances
from tallymill.plans.accounting.closing import query_receivables_aging
from tallymill.plans.quality.omissions import query_recon_unposted_balance_changes
from tallymill.sources.location import Location
from tallymill.sources.warehouse import Warehouse
from tests.support import (
    StoppedByTest,
    assert_matches,
    at,
    collect_sorted_rows,
    stopping_after,
)


def make_account(account_id, is_test=False):
    email = f"user{account_id}@example.com"
    return {
        "id": account_id,
        "email": email,
        "is_test": is_test,
        "_updated": "2023-01-01",
    }


def make_wallet(amount, updated_at, wallet_id=1, balance_type="primary"):
    balance_fields = {"balance_type": balance_type, "amount": amount}
    return {"id": wallet_id, "account_id": 1, "_updated": updated_at, **balance_fields}


def make_adjustment(posting_id, adjustment_type, amount, created_at, **overrides):
    timestamps = {"_created": created_at, "_updated": created_at}
    return {
        "id": posting_id,
        "account_id": 1,
        "type": adjustment_type,
        "amount": amount,
        **timestamps,
        **overrides,
    }


@pytest.fixture
def ledger(source):
    """Account 1 opens 2024 with 100, gains 20 in January and loses 5 at the start of February."""
    source.deliver("accounts", make_account(1), make_account(2, is_test=None))
    source.deliver(
        "balances",
        make_wallet(100, "2023-12-10"),
        make_wallet(120, "2024-01-20"),
        make_wallet(115, "2024-01-31T17:00"),
        make_wallet(999, "2023-12-10", wallet_id=2, balance_type=None),
    )
    source.deliver(
        "balance_adjustments",
        make_adjustment(1, "increase", 100, "2023-12-10"),
        make_adjustment(2, "increase", 50, "2024-01-10"),
        make_adjustment(3, "decrease", 30, "2024-01-20"),
        make_adjustment(4, "hold", 70, "2024-01-21"),
        make_adjustment(5, "decrease", 5, "2024-01-31T17:00"),
        make_adjustment(6, "increase", 8, "2024-01-10", account_id=2),
    )
    source.deliver("payments")
    source.deliver("invoices")
    return source


PRIMARY_COLUMNS = (
    "report_key",
    "primary_balance_start",
    "primary_amount_increased",
    "primary_amount_decreased",
    "primary_balance_end",
    "primary_balance_recalculated",
)


def test_report_shows_movements_between_opening_and_closing_balances(ledger):
    assert collect_sorted_rows(
        derive_report_customer_balances(ledger.catalog), *PRIMARY_COLUMNS
    ) == [
        ("12024-01", 100, 50, 30, 120, 120),
        ("12024-02", 120, 0, 5, 115, 115),
    ]


def test_missing_snapshot_defaults_to_zero_instead_of_adjacent_month(
    spark, ledger, warehouse_dir
):
    ledger.deliver(
        "balance_adjustments", make_adjustment(7, "increase", 1, "2024-04-10")
    )
    run_times = [month_close_utc(month) for month in ("2023-12", "2024-02", "2024-04")]
    balances.replay_balance_snapshots(spark, ledger.folder, warehouse_dir, run_times)
    report_df = accountant.run_monthly_report(
        spark, ledger.folder, warehouse_dir, run_times[-1]
    )
    assert collect_sorted_rows(report_df, *PRIMARY_COLUMNS) == [
        ("12024-01", 100, 50, 30, 0, 120),
        ("12024-02", 0, 0, 5, 115, -5),
        ("12024-04", 0, 1, 0, 115, 1),
    ]


def test_catch_up_matches_monthly_runs_and_is_idempotent(
    spark, dirty, warehouse, warehouse_dir
):
    for month_offset in (0, 1, 2, 2):
        run_at = month_close_utc(add_months("2024-02", month_offset))
        balances.run_balance_snapshot(spark, dirty.folder, warehouse_dir, run_at)
    backfill_warehouse = Warehouse(spark)
    for _ in range(2):
        backfill_dir = backfill_warehouse.location.path
        balances.run_month_end_catch_up(
            spark, dirty.folder, backfill_dir, "2024-02", "2024-04"
        )
    for name in (balances.HISTORY_TABLE, "balances"):
        assert collect_sorted_rows(
            backfill_warehouse.read(name)
        ) == collect_sorted_rows(warehouse.read(name))


def test_repeated_snapshot_does_not_duplicate_report_rows(spark, ledger, warehouse_dir):
    run_times = [*map(at, ["2023-12-31T17:00", "2024-01-31T17:00", "2024-02-02"])]
    history_df = balances.replay_balance_snapshots(
        spark, ledger.folder, warehouse_dir, run_times
    )
    assert collect_sorted_rows(
        history_df, "month", "primary_balance", "promotion_balance", "valid_to"
    ) == [
        ("2023-12", 100, None, None),
        ("2024-01", 115, None, None),
        ("2024-01", 120, None, run_times[2]),
    ]
    report_df = accountant.run_monthly_report(
        spark, ledger.folder, warehouse_dir, at("2024-02-03")
    )
    assert collect_sorted_rows(report_df, *PRIMARY_COLUMNS) == [
        ("12024-01", 100, 50, 30, 115, 120)
    ]


def test_late_posting_is_excluded_from_closed_month_and_reported_as_drift(
    spark, ledger, warehouse_dir
):
    ledger.deliver(
        "balance_adjustments",
        make_adjustment(7, "decrease", 1, "2024-01-25", _updated="2024-03-15"),
        make_adjustment(8, "decrease", 2, "2024-02-25", _updated="2024-03-15"),
    )
    run_times = [at("2024-02-29T23:00"), at("2024-03-31T23:00")]
    report_df = accountant.replay_monthly_reports(
        spark, ledger.folder, warehouse_dir, run_times
    )
    assert collect_sorted_rows(
        report_df, "month", "primary_amount_decreased", "run_at"
    ) == [
        ("2024-01", 30, run_times[0]),
        ("2024-02", 7, run_times[1]),
    ]
    drift_df = accountant.run_restatement_check(spark, ledger.folder, warehouse_dir)
    assert collect_sorted_rows(drift_df) == [("12024-01", "2024-01", "changed", 20, 19)]


def test_monthly_report_needs_no_source_files_after_daily_run(
    spark, dirty, warehouse_dir
):
    run_at = at("2024-04-30T23:00")
    run_daily_revenue(spark, dirty.folder, warehouse_dir, run_at)
    balances.run_month_end_catch_up(spark, dirty.folder, warehouse_dir)
    report_df = accountant.run_monthly_report(
        spark, "no such folder", warehouse_dir, run_at
    )
    expected_df = accountant.replay_monthly_reports(
        spark, dirty.folder, run_times=[run_at]
    )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(expected_df) != []


def test_snapshot_replay_is_idempotent(spark, dirty, warehouse_dir):
    for _ in range(2):
        history_df = balances.replay_balance_snapshots(
            spark, dirty.folder, warehouse_dir
        )
    assert_matches(history_df, dirty.expected("balance_snapshot_history"))


def test_reconciliation_validates_exports_and_records_finding_counts(
    spark, ledger, tmp_path, warehouse, warehouse_dir
):
    ledger.deliver("balances", make_wallet("120.1001", "2024-01-25"))
    findings_df = run_month_end_reconciliation(
        spark, ledger.folder, warehouse_dir, "2024-01"
    )
    selfcheck_finding = (
        "selfcheck",
        "user1@example.com",
        "primary",
        Decimal("-0.1001"),
    )
    assert collect_sorted_rows(findings_df) == [selfcheck_finding]
    metadata = warehouse.table("reconciliation_findings_2024_01").notes
    assert metadata["findings"] == {"selfcheck": 1, "detail": 0}

    edited_dir = tmp_path / "edited"
    for file in list(tmp_path.glob("warehouse/_exports/*/*/*.csv")):
        copy_path = edited_dir / file.parent.name / file.name
        text = file.read_text()
        copy_path.parent.mkdir(parents=True, exist_ok=True)
        copy_path.write_text(
            text.replace("30.0000", "33.0000")
            if "decreases" in copy_path.parts
            else text
        )
    assert collect_sorted_rows(reconcile_exports(Location(spark, str(edited_dir)))) == [
        ("2024-01", "detail", "user1@example.com", "primary_decreased", 3),
        ("2024-01", *selfcheck_finding),
    ]


def test_detects_manual_balance_change_in_month_without_postings(spark, ledger):
    ledger.deliver(
        "balances", make_wallet(15, "2024-04-10"), make_wallet("15.1", "2024-05-10")
    )
    changes_df = query_recon_unposted_balance_changes(spark, ledger.folder)
    assert collect_sorted_rows(changes_df) == [
        (1, "user1@example.com", "2024-04", -100, 0)
    ]


def test_detects_manual_balance_changes_across_full_date_range(spark, ledger):
    ledger.deliver(
        "balances",
        make_wallet(1, "2019-05-10"),
        make_wallet(0, "2019-06-10"),
        make_wallet(5, "2026-10-10"),
    )
    changes_df = query_recon_unposted_balance_changes(spark, ledger.folder)
    assert collect_sorted_rows(changes_df, "month", "primary_change") == [
        ("2019-06", -1),
        ("2026-10", -110),
    ]


def test_close_replay_recovers_from_crashes_and_detects_changed_closed_month(
    spark, ledger, tmp_path, warehouse, warehouse_dir
):
    ledger.deliver(
        "balance_adjustments",
        make_adjustment(7, "decrease", 1, "2024-01-25", _updated="2024-03-15"),
    )
    run_times = [at("2024-02-29T23:00"), at("2024-03-31T23:00")]
    for commits in (15, 30):
        with stopping_after(commits), pytest.raises(StoppedByTest):
            closing.replay_month_end_closes(
                spark, ledger.folder, warehouse_dir, run_times
            )
    assert warehouse.read("balance_adjustments").count() == 7

    findings_df = closing.replay_month_end_closes(
        spark, ledger.folder, warehouse_dir, run_times
    )
    assert collect_sorted_rows(findings_df) == [
        ("2024-01", "detail", "user1@example.com", "primary_decreased", 1)
    ]
    assert warehouse.table(closing.FINDINGS_TABLE).notes["findings"] == {
        "selfcheck": 0,
        "detail": 1,
    }
    month_partitions = sorted(
        file.parent.name
        for file in tmp_path.glob("warehouse/_exports/*/summary/*/*.csv")
    )
    assert month_partitions == ["for=2024-01", "for=2024-02"]


def test_receivables_aging_uses_local_dates_as_of_month_close(spark, ledger):
    def make_invoice(total, created_at, **overrides):
        timestamps = {"_created": created_at, "_updated": created_at}
        return {
            "id": total,
            "account_id": 1,
            "status": "open",
            "total": total,
            **timestamps,
            **overrides,
        }

    ledger.deliver(
        "invoices",
        make_invoice(1, "2024-04-30T17:00"),
        make_invoice(2, "2024-04-30T16:59"),
        make_invoice(4, "2024-03-02"),
        make_invoice(8, "2024-03-01"),
        make_invoice(8, "2024-03-01", status="paid", _updated="2024-05-31T17:00"),
        make_invoice(16, "2024-05-31T17:00"),
    )
    aging_df = query_receivables_aging(spark, ledger.folder, "2024-05")
    assert collect_sorted_rows(aging_df) == [(1, "user1@example.com", 4, 1, 2, 4, 8)]
