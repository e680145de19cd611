"""Tests for the sales models' business rules, using hand-computed cases."""

import pytest

from tallymill.plans.extract.v4_invoices import query_v4_invoice_rollup
from tallymill.plans.quality import omissions
from tallymill.plans.sales import (
    accounts,
    customers,
    payment_requests,
    retention,
    revenue,
    usage,
)
from tallymill.sources.schemas import BILLING_TABLES
from tests.support import at, collect_sorted_rows

MARCH = "01-03-2024"


@pytest.fixture
def given(source):
    """Return a helper that writes source rows with overridable defaults and ids starting at 1."""
    for table_name in BILLING_TABLES:
        source.deliver(table_name)

    def write_rows(table_name, *rows, **defaults):
        defaults = {BILLING_TABLES[table_name].version: "2024-01-01", **defaults}
        source.deliver(
            table_name,
            *({"id": n, **defaults, **row} for n, row in enumerate(rows, start=1)),
        )

    return write_rows


def test_usage_sums_legacy_invoices_and_metered_bills(source, given):
    key = {"account_id": 1, "billing_cycle": MARCH}
    given(
        "invoices",
        {"status": "paid", "subtotal": 12, "total": 10},
        {"status": "paid", "total": 999, "is_trial": True},
        {"status": "open", "total": 999, "billing_version": "4.1"},
        **key,
        service_type="dbaas",
    )
    source.deliver(
        "invoice_lines",
        {"id": 1, "product_name": "dbaas", "total": 100},
        {"id": 2, "product_name": "vod", "total": 999},
    )
    links = ({"invoice_id": 3, "invoice_line_id": line_id} for line_id in (1, 1, 2))
    source.deliver("invoice_invoice_line", *links)
    given(
        "bills",
        {"total": 5000},
        {"total": 70, "account_id": None},
        {"total": 999, "service_name": "domain"},
        **key,
        service_name="dbaas",
        bill_type="usage",
        status="active",
    )
    given("bill_lines", {"bill_id": 1}, {"bill_id": 2}, subtotal=4500, total=4000)
    assert collect_sorted_rows(usage.derive_fact_usages(source.catalog)) == [
        (MARCH, 1, "dbaas", 4800, 200, 10, 4512, 4010, 502),
        (MARCH, None, "dbaas", 70, 0, 0, 0, 0, 0),
    ]


def test_start_cycle_is_compared_as_date(spark, source, given):
    cycles = [{"billing_cycle": cycle} for cycle in ("01-12-2023", MARCH, "01-01-2025")]
    given("invoices", *cycles, account_id=1, billing_version="4")
    source.deliver("invoice_lines", {"id": 1, "product_name": "vod"})
    links = (
        {"invoice_id": invoice_id, "invoice_line_id": 1} for invoice_id in (1, 2, 3)
    )
    source.deliver("invoice_invoice_line", *links)
    rollup_df = query_v4_invoice_rollup(spark, source.folder, start_cycle=MARCH)
    assert collect_sorted_rows(rollup_df, "invoice_id") == [(2,), (3,)]


def make_spending_rows(totals):
    return [
        {"billing_cycle": f"01-{month[5:]}-{month[:4]}", "total": total}
        for month, total in totals.items()
    ]


def test_growth_skips_missing_months_and_preserves_null_previous_total(source, given):
    totals = {"2023-12": 10, "2024-03": 25, "2024-04": None, "2024-05": 7}
    given("invoices", *make_spending_rows(totals), status="open")
    growth_df = usage.fact_growth(usage.derive_fact_usages(source.catalog))
    assert collect_sorted_rows(
        growth_df, "billing_month", "previous_total", "growth_amount_total"
    ) == [
        ("2023-12", 0, 10),
        ("2024-03", 10, 15),
        ("2024-04", 25, None),
        ("2024-05", None, None),
    ]


def test_classifies_all_revenue_movement_types(spark, source, given):
    months = ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-06"]
    given("accounts", {})
    totals = dict(zip(months, [5, 8, 8, 6, -1, 4]))
    given("invoices", *make_spending_rows(totals), status="paid", account_id=1)
    movements_df = retention.query_revenue_movements(spark, source.folder)
    movement_types = ["new", "grown", "flat", "shrunk", "lost", "returned"]
    changes = [5, 3, 0, -2, -6, 4]
    assert collect_sorted_rows(movements_df, "month", "movement", "change") == list(
        zip(months, movement_types, changes)
    )


def test_first_cycle_uses_earliest_eligible_invoice(source, given):
    given(
        "invoices",
        {"account_id": 1, "billing_cycle": "undated", "_created": None},
        {"account_id": 1, "billing_cycle": "trial", "is_trial": True},
        {"account_id": 1, "billing_cycle": "first of a tie"},
        {"account_id": 1, "billing_cycle": "second of a tie"},
        {"account_id": 2},
        status="open",
        _created="2024-02-29T17:00",
    )
    first_cycles_df = accounts.dim_first_cycle(source.catalog.current("invoices"))
    assert collect_sorted_rows(first_cycles_df) == [(1, "first of a tie"), (2, MARCH)]


def test_every_active_request_is_in_fact_table_or_has_drop_reason(spark, source, given):
    tenants = ("dated", "always", "never")
    given(
        "accounts",
        *(
            {"tenant_id": tenant, "email": f"{tenant}@example.com"}
            for tenant in tenants
        ),
    )
    dates = (None, "2024-03-01", "2024-09-01")
    source.deliver(
        "whitelist_users",
        *({"email": "dated@example.com", "date": day} for day in dates),
        {"email": "always@example.com"},
        {"email": "NEVER@example.com"},
    )
    given(
        "payment_requests",
        {"tenant_id": "dated"},
        {"tenant_id": "dated", "due_date": "2024-02-29T17:00"},
        *({"tenant_id": tenant} for tenant in ("always", "never", "nobody", None)),
        due_date="2024-02-29T16:59",
    )
    fact_df = payment_requests.derive_fact_payment_requests(source.catalog)
    due_date = "2024-02-29T23:59"
    assert collect_sorted_rows(fact_df, "account_id", "due_date") == [
        (1, at(due_date)),
        (3, at(due_date)),
    ]
    dropped_df = omissions.query_recon_dropped_payment_requests(spark, source.folder)
    assert collect_sorted_rows(dropped_df, "request_id", "reason") == [
        (2, "whitelisted"),
        (3, "whitelisted"),
        (5, "unknown_tenant"),
        (6, "no_tenant"),
    ]


def test_revenue_is_attributed_to_owner_as_of_month_end(spark, source, given):
    given("accounts", {"email": "a@example.com"})
    totals = {"2023-12": 1, "2024-01": 2, "2024-02": 4}
    given("invoices", *make_spending_rows(totals), status="paid", account_id=1)
    given(
        "crm_customers",
        {"sale": "first", "extracted_at": "2024-01-10"},
        {"sale": "second", "extracted_at": "2024-01-31T17:00"},
        {"sale": "first", "extracted_at": "2024-01-31T17:00:01"},
        {
            "sale": "first",
            "extracted_at": "2024-02-10",
            "customer_type": "opens no version",
        },
        id=1,
        email="a@example.com",
    )
    attributed_df = revenue.query_revenue_by_owner_at_cycle(spark, source.folder)
    assert collect_sorted_rows(attributed_df, "total", "sale_name") == [
        (1, None),
        (2, "second"),
        (4, "first"),
    ]
    current_df = customers.derive_dim_customer(source.catalog)
    assert collect_sorted_rows(current_df, "customer_type", "valid_from") == [
        (None, at("2024-01-31T17:00:01"))
    ]


def test_unowned_revenue_reports_reason_for_missing_owner(spark, source, given):
    emails = [
        None,
        *(f"{name}@example.com" for name in ("vacant", " Owned", "new", "owned")),
    ]
    given("accounts", *({"email": email} for email in emails))
    given("invoices", *({"account_id": n} for n in range(1, 6)), status="paid", total=3)
    given(
        "crm_customers", {"email": emails[1]}, {"email": emails[4], "sale": "somebody"}
    )
    unowned_df = omissions.query_recon_unowned_revenue(spark, source.folder)
    assert collect_sorted_rows(
        unowned_df, "account_id", "reason", "crm_email", "total"
    ) == [
        (1, "no_email", None, 3),
        (2, "no_salesperson", emails[1], 3),
        (3, "email_differs", emails[4], 3),
        (4, "not_in_crm", None, 3),
    ]
