"""Test reports and quality checks on small synthetic datasets against hand-calculated results."""

from decimal import Decimal

import pytest

from tallymill.plans.accounting import adjustments, closing
from tallymill.plans.quality import ledger_checks
from tallymill.plans.retail import rollups
from tallymill.plans.sales import billing_calendar, payment_requests, retention, revenue
from tallymill.sources.schemas import SOURCE_TABLES
from tests.support import Deliveries, at, collect_sorted_rows

JANUARY, MARCH = "01-01-2024", "01-03-2024"


def make_result_reader(spark, source_dir, tables):
    """Write the source tables from the given column names and rows; omitted tables are empty.

    Returns a function that runs an entry point and collects its rows in sorted order,
    optionally selecting a subset of columns.
    """
    source = Deliveries(spark, source_dir)
    for name, table_spec in SOURCE_TABLES.items():
        columns, *rows = tables.get(name, [""])
        version = {table_spec.version: "2024-06-01"} if table_spec.version else {}
        source.deliver(
            name,
            *(version | dict(zip(columns.split(), row, strict=True)) for row in rows)
        )
    return lambda entry_point, *columns: collect_sorted_rows(
        entry_point(spark, source.folder), *columns
    )


class TestSales:
    """Sales reports.

    Accounts 1 and 2 share an email flagged as a test customer in the CRM. Account 3 has a null
    email, and account 4 is flagged as a test account in the accounts table.
    """

    TABLES = {
        "accounts": [
            "id tenant_id email is_test",
            (1, "t1", "shared", False),
            (2, "t1", "shared", None),
            (3, "t3", None, False),
            (4, "t4", "real", True),
            (5, "t5", "listed", False),
        ],
        "crm_customers": [
            "id email sale sale_team is_test",
            (1, "shared", "An", "North", True),
            (2, "real", "Bình", "South", False),
            (3, None, "Chi", "South", False),
        ],
        "invoices": [
            "id account_id billing_cycle service_type status subtotal total",
            (1, 1, JANUARY, "vod", "paid", 12, 10),
            (2, 1, MARCH, "vod", "open", 5, 5),
            (3, 2, JANUARY, "vod", "paid", 10, 10),
            (4, 3, JANUARY, "vod", "paid", 20, 20),
            (5, 4, JANUARY, "vod", "paid", 99, 99),
            (6, 5, "01-13-2030", "vod", "void", 1, 1),
        ],
        "payment_requests": [
            "id tenant_id due_date topup",
            (1, "t1", "2024-01-31T20:00", 7),
            (2, "t4", "2024-01-31T20:00", 8),
            (3, "t5", "2024-02-29T16:59", 9),
            (4, "t5", "2024-02-29T17:00", 10),
        ],
        "whitelist_users": [
            "email date",
            ("listed", "2024-03-01"),
            ("listed", "2024-09-01"),
        ],
    }

    @pytest.fixture(scope="class")
    @classmethod
    def result(cls, spark, tmp_path_factory):
        return make_result_reader(spark, tmp_path_factory.mktemp("sales"), cls.TABLES)

    def test_revenue_filters_on_account_test_flag_and_reports_crm_flag(self, result):
        columns = (
            "billing_cycle",
            "email",
            "total",
            "discount",
            "first_cycle",
            "sale_name",
            "is_test",
        )
        assert result(revenue.publish_report_revenue, *columns) == [
            (JANUARY, "shared", 10, 0, JANUARY, "An", True),
            (JANUARY, "shared", 10, 2, JANUARY, "An", True),
            (JANUARY, None, 20, 0, JANUARY, None, None),
            (MARCH, "shared", 5, 0, JANUARY, "An", True),
        ]

    def test_sales_team_report_aggregates_each_rollup_level(self, result):
        assert result(revenue.query_revenue_by_sales_team) == [
            ("all", None, None, None, 1, 45, 40, 5, 2),
            ("cycle", JANUARY, None, None, 1, 40, 40, 0, 2),
            ("cycle", MARCH, None, None, 1, 5, 0, 5, 0),
            ("sale", JANUARY, "North", "An", 1, 20, 20, 0, 2),
            ("sale", JANUARY, None, None, 0, 20, 20, 0, 0),
            ("sale", MARCH, "North", "An", 1, 5, 0, 5, 0),
            ("team", JANUARY, "North", None, 1, 20, 20, 0, 2),
            ("team", JANUARY, None, None, 0, 20, 20, 0, 0),
            ("team", MARCH, "North", None, 1, 5, 0, 5, 0),
        ]

    def test_top_accounts_breaks_ties_by_lowest_id(self, result):
        assert result(revenue.query_top_accounts_by_service) == [
            (JANUARY, "vod", 1, 3, 20, 0.5),
            (JANUARY, "vod", 2, 1, 10, 0.25),
            (JANUARY, "vod", 3, 2, 10, 0.25),
            (MARCH, "vod", 1, 1, 5, 1),
        ]

    def test_one_of_three_accounts_is_retained(self, result):
        assert result(retention.query_cohort_retention) == [
            ("2024-01", 0, 3, 3, 40, 1),
            ("2024-01", 2, 3, 1, 5, 1 / 3),
        ]

    def test_billing_calendar_has_no_gaps(self, result):
        assert result(billing_calendar.publish_dim_billing_cycle) == [
            (JANUARY, "2024-01", "2023-12", "2024-02"),
            ("01-02-2024", "2024-02", "2024-01", "2024-03"),
            (MARCH, "2024-03", "2024-02", "2024-04"),
        ]

    def test_payment_requests_are_reported_per_non_test_account_until_whitelisted(
        self, result
    ):
        columns = ("email", "due_date", "topup")
        whitelisted_row = ("listed", at("2024-02-29T23:59"), 9)
        shared_email_row = ("shared", at("2024-02-01T03:00"), 7)
        overdue = result(
            payment_requests.publish_report_overdue_payment_request, *columns
        )
        assert overdue == [whitelisted_row, shared_email_row, shared_email_row]
        churn = result(
            payment_requests.publish_report_churn_customers,
            *columns,
            "type",
            "sale_team"
        )
        assert churn == [
            (*whitelisted_row, "", None),
            (*shared_email_row, "", "North"),
            (*shared_email_row, "", "North"),
        ]


class TestAccounting:
    """Accounting reports and reconciliation checks.

    Account 1 is topped up twice and charged twice. Account 2 has a null test flag.
    """

    TABLES = {
        "accounts": ["id email is_test", (1, "one", False), (2, "two", None)],
        "payments": ["id amount method", (1, 100, "card"), (2, 6, "cash")],
        "balance_adjustments": [
            "id account_id type balance_type amount payment_id invoice_id _created",
            (1, 1, "increase", None, 90, 1, None, "2024-01-31T17:00"),
            (2, 1, "increase", "gift", None, 404, None, "2024-01-31T16:00"),
            (3, 1, "decrease", "primary", 30, None, 1, "2024-02-10"),
            (4, 1, "decrease", "promotion", 4, None, 2, None),
            (5, 2, "decrease", None, 8, None, 1, "2024-02-10"),
        ],
        "invoices": [
            "id account_id billing_cycle billing_version service_type status total",
            (1, 1, JANUARY, "4", "vod", "paid", 40),
            (2, 1, JANUARY, "4", "vod", "void", 4),
            (3, 1, JANUARY, "3", "vod", "paid", "0.1"),
        ],
        "invoice_lines": [
            "id product_name total",
            (1, "vod", 25),
            (2, "lms", 10),
            (3, "domain", 5),
        ],
        "invoice_invoice_line": [
            "invoice_line_id invoice_id",
            (1, 1),
            (2, 1),
            (3, 1),
            (3, 2),
        ],
        "bills": [
            "id account_id billing_cycle service_name bill_type status total",
            (1, 1, JANUARY, "vod", "usage", "closed", 25),
            (2, 1, JANUARY, "lms", "setup", "closed", None),
            (3, 1, MARCH, "lms", "usage", "active", 50),
        ],
        "bill_lines": [
            "id bill_id total",
            (1, 1, "24.9"),
            (2, 2, "0.1001"),
            (3, 2, None),
        ],
    }

    @pytest.fixture(scope="class")
    @classmethod
    def result(cls, spark, tmp_path_factory):
        return make_result_reader(
            spark, tmp_path_factory.mktemp("accounting"), cls.TABLES
        )

    def test_increase_report_splits_by_balance_type_and_preserves_null_amounts(
        self, result
    ):
        assert result(adjustments.publish_increase_report) == [
            ("one", "2024-01", at("2024-01-31T23:00"), None, None, 0, None, None),
            ("one", "2024-02", at("2024-02-01T00:00"), "card", 90, 90, 0, None),
        ]

    def test_charges_join_only_to_issued_invoices(self, result):
        charged_at = at("2024-02-10T07:00")
        assert result(adjustments.publish_decrease_report) == [
            (3, "one", "2024-02", charged_at, "vod", JANUARY, 30, 30, 0, 1),
            (4, "one", None, None, None, None, 4, 0, 4, None),
        ]
        assert result(adjustments.publish_report_customer_usages) == [
            (3, JANUARY, "one", "vod", 1, charged_at, 30),
            (4, None, "one", None, None, None, 4),
        ]
        assert result(adjustments.publish_report_monthly_customer_usages) == [
            (JANUARY, "one", 30, 0, 30),
            (None, "one", 4, 4, 0),
        ]

    def test_local_month_bounds_counts_adjustments_in_different_utc_month(self, result):
        assert result(closing.query_local_month_bounds) == [
            ("2024-01", at("2023-12-31T17:00"), at("2024-01-31T17:00"), 1, 0),
            ("2024-02", at("2024-01-31T17:00"), at("2024-02-29T17:00"), 3, 1),
        ]

    def test_bill_reconciliation_allows_difference_equal_to_tolerance(self, result):
        assert result(ledger_checks.query_recon_bills_vs_lines) == [
            (2, 1, JANUARY, 2, 0, Decimal("0.1001"), Decimal("-0.1001"))
        ]

    def test_unbilled_revenue_includes_reason(self, result):
        assert result(ledger_checks.query_recon_unbilled_v4_revenue) == [
            (JANUARY, 1, "domain", "not_metered", 1, 5),
            (JANUARY, 1, "lms", "no_bill", 1, 10),
        ]

    def test_invoice_reconciliation_includes_charges_from_all_accounts(self, result):
        assert result(ledger_checks.query_recon_invoices_vs_charges) == [
            (1, 1, 2, 40, 38, 2)
        ]

    def test_payment_reconciliation_classifies_topup_mismatches(self, result):
        assert result(ledger_checks.query_recon_payments_vs_topups) == [
            (1, "amount_differs", 100, 90, 10),
            (2, "not_credited", 6, 0, 6),
            (404, "unknown_payment", 0, 0, 0),
        ]


class TestRetail:
    """Retail rollups.

    A store in city 1 ships to three customers: one in city 1, one in city 2 and one missing
    from the customer table.
    """

    TABLES = {
        "nation": ["n_nationkey n_name", (1, "Huế"), (2, "Vinh")],
        "customer": ["c_custkey c_nationkey", (1, 1), (2, 2)],
        "supplier": ["s_suppkey s_nationkey", (1, 1), (2, 2)],
        "part": ["p_partkey p_size", (7, 3)],
        "orders": ["o_orderkey o_custkey", (1, 1), (2, 2), (3, 404)],
        "lineitem": [
            "l_orderkey l_partkey l_suppkey l_quantity l_extendedprice l_shipdate",
            *[(1, 7, 1, 1, 10, "2023-12-31T23:00")] * 2,
            (1, 7, 1, 3, 30, "2024-03-31"),
            (2, 7, 1, 4, 40, "2024-04-01"),
            (3, 7, 1, 5, 50, "2024-04-02"),
            (1, 7, 1, 6, 60, None),
        ],
    }

    @pytest.fixture(scope="class")
    @classmethod
    def result(cls, spark, tmp_path_factory):
        return make_result_reader(spark, tmp_path_factory.mktemp("retail"), cls.TABLES)

    def test_rollups_include_duplicates_and_exclude_unknown_customers(self, result):
        assert result(rollups.publish_sales_by_year) == [(2023, 2, 20), (2024, 7, 70)]
        expected_quarters = [(1, 2024, 3, 30), (2, 2024, 4, 40), (4, 2023, 2, 20)]
        assert result(rollups.publish_sales_by_quarter) == expected_quarters
        assert result(rollups.publish_all_order) == [
            (1, 1, 7, 2, 20, 202312, 2023, 4, 12),
            (1, 1, 7, 3, 30, 202403, 2024, 1, 3),
            (2, 2, 7, 4, 40, 202404, 2024, 2, 4),
        ]

    def test_sales_cube_counts_distinct_customers_per_cell(self, result):
        expected_cells = [
            (0, 2023, 1, 1, 2, 20),
            (0, 2024, 1, 1, 3, 30),
            (0, 2024, 2, 1, 4, 40),
            (2, 2023, None, 1, 2, 20),
            (2, 2024, None, 2, 7, 70),
            (4, None, 1, 1, 5, 50),
            (4, None, 2, 1, 4, 40),
            (6, None, None, 2, 9, 90),
        ]
        cube = result(rollups.query_retail_sales_cube)
        assert len(cube) == 16 and set(cube) == {
            (level + (size is None), year, city, size, *measures)
            for level, year, city, *measures in expected_cells
            for size in ("3", None)
        }

    def test_flags_shortage_for_city_without_stock(self, result):
        assert result(rollups.query_stock_vs_sales) == [
            (202312, 1, 7, 2, 2, False),
            (202403, 1, 7, 3, 3, False),
            (202404, 1, 7, 9, 0, False),
            (202404, 2, 7, 0, 4, True),
        ]
