"""Schema definitions for the source tables. Timestamps are timezone-naive and represent UTC."""

from dataclasses import dataclass

from tallymill.functions.money import AMOUNT_TYPE


@dataclass(frozen=True)
class SourceTable:
    """A table's DDL schema and, if it stores multiple versions per ``id``, its version column."""

    columns: str
    version: str | None = None


BILLING_TABLES = {
    "accounts": SourceTable(
        "id bigint, tenant_id string, email string, payment_type string, is_test boolean,"
        " _created timestamp_ntz, _updated timestamp_ntz",
        version="_updated",
    ),
    "crm_customers": SourceTable(
        "id bigint, email string, customer_code string, customer_type string, sale string,"
        " sale_team string, is_test boolean, extracted_at timestamp_ntz",
        version="extracted_at",
    ),
    "invoices": SourceTable(
        "id bigint, account_id bigint, service_type string, status string, billing_cycle string,"
        f" is_trial boolean, billing_version string, subtotal {AMOUNT_TYPE}, total {AMOUNT_TYPE},"
        " _created timestamp_ntz, _updated timestamp_ntz",
        version="_updated",
    ),
    "invoice_lines": SourceTable(
        f"id bigint, product_name string, subtotal {AMOUNT_TYPE}, total {AMOUNT_TYPE}"
    ),
    "invoice_invoice_line": SourceTable("invoice_line_id bigint, invoice_id bigint"),
    "bills": SourceTable(
        "id bigint, account_id bigint, service_name string, billing_cycle string,"
        f" bill_type string, status string, subtotal {AMOUNT_TYPE}, total {AMOUNT_TYPE},"
        " _created timestamp_ntz, _updated timestamp_ntz",
        version="_updated",
    ),
    "bill_lines": SourceTable(
        f"id bigint, bill_id bigint, subtotal {AMOUNT_TYPE}, total {AMOUNT_TYPE}, _updated timestamp_ntz",
        version="_updated",
    ),
    "balance_adjustments": SourceTable(
        "id bigint, account_id bigint, invoice_id bigint, payment_id bigint, balance_type string,"
        f" type string, amount {AMOUNT_TYPE}, account_balance {AMOUNT_TYPE},"
        " _created timestamp_ntz, _updated timestamp_ntz",
        version="_updated",
    ),
    "balances": SourceTable(
        f"id bigint, account_id bigint, balance_type string, amount {AMOUNT_TYPE},"
        " _updated timestamp_ntz",
        version="_updated",
    ),
    "payments": SourceTable(
        f"id bigint, account_id bigint, amount {AMOUNT_TYPE}, method string, notes string,"
        " details string, _created timestamp_ntz, _updated timestamp_ntz",
        version="_updated",
    ),
    "payment_requests": SourceTable(
        "id bigint, tenant_id string, billing_cycle string, month string, due_date timestamp_ntz,"
        f" balance {AMOUNT_TYPE}, primary_balance {AMOUNT_TYPE}, promotion_balance {AMOUNT_TYPE},"
        f" topup {AMOUNT_TYPE}, this_month_debt {AMOUNT_TYPE}, other_month_debt {AMOUNT_TYPE},"
        " _updated timestamp_ntz, _sdc_deleted_at timestamp_ntz",
        version="_updated",
    ),
    "whitelist_users": SourceTable("email string, date date"),
    "late_deliveries": SourceTable(
        "arrived_at timestamp_ntz, _updated timestamp_ntz, account_id bigint,"
        " crm_customer_id bigint, invoice_id bigint, bill_id bigint, bill_line_id bigint,"
        " balance_adjustment_id bigint, balance_id bigint, payment_id bigint,"
        " payment_request_id bigint"
    ),
}

RETAIL_TABLES = {
    "region": SourceTable("r_regionkey int, r_name string"),
    "nation": SourceTable("n_nationkey int, n_name string, n_regionkey int"),
    "customer": SourceTable(
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "supplier": SourceTable(
        "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"
    ),
    "part": SourceTable(
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,"
        " p_retailprice double"
    ),
    "orders": SourceTable(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": SourceTable(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
        " l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "tour_customers": SourceTable("customer_id bigint"),
    "post_customers": SourceTable("customer_id bigint"),
}

RETAIL_EXTRACTS = {
    "retail_records": SourceTable(
        "id bigint, name string, office_addr string, state string, recorded_on date,"
        " city_id bigint, first_order_date date, phone_number string, description string,"
        f" size string, weight double, price {AMOUNT_TYPE}, order_date date, customer_id bigint,"
        " source_table string"
    ),
    "retail_links": SourceTable(
        f"order_id bigint, product_id bigint, quantity int, price {AMOUNT_TYPE}, recorded_on date,"
        " store_id bigint, customer_id bigint, tour_guide string, postal_addr string,"
        " source_table string"
    ),
}

SOURCE_TABLES = BILLING_TABLES | RETAIL_TABLES | RETAIL_EXTRACTS
