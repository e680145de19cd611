"""Small synthetic test tables in which nearly every row is an edge case.

Values are sampled from short lists to produce key collisions, dangling foreign keys, timestamps
on and around every cut-off, and frequent nulls in every nullable column.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from tallymill.clock import ONE_MICROSECOND

_CUT_OFFS = (
    "2023-12-31T17:00",
    "2024-01-15T08:00",
    "2024-01-15T09:00",
    "2024-01-31T17:00",
    "2024-02-05T03:00",
    "2024-02-20T03:00",
    "2024-02-29T17:00",
    "2024-03-31T17:00",
    "2024-03-31T19:00",
    "2024-04-01T00:00",
    "2024-04-30T17:00",
    "2024-04-30T19:00",
    "2024-04-30T23:00",
    "2024-05-31T17:00",
    "2024-05-31T19:00",
    "2024-05-31T23:00",
    "2024-06-01T17:00",
    "2024-06-02T19:00",
    "2024-06-03T19:00",
    "2024-06-30T17:00",
    "2024-06-30T23:00",
)
_TIMES = [
    datetime(2022, 5, 20),
    *(
        datetime.fromisoformat(cutoff) + ONE_MICROSECOND * offset
        for cutoff in _CUT_OFFS
        for offset in (-1, 0, 1)
    ),
    datetime(2024, 8, 15),
]
_CREATED = [None, None, *_TIMES, *_TIMES[4:10] * 4]
_MONEY = [
    None,
    *map(
        Decimal,
        ("0", "0.1", "0.1001", "-7.5", "20", "20.1", "1234.5678", "9999999999999.9999"),
    ),
]
_FLAGS = [None, True, False, False, False]
_EMAILS = [
    None,
    "",
    " ",
    "an@example.com",
    "An@example.com",
    "an@example.com ",
    "bình@example.com",
    'odd,"name"@example.com',
    *(f"user{number}@example.com" for number in range(4)),
]
_TENANTS = [None, "", "an@example.com", *(f"t{number}" for number in range(9))]
_CYCLES = [
    None,
    "",
    "01-13-2024",
    "1-3-2024",
    "01-03-2024\n",
    " 01-03-2024",
    "01-01-2023",
    "01-02-2023",
    *[
        "01-12-2023",
        "01-01-2024",
        "01-03-2024",
        "01-04-2024",
        "01-05-2024",
        "01-06-2024",
    ]
    * 2,
]
_SERVICES = [None, "", " ", "DBAAS", "a|b", "domain", *["cloud_server", "dbaas"] * 4]
_BALANCE_TYPES = [None, "", "Primary", "gift", "promotion", "primary", "primary"]
_TEXTS = [
    None,
    "",
    " padded ",
    'comma, "quote"',
    "two\nlines\r\n",
    "back\\slash\\",
    "đối soát",
]
_DETAILS = [
    None,
    "",
    "[]",
    "{}",
    '{"fee": 1',
    '{"paid_at": "2024-03-01T06:30:00+07:00", "fee": "12.5", "tags": ["a", "ư"], "other": {}}',
    '{"paid_at": "2024-02-30T00:00:00Z", "value_date": "2024-02-29", "attempts": -1}',
    '{"verified": "true", "attempts": "007", "tags": [], "fee": null}',
    '{"verified": 1, "fee": 0.00001, "tags": ["a", 2], "value_date": ""}',
]
_SHIPPED = [
    None,
    *(datetime(*day) for day in [(1995, 12, 31, 23), (1996, 1, 1), (1996, 7, 4)]),
]
_FLOATS = [None, 0.0, -2.0, 1.5, 40.25]


def _ids(count: int) -> list[int | None]:
    """Return foreign key values: null, every id below ``count`` and one nonexistent id."""
    return [None, *range(count + 1)]


_AMOUNTS = {"subtotal": _MONEY, "total": _MONEY}
_ACCOUNT_IDS = [*_ids(16), *[1] * 8]
_DAYS = [None, *(date(2024, 3, day) for day in (1, 2, 9))]
_RECORD_SOURCES = [
    *(f"custdb_{name}" for name in ("cities", "customers")),
    *(
        f"salesdb_{name}"
        for name in ("cities", "customers", "stores", "products", "orders")
    ),
]
_LINK_SOURCES = [
    *(f"custdb_{name}_customers" for name in ("tour", "mail")),
    *(f"salesdb_{name}" for name in ("order_items", "stock")),
]

# Table name -> (version column, number of ids, candidate values for each other column).
_VERSIONED_TABLE_SPECS = {
    "accounts": (
        "_updated",
        16,
        {
            "tenant_id": _TENANTS,
            "email": _EMAILS,
            "payment_type": [None, "prepaid", "postpaid"],
            "is_test": _FLAGS,
            "_created": _CREATED,
        },
    ),
    "crm_customers": (
        "extracted_at",
        40,
        {
            "email": _EMAILS[:4] + _EMAILS[6:-1],
            "customer_code": [None, ""],
            "customer_type": [None, "company", "person"],
            "sale": [None, "Ánh", "Dũng"],
            "sale_team": [None, "north"],
            "is_test": _FLAGS,
        },
    ),
    "invoices": (
        "_updated",
        400,
        {
            "account_id": _ACCOUNT_IDS,
            "service_type": _SERVICES,
            "status": [None, "Paid", "void", "draft", *["open", "paid"] * 4],
            "billing_cycle": _CYCLES,
            "is_trial": _FLAGS,
            "billing_version": [None, "", "v4", "3", "3.2", "4", "4.1", "40"],
            **_AMOUNTS,
            "_created": _CREATED,
        },
    ),
    "bills": (
        "_updated",
        300,
        {
            "account_id": _ACCOUNT_IDS,
            "service_name": _SERVICES,
            "billing_cycle": _CYCLES,
            "bill_type": [None, "setup", *["usage"] * 6],
            "status": [None, "cancelled", *["active", "closed"] * 3],
            **_AMOUNTS,
            "_created": _CREATED,
        },
    ),
    "bill_lines": (
        "_updated",
        400,
        {"bill_id": _ids(300) + [None, 1] * 20, **_AMOUNTS},
    ),
    "balance_adjustments": (
        "_updated",
        500,
        {
            "account_id": _ACCOUNT_IDS,
            "invoice_id": _ids(400) + [None] * 80,
            "payment_id": _ids(40) + [None] * 10,
            "balance_type": _BALANCE_TYPES,
            "type": [None, "hold", "Increase", *["increase", "decrease"] * 4],
            "amount": _MONEY,
            "account_balance": _MONEY,
            "_created": _CREATED,
        },
    ),
    "balances": (
        "_updated",
        60,
        {"account_id": _ACCOUNT_IDS, "balance_type": _BALANCE_TYPES, "amount": _MONEY},
    ),
    "payments": (
        "_updated",
        40,
        {
            "account_id": _ACCOUNT_IDS,
            "amount": _MONEY,
            "method": _TEXTS,
            "notes": _TEXTS,
            "details": _DETAILS,
            "_created": _CREATED,
        },
    ),
    "payment_requests": (
        "_updated",
        120,
        {
            "tenant_id": _TENANTS,
            "billing_cycle": _CYCLES,
            "month": [None, "2024-01"],
            "due_date": _CREATED,
            **dict.fromkeys(
                ("balance", "primary_balance", "promotion_balance"), _MONEY
            ),
            **dict.fromkeys(("topup", "this_month_debt", "other_month_debt"), _MONEY),
            "_sdc_deleted_at": [None, None, None, datetime(2024, 2, 2)],
        },
    ),
}

# Table name -> (unique key column or None, row count, candidate values for each other column).
_UNVERSIONED_TABLE_SPECS = {
    "invoice_lines": ("id", 300, {"product_name": _SERVICES, **_AMOUNTS}),
    "invoice_invoice_line": (
        None,
        900,
        {"invoice_line_id": _ids(300), "invoice_id": _ids(400)},
    ),
    "whitelist_users": (
        None,
        9,
        {"email": _EMAILS, "date": [None, date(2024, 2, 1), date(2024, 5, 1)]},
    ),
    "region": ("r_regionkey", 2, {"r_name": ["North", "South"]}),
    "nation": (
        "n_nationkey",
        3,
        {"n_name": ["Huế", "District 1"], "n_regionkey": [0, 1]},
    ),
    "customer": (
        "c_custkey",
        14,
        {
            "c_name": [None, "", "KH007", "7", "-1.2", "٣", "KH2147483648"],
            "c_nationkey": _ids(3),
        },
    ),
    "supplier": (
        "s_suppkey",
        8,
        {"s_name": [None, "CH1", "2147483647"], "s_nationkey": _ids(3)},
    ),
    "part": (
        "p_partkey",
        8,
        {"p_name": _TEXTS, "p_size": [None, 1, 20], "p_retailprice": _FLOATS},
    ),
    "orders": ("o_orderkey", 30, {"o_custkey": _ids(14), "o_orderdate": _SHIPPED}),
    "lineitem": (
        None,
        400,
        {
            "l_orderkey": range(32),
            "l_partkey": _ids(8),
            "l_suppkey": _ids(8),
            "l_quantity": _FLOATS,
            "l_extendedprice": _FLOATS,
            "l_shipdate": _SHIPPED,
        },
    ),
    "tour_customers": (None, 8, {"customer_id": _ids(14)}),
    "post_customers": (None, 8, {"customer_id": _ids(14)}),
    "retail_records": (
        "id",
        120,
        {
            "source_table": _RECORD_SOURCES,
            "name": [None, " ", "Walk-in", "Đào", "DAO ", "Lan"],
            "state": [None, "", "North", "South"],
            **dict.fromkeys(("city_id", "customer_id"), _ids(120)),
            "first_order_date": _DAYS,
        },
    ),
    "retail_links": (
        None,
        200,
        {
            "source_table": _LINK_SOURCES,
            **dict.fromkeys(
                ("order_id", "product_id", "store_id", "customer_id"), _ids(120)
            ),
            "quantity": [None, -1, 2],
            "price": _MONEY,
            "recorded_on": _DAYS,
        },
    ),
}


def generate_dirty_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    """Generate all source tables, adding 10% duplicate rows and shuffling where keys may repeat."""
    rng, tables = random.Random(seed), {}

    def generate_row(column_choices: dict) -> dict:
        return {
            column: rng.choice(choices) for column, choices in column_choices.items()
        }

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    for name, (version_column, count, column_choices) in _VERSIONED_TABLE_SPECS.items():
        rows = []
        for record_id in range(count):
            record = generate_row(column_choices)
            for timestamp in sorted(rng.sample(_TIMES, rng.choice([1, 1, 2, 3, 5]))):
                record |= {
                    key: value
                    for key, value in generate_row(column_choices).items()
                    if rng.random() < 0.3
                }
                rows.append({"id": record_id, version_column: timestamp, **record})
        tables[name] = add_duplicates_and_shuffle(rows)
    for name, (key, count, column_choices) in _UNVERSIONED_TABLE_SPECS.items():
        rows = [
            generate_row(column_choices) | ({key: row_id} if key else {})
            for row_id in range(count)
        ]
        tables[name] = rows if key else add_duplicates_and_shuffle(rows)
    tables["late_deliveries"] = [
        {
            f"{name[:-1]}_id": row["id"],
            "_updated": row[version_column],
            "arrived_at": rng.choice(later_times),
        }
        for name, (version_column, count, _) in _VERSIONED_TABLE_SPECS.items()
        for row in rng.choices(tables[name], k=count // 2)
        if (
            later_times := [
                timestamp for timestamp in _TIMES if timestamp > row[version_column]
            ]
        )
    ]
    return tables
