"""Tests for strict JSON type validation. The invalid payloads are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallymill.operators.conform import conform_json
from tallymill.plans.extract.payment_details import publish_payment_details
from tests.support import at, collect_sorted_rows

# Data type -> (valid JSON values mapped to their parsed results, invalid JSON values).
CASES = {
    "timestamp_ntz": (
        {
            '"2024-03-01T06:30:00"': at("2024-03-01T06:30"),
            '"2024-03-01T06:30:00Z"': at("2024-03-01T06:30"),
            '"2024-03-01T06:30:00+07:00"': at("2024-02-29T23:30"),
            '"2024-03-01T06:30:00-00:30"': at("2024-03-01T07:00"),
        },
        [
            '"2023-02-29T00:00:00"',
            '"2024-03-01T24:00:00"',
            '"2024-03-01 06:30:00"',
            "1709274600",
        ],
    ),
    "date": (
        {'"2024-02-29"': date(2024, 2, 29)},
        ['"2024-02-30"', '"2024-2-9"', "20240229"],
    ),
    "int": (
        {"0": 0, '"007"': 7, "999999999": 999999999},
        ["1000000000", "-1", "1.5", "2.0", '" 1"', "true"],
    ),
    "decimal(18,4)": (
        {
            "12.5": Decimal("12.5"),
            '"-0.0001"': Decimal("-0.0001"),
            "99999999999999.9999": Decimal("99999999999999.9999"),
            "1.5e3": Decimal(1500),
            "0e-400": Decimal(0),
        },
        ["0.00001", "100000000000000", '"1,000"', '"NaN"', "1e-9", "1e-400"],
    ),
    "double": ({"0.25": 0.25, '"1e2"': 100.0}, ['"Infinity"']),
    "boolean": ({"true": True, '"false"': False}, ['"yes"', '"TRUE"', "1"]),
    "array<string>": (
        {"[]": [], '["b", "", "đối soát"]': ["b", "", "đối soát"]},
        ['"auto"', '["a", 1]', '["a", null]', '"[]"'],
    ),
}


def run_conform_json(spark, payloads, field_types, *columns):
    df = spark.createDataFrame([(payload,) for payload in payloads], "reply string")
    return [
        *map(tuple, conform_json(df, "reply", field_types).select(*columns).collect())
    ]


@pytest.mark.parametrize("kind", CASES)
def test_accepts_only_values_of_declared_type(spark, kind):
    valid_cases, invalid_values = CASES[kind]
    invalid_values = [*invalid_values, '""', "{}"]
    payloads = [
        f'{{"field": {value}}}' for value in [*valid_cases, "null", *invalid_values]
    ]
    assert run_conform_json(spark, payloads, f"field {kind}", "field", "status") == [
        *((value, "ok") for value in valid_cases.values()),
        (None, "ok"),
        *[(None, "rejected")] * len(invalid_values),
    ]


def test_payload_must_be_single_complete_json_object(spark):
    payloads = [
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{'a': 1}",
    ]
    assert run_conform_json(
        spark, [None, " {} ", *payloads], "a int", "a", "status", "bad_fields"
    ) == [
        (None, "missing", ""),
        (None, "ok", ""),
        *[(None, "malformed", "")] * len(payloads),
    ]


def test_duplicate_keys_resolve_to_last_value(spark):
    payloads = [
        '{"attempts": 3, "x": 1, "x": 2}',
        '{"attempts": 3, "x": {"a": 1, "a": 2}}',
        '{"attempts": "many", "attempts": 3}',
        '{"fee": 1, "attempts": 3, "fee": null}',
        '{"fee": {"attempts": 1, "attempts": 2}, "attempts": 3}',
    ]
    assert run_conform_json(
        spark, payloads, "attempts int, fee int", "attempts", "fee", "status"
    ) == [
        *[(3, None, "ok")] * 4,
        (3, None, "rejected"),
    ]


def test_rejected_row_keeps_valid_fields_and_lists_bad_fields_sorted(spark):
    payload = '{"z": "x", "m": 5, "a": [], "unlisted": "x"}'
    assert run_conform_json(
        spark, [payload], "z int, m int, a int", "m", "bad_fields"
    ) == [(5, "a,z")]


def test_does_not_coerce_between_strings_and_objects(spark):
    payloads = [
        '{"text": "", "object": {"a": 1}}',
        '{"text": {"a": 1}, "object": "{}"}',
    ]
    assert run_conform_json(
        spark, payloads, "text string, object variant", "text", "bad_fields"
    ) == [
        ("", ""),
        (None, "object,text"),
    ]


def test_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        run_conform_json(spark, ["{}"], "a binary", "a")


def test_invalid_payloads_are_quarantined_with_raw_text(
    spark, source, warehouse, warehouse_dir
):
    payloads = [None, "{}", '{"fee"', '{"fee": "free"}']
    source.deliver(
        "payments",
        *(
            {"id": n, "details": payload, "_updated": "2024-01-01"}
            for n, payload in enumerate(payloads)
        ),
    )
    assert publish_payment_details(spark, source.folder, warehouse_dir).count() == 4
    assert collect_sorted_rows(warehouse.read("payment_details_quarantine")) == [
        (2, "malformed", "", payloads[2]),
        (3, "rejected", "fee", payloads[3]),
    ]
