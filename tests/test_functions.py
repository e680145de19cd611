"""Edge-case tests for column expressions."""

import hashlib
from datetime import UTC, date
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallymill.clock import LOCAL_ZONE
from tallymill.functions import columns, cycles, keys, local_time, money
from tests.support import at


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression over values of a given data type."""

    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_is_not_true_and_is_false_differ_on_null(evaluate):
    assert evaluate(columns.is_not_true, "boolean", [True, False, None]) == [
        False,
        True,
        True,
    ]
    assert evaluate(columns.is_false, "boolean", [True, False, None]) == [
        False,
        True,
        False,
    ]


def test_whitespace_and_zero_are_not_absent(evaluate):
    assert evaluate(columns.is_absent, "string", [None, "", " "]) == [True, True, False]
    assert evaluate(columns.is_absent, "bigint", [None, 0]) == [True, False]


def test_spelling_normalizes_case_and_whitespace(evaluate):
    inputs = ["  HÀ \t Nội\n", " ", None]
    assert evaluate(columns.spelling, "string", inputs) == ["hà nội", None, None]


def test_cycle_parsing_returns_null_for_malformed_values(evaluate):
    malformed = [
        None,
        "",
        "01-13-2024",
        "01-00-2024",
        "02-02-2024",
        "1-2-2024",
        "01-02-2024\n",
    ]
    inputs = ["01-02-2024", *malformed]
    nulls = [None] * len(malformed)
    assert evaluate(cycles.cycle_month, "string", inputs) == ["2024-02", *nulls]
    assert evaluate(cycles.cycle_start, "string", inputs) == [date(2024, 2, 1), *nulls]


def test_cycle_key_maps_date_to_billing_cycle(evaluate):
    assert evaluate(cycles.cycle_key, "date", [date(2024, 2, 29), None]) == [
        "01-02-2024",
        None,
    ]


def test_parse_cycle_rejects_malformed_input():
    with pytest.raises(ValueError, match="01-MM-YYYY"):
        cycles.parse_cycle("2023-02")


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_conversions_match_tz_database_in_any_session_zone(
    evaluate, configure, session_zone
):
    configure("spark.sql.session.timeZone", session_zone)
    # The local zone was UTC+8 in 1970, and 02:30 on 10 March 2024 falls in New York's DST gap.
    utc_times = [
        *map(
            at,
            ["1970-01-01", "2024-03-10T02:30", "2024-03-09T19:30", "2024-01-31T17:00"],
        )
    ]
    zone = ZoneInfo(LOCAL_ZONE)
    local_times = [
        ts.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None) for ts in utc_times
    ]
    assert evaluate(local_time.to_local, "timestamp_ntz", [*utc_times, None]) == [
        *local_times,
        None,
    ]
    assert evaluate(local_time.to_utc, "timestamp_ntz", local_times) == utc_times


def test_local_month_rolls_over_at_1700_utc(evaluate):
    def to_local_month(utc_col):
        return local_time.format_month(local_time.to_local(utc_col))

    utc_times = [at("2023-12-31T16:59:59.999999"), at("2023-12-31T17:00")]
    assert evaluate(to_local_month, "timestamp_ntz", utc_times) == [
        "2023-12",
        "2024-01",
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    raw_keys = ["7-Ánh", "7-", f"7-{keys.SURROGATE_NULL}"]
    hashes = evaluate(
        lambda name: keys.surrogate_key(F.lit(7), name), "string", ["Ánh", "", None]
    )
    assert hashes == [hashlib.md5(raw_key.encode()).hexdigest() for raw_key in raw_keys]


def test_account_month_key_omits_null_account_id(evaluate):
    def build_key(account_id):
        return keys.account_month_key(account_id, F.lit("2024-02"))

    assert evaluate(build_key, "bigint", [15, None]) == ["152024-02", "2024-02"]


def test_digit_key_extracts_ascii_digits_and_returns_null_on_overflow(evaluate):
    expected = {
        "CH0163": 163,
        "-1.5": 15,
        "0" * 40 + "9": 9,
        "2147483647": 2147483647,
        "2147483648": None,
        "٣": None,
        "": None,
        None: None,
    }
    assert evaluate(keys.digit_key, "string", expected) == list(expected.values())


def test_prefixed_code_pads_without_truncating(evaluate):
    codes = evaluate(
        lambda id_col: keys.prefixed_code("CH", id_col), "bigint", [163, 123456, None]
    )
    assert codes == ["CH0163", "CH123456", None]


def test_prefixed_code_rejects_negative_id_to_avoid_collisions(evaluate):
    with pytest.raises(SparkRuntimeException, match="negative id -5"):
        evaluate(lambda id_col: keys.prefixed_code("CH", id_col), "bigint", [5, -5])


def test_tolerance_is_inclusive(evaluate):
    differences = map(Decimal, ["0.1", "-0.1", "0.1001", "-0.1001"])
    results = evaluate(money.exceeds_tolerance, money.AMOUNT_TYPE, differences)
    assert results == [False, False, True, True]


def test_totals_stay_exact_beyond_amount_type_range(evaluate):
    max_amount = Decimal("99999999999999.9999")
    assert evaluate(
        money.total_of, money.AMOUNT_TYPE, [max_amount] * 1000 + [None]
    ) == [max_amount * 1000]
