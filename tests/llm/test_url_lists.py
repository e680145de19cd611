"""Tests for point-in-time URL blocklists and allowlists. All hosts and lists are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tallymill.llm.url_lists import (
    normalize_url,
    apply_url_rules,
    build_validity_intervals,
)
from tests.llm.texts import CONFLICTING_COLUMNS
from tests.support import get_physical_plan, collect_sorted_rows

ENTRIES_SCHEMA = (
    "list_name string, verdict string, pattern string, action string, dated date"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(day_offset):
    return date(2024, 1, 1) + timedelta(day_offset)


def make_timestamp(day_offset, seconds=0):
    return datetime(2024, 1, 1) + timedelta(day_offset, seconds)


def run_screening(spark, captures, entries):
    captures = spark.createDataFrame(captures, CAPTURES_SCHEMA)
    captures = captures.select(
        "*", *(F.lit(0).alias(name) for name in CONFLICTING_COLUMNS)
    )
    return apply_url_rules(captures, spark.createDataFrame(entries, ENTRIES_SCHEMA))


def test_normalize_url_keeps_only_host_and_path(spark):
    expected = {
        " HTTPS://guest@WWW.Shop.Example.:8080/A//b/?q=/x#y": "www.shop.example/A/b",
        "shop.example:80": "shop.example",
        "http://good.example@bad.example/": "bad.example",
        "http://bad.example?next=x@good.example": "bad.example",
        "//[::1]:80/x": "[::1]/x",
        "/no/host": None,
        "": None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", normalize_url(F.col("url"))).collect()) == expected


def test_builds_validity_intervals_from_duplicate_and_out_of_order_entries(spark):
    actions = [
        ("add", 9),
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 4),
    ]
    actions += [("remove", 5), ("add", 7), ("remove", 7), ("pause", 10), (None, 11)]
    entries = [
        ("spam", "block", "a.example", action, day(day_offset))
        for action, day_offset in actions
    ]
    intervals = build_validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA))
    assert collect_sorted_rows(intervals, "valid_from", "valid_to") == [
        (day(1), day(4)),
        (day(9), None),
    ]


def find_expected_rule(entries, host, path, as_of_date):
    """Return the highest-priority matching rule by replaying entries through ``as_of_date``."""
    is_active = {}
    for name, verdict, pattern, action, entry_date in sorted(
        entries, key=lambda entry: entry[:2:-1]
    ):
        if entry_date <= as_of_date:
            is_active[verdict, name, pattern] = action == "add"
    matches = []
    for verdict, name, pattern in filter(is_active.get, is_active):
        domain, *segments = pattern.split("/")
        if (
            f".{host}".endswith(f".{domain}")
            and path.split("/")[1:][: len(segments)] == segments
        ):
            matches.append((-domain.count("."), -len(segments), verdict, name, pattern))
    return min(matches)[2:] if matches else ("unlisted", None, None)


def test_point_in_time_join_matches_reference_replay(spark):
    rng = random.Random(3)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "aa.example", "b.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(["abuse", "spam"]),
            rng.choice(["block", "block", "allow"]),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["add", "remove"]),
            day(rng.randrange(40)),
        )
        for _ in range(150)
    ]
    entries += [
        ("busy", "block", "b.example", ["add", "remove"][n % 2], day(n))
        for n in range(37)
    ]
    fetches = [
        (host, path, day_offset)
        for host in hosts
        for path in paths
        for day_offset in range(-1, 42)
    ]
    captures = [
        (
            n,
            f"https://{host}{path}",
            make_timestamp(day_offset, rng.choice([0, 86_399])),
        )
        for n, (host, path, day_offset) in enumerate(fetches)
    ]
    result = run_screening(spark, captures, entries)
    expected = [
        (n, *find_expected_rule(entries, *fetch[:2], day(fetch[2])))
        for n, fetch in enumerate(fetches)
    ]
    assert (
        collect_sorted_rows(result, "page_id", "verdict", "list_name", "pattern")
        == expected
    )
    assert {row[1] for row in expected} == {"block", "allow", "unlisted"}
    assert not re.search("EvalPython|NestedLoop|Cartesian", get_physical_plan(result))


def test_edge_case_captures_and_entries_have_defined_verdicts(spark):
    valid_entry = ("spam", "block", "b.example", "add", day(0))
    entries = [(None, "block", "a.example", "add", day(0))] * 2
    entries += [(*valid_entry[:n], None, *valid_entry[n + 1 :]) for n in range(1, 5)]
    captures = [
        *[(1, "http://a.example", make_timestamp(0))] * 2,
        (2, "http://" + "x." * 5000 + "a.example" + "/y" * 5000, make_timestamp(1)),
        (3, "http://b.example", make_timestamp(1)),
        (4, None, make_timestamp(1)),
        (5, "", make_timestamp(1)),
        (None, "http://a.example", None),
    ]
    assert collect_sorted_rows(
        run_screening(spark, captures, entries), "page_id", "verdict", "blocked", "day"
    ) == [
        *[(page_id, "block", True, 0) for page_id in (1, 1, 2)],
        (3, "unlisted", False, 0),
        *[(page_id, "unknown", False, 0) for page_id in (4, 5, None)],
    ]
    assert collect_sorted_rows(run_screening(spark, captures[:1], []), "verdict") == [
        ("unlisted",)
    ]
    assert run_screening(spark, [], entries).count() == 0
