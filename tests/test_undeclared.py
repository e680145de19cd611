"""Tests for syncing tables whose schemas are discovered from the source."""

import pytest

from tallymill.jobs.undeclared import sync_tables
from tests.support import at, run_with_simulated_crashes, collect_sorted_rows

EARLY = at("2024-06-01T00:00:00.000001")
LATE = at("2024-06-01T00:00:00.000002")


@pytest.fixture
def sync(spark, warehouse):
    def sync_and_read(schema, *rows, keys=("*.id",)):
        source = {
            "plans": spark.createDataFrame(list(rows), schema),
            "unselected": None,
        }
        selection = ["plans.n*", "never_delivered.*"]
        run_with_simulated_crashes(
            lambda: sync_tables(source, warehouse, selection, keys, ["*.at"])
        )
        return warehouse.read("plans")

    return sync_and_read


def test_upserts_rows_at_or_after_bookmark_and_adds_new_columns(sync):
    first_batch = [
        (1, EARLY, "a", 0),
        (2, LATE, "b", 0),
        (2, EARLY, "z", 0),
        (None, None, "c", 0),
    ]
    assert (
        sync(
            "id long, at timestamp_ntz, name string, unselected int", *first_batch
        ).count()
        == 3
    )
    second_batch = [
        (1, EARLY, "behind"),
        (2, LATE, "read again"),
        (900, LATE, "new"),
        (None, None, "undated"),
    ]
    assert collect_sorted_rows(
        sync("id long, at timestamp_ntz, note string", *second_batch)
    ) == [
        (1, EARLY, "a", None),
        (2, LATE, None, "read again"),
        (900, LATE, None, "new"),
        (None, None, "c", None),
    ]


def test_supports_type_widening_with_composite_key(sync):
    keys = ["plans.region", "plans.code"]
    sync(
        "region string, code int, number int",
        *(("r", code, 1) for code in range(600)),
        keys=keys
    )
    synced_df = sync(
        "region string, code long, number double", ("r", 7, 0.5), keys=keys
    )
    assert collect_sorted_rows(synced_df.groupBy("number").count()) == [
        (0.5, 1),
        (1, 599),
    ]


def test_rejects_table_missing_key_column(sync):
    with pytest.raises(ValueError, match="as its key"):
        sync("name string", ("a",))
