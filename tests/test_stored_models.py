"""Tests for rebuilding and publishing materialized models."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tallymill.jobs.models import MODEL_NAMES
from tallymill.jobs.publication import run_daily_publication, run_publication
from tallymill.jobs.rebuild import (
    LAYERS,
    replay_model_rebuild,
    run_model_rebuild,
    select_models,
)
from tests.support import (
    StoppedByTest,
    run_with_simulated_crashes,
    collect_sorted_rows,
    stopping_after,
)


def test_model_layers_are_topologically_sorted():
    pending_models = {model.name for layer in LAYERS for model in layer}
    for layer in LAYERS:
        assert not pending_models & {name for model in layer for name in model.inputs}
        pending_models -= {model.name for model in layer}


def test_plus_suffix_selects_all_downstream_models():
    assert select_models(["fact_usages"]) == {"fact_usages"}
    assert select_models(["fact_usages+ dim_invoices+"]) == {
        "fact_usages",
        "fact_growth",
        "report_revenue",
        "dim_invoices",
        "report_decrease_balance_adjustments",
        "report_customer_usages",
        "report_monthly_customer_usages",
    }


@pytest.mark.parametrize(
    ("other", "error"), [("typo+", ValueError), ("fact_growth", FileNotFoundError)]
)
def test_invalid_selection_writes_no_tables(
    spark, empty, warehouse, warehouse_dir, other, error
):
    warehouse.table("accounts").replace(empty.catalog.current("accounts"))
    with pytest.raises(error):
        run_model_rebuild(spark, warehouse_dir, ["dim_accounts", other])
    assert warehouse.names() == ["accounts"]


def test_rebuild_refreshes_facts_and_reuses_existing_dimensions(
    spark, dirty, source, warehouse, warehouse_dir
):
    for name in (table_path.stem for table_path in dirty.path.iterdir()):
        source.deliver(name)
    account = {"id": 1, "is_test": False}
    source.deliver(
        "accounts",
        account | {"email": "old", "_updated": "2024-05-01"},
        account | {"email": "new", "_updated": "2024-06-01"},
    )
    for month, amount in ((5, "1.5"), (6, "20")):
        row = {"id": month, "account_id": 1, "_updated": f"2024-0{month}-01"}
        invoice = {
            "billing_cycle": f"01-0{month}-2024",
            "status": "paid",
            "total": amount,
        }
        charge = {"type": "decrease", "invoice_id": month, "amount": amount}
        source.deliver("invoices", row | invoice)
        source.deliver("balance_adjustments", row | charge)
    with stopping_after(75), pytest.raises(StoppedByTest):
        replay_model_rebuild(spark, source.folder, warehouse_dir)
    assert warehouse.read("invoices").count() == 2

    result_df = replay_model_rebuild(spark, source.folder, warehouse_dir)
    model_stats = {name: tuple(stats) for name, *stats in result_df.collect()}
    assert sorted(model_stats) == sorted(MODEL_NAMES)
    assert [*model_stats.values()].count((True, 1, 2, Decimal("21.5"))) == 7
    assert model_stats["report_increase_balance_adjustments"] == (True, 0, 0, None)
    assert model_stats["dim_invoices"] == (False, 1, 1, None)
    assert all(
        rebuilt or warehouse.table(name).version == 1
        for name, (rebuilt, *_) in model_stats.items()
    )
    charges_df = warehouse.read("report_customer_usages")
    assert collect_sorted_rows(charges_df, "email", "invoice_id") == [
        ("old", 5),
        ("old", None),
    ]


def test_interrupted_publication_is_fully_replaced_and_previous_version_archived(
    spark, tmp_path, warehouse, warehouse_dir
):
    target_dir = tmp_path / "published"
    for row_count in (3, 5, 0):
        warehouse.table("numbers", partition_by="id % 2").replace(
            spark.range(row_count)
        )
        result_df = run_with_simulated_crashes(
            lambda: run_publication(spark, warehouse_dir, str(target_dir), ["numbers"])
        )
        assert collect_sorted_rows(result_df) == [
            ("numbers", "id", "bigint", row_count, 0)
        ]
    assert sorted(
        len(pq.read_table(backup)) for backup in target_dir.glob("_replaced/*")
    ) == [3, 5]


def test_publication_does_not_overwrite_unmanaged_folder(
    spark, tmp_path, warehouse, warehouse_dir
):
    warehouse.table("numbers").replace(spark.range(3))
    (tmp_path / "numbers").mkdir()
    with pytest.raises(FileExistsError, match="left alone"):
        run_publication(spark, warehouse_dir, str(tmp_path), ["numbers"])
