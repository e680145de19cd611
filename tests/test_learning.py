"""Tests for the ML models: accuracy on holdout months and no leakage of future data."""

import math

import pytest

from tallymill.learning import churn, forecast, late_payment
from tallymill.learning.follow_ups import publish_churn_follow_ups
from tests.support import at, collect_sorted_rows


def is_paid_from_april(invoice):
    return invoice["status"] == "paid" and invoice["_updated"] >= at("2024-04-01")


# Backtest -> (prediction column, reference query for the other columns, source table, function
# returning row overrides that must not leak into the predictions).
BACKTESTS = {
    churn.backtest_churn_risk: (
        "score",
        "churn_outcomes",
        "invoices",
        lambda row: (
            {"status": "void"} if row["_updated"] >= at("2024-03-31T17:00") else {}
        ),
    ),
    late_payment.backtest_late_payment_risk: (
        "score",
        "late_payment_outcomes",
        "invoices",
        lambda row: {"status": "open"} if is_paid_from_april(row) else {},
    ),
    forecast.backtest_usage_forecast: (
        "forecast",
        "usage_outcomes",
        "bills",
        lambda row: {"total": 1} if row["billing_cycle"] == "01-06-2024" else {},
    ),
}

parametrize_backtests = pytest.mark.parametrize(
    "backtest", BACKTESTS, ids=lambda func: func.__name__
)


def compute_pairwise_auc(scored_df, label_col):
    rows = collect_sorted_rows(scored_df, label_col, "score")
    positives, negatives = (
        [score for label, score in rows if label is target] for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_churn_model_meets_auc_threshold(spark, large_sample):
    scored_df = churn.backtest_churn_risk(spark, large_sample.folder)
    assert compute_pairwise_auc(scored_df, "churned") >= 0.65


def test_late_payment_model_meets_auc_threshold(spark, large_sample):
    scored_df = late_payment.backtest_late_payment_risk(spark, large_sample.folder)
    assert compute_pairwise_auc(scored_df, "late") >= 0.65


def test_forecast_beats_last_month_baseline(spark, large_sample):
    rows = forecast.backtest_usage_forecast(spark, large_sample.folder).collect()
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error <= 0.97 * float(
        sum(abs(row.last_total - row.actual) for row in rows)
    )


@parametrize_backtests
def test_future_data_does_not_leak_into_predictions(spark, sample, source, backtest):
    prediction_col, _, table_name, get_overrides = BACKTESTS[backtest]
    source.deliver(
        table_name, *(row | get_overrides(row) for row in sample.rows(table_name))
    )
    original_df, modified_df = (
        backtest(spark, dataset.folder) for dataset in (sample, source)
    )
    assert collect_sorted_rows(original_df.drop(prediction_col)) != collect_sorted_rows(
        modified_df.drop(prediction_col)
    )
    predictions = [
        [row[-1] for row in collect_sorted_rows(df)]
        for df in (original_df, modified_df)
    ]
    assert predictions[0] == pytest.approx(predictions[1])


def test_scoring_uses_saved_model(spark, sample, warehouse, warehouse_dir):
    invoices_df = sample.catalog.before(at("2024-03-31T17:00")).current("invoices")
    examples_df = churn.build_churn_examples(invoices_df)
    with pytest.raises(FileNotFoundError):
        churn.score_churn(examples_df, "2024-03", warehouse)
    backtest_df = churn.backtest_churn_risk(spark, sample.folder, warehouse_dir)
    rescored_df = churn.score_churn(examples_df, "2024-03", warehouse)
    assert collect_sorted_rows(
        rescored_df, "account_id", "score"
    ) == collect_sorted_rows(backtest_df, "account_id", "score")


def test_follow_ups_list_top_accounts_per_owner_by_revenue_at_risk(
    spark, deliveries, warehouse, warehouse_dir
):
    full_df, top_two_df = (
        publish_churn_follow_ups(
            spark, deliveries.folder, warehouse_dir, "2024-03", limit
        )
        for limit in (999, 2)
    )
    examples_df = churn.build_churn_examples(deliveries.catalog.current("invoices"))
    scored_df = churn.score_churn(examples_df, "2024-03", warehouse)
    scores = dict(collect_sorted_rows(scored_df, "account_id", "score"))
    accounts_by_owner = {}
    for row in sorted(
        full_df.collect(), key=lambda row: (-row.revenue_at_risk, row.account_id)
    ):
        assert row.score == pytest.approx(scores[row.account_id])
        accounts_by_owner.setdefault((row.sale_team, row.sale_name), []).append(
            row.account_id
        )
    expected = [
        entry
        for ids in accounts_by_owner.values()
        for entry in enumerate(ids[:2], start=1)
    ]
    assert collect_sorted_rows(top_two_df, "position", "account_id") == sorted(expected)
    assert bool(expected) == bool(scores)


def test_follow_ups_infer_month_from_data_and_retrain_only_on_request(
    spark, source, warehouse, warehouse_dir
):
    def make_invoice(account_id, month):
        cycle_fields = {
            "billing_cycle": f"01-{month:02d}-2031",
            "_updated": f"2031-{month:02d}-10",
        }
        return {
            "id": account_id,
            "account_id": account_id,
            "status": "paid",
            "total": 9,
            **cycle_fields,
        }

    source.deliver(
        "invoices", make_invoice(1, 3), make_invoice(2, 4), make_invoice(3, 5)
    )
    source.deliver(
        "accounts",
        *({"id": n, "email": "e", "_updated": "2031-01-01"} for n in (1, 2, 3)),
    )
    owners = {"2031-01-01": "former", "2031-05-09": "present"}
    crm_rows = (
        {"id": 1, "email": "e", "extracted_at": day, "sale": owners[day]}
        for day in owners
    )
    source.deliver("crm_customers", *crm_rows)
    for retrain, expected_version in ((False, 1), (False, 1), (True, 2)):
        follow_ups_df = publish_churn_follow_ups(
            spark, source.folder, warehouse_dir, retrain=retrain
        )
        assert collect_sorted_rows(follow_ups_df, "account_id", "sale_name") == [
            (2, "present")
        ]
        assert warehouse.table(f"_models/{churn.MODEL}").version == expected_version
