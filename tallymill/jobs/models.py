"""Definitions and dependencies of the models built from warehouse tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallymill.jobs import first_cycles
from tallymill.jobs.stages import Stage
from tallymill.plans.accounting import adjustments, dimensions
from tallymill.plans.sales import accounts, customers, payment_requests, revenue, usage
from tallymill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A derived table, its input tables and the function that rebuilds it."""

    name: str
    inputs: Sequence[str]
    rebuild: Callable[[Warehouse], object]
    order_by: Sequence[str] = ()


def _replaced(
    plan: Callable[..., DataFrame], inputs: Sequence[str], **options: bool
) -> Model:
    """Create a full-refresh model named after ``plan``, forwarding ``options`` to the plan."""

    def rebuild(warehouse: Warehouse) -> None:
        warehouse.table(plan.__name__).replace(
            plan(*map(warehouse.read, inputs), **options)
        )

    return Model(plan.__name__, inputs, rebuild)


def _presorted_model(
    plan: Callable[..., DataFrame], inputs: Sequence[str], order_by: Sequence[str]
) -> Model:
    """Create a full-refresh model whose plan sorts early, while the rows are still narrow."""
    return replace(_replaced(plan, inputs, ordered=True), order_by=order_by)


def _replace_adjustment_fact(warehouse: Warehouse) -> None:
    """Overwrite the balance adjustment fact table, partitioned by month.

    Rebalancing is skipped: there are few months, and each task's id range spans even fewer.
    """
    adjustments_df = warehouse.table("balance_adjustments").read_by_file()
    fact_table = warehouse.table("fact_balance_adjustments", partition_by="month")
    fact_table.replace(
        adjustments.fact_balance_adjustments(adjustments_df), rebalance=False
    )


def _add_new_accounts(warehouse: Warehouse) -> None:
    first_cycles.append_first_cycles(warehouse.read("invoices"), warehouse)


# Each layer depends only on the synced tables and earlier layers. The first layer doesn't read
# the v4 invoices, so it can run concurrently with their extraction.
MODEL_LAYERS = (
    (
        Model(first_cycles.TABLE, ["invoices"], _add_new_accounts),
        Model(
            "fact_balance_adjustments",
            ["balance_adjustments"],
            _replace_adjustment_fact,
        ),
        _replaced(
            payment_requests.fact_payment_requests,
            ["payment_requests", "accounts", "whitelist_users"],
        ),
        _replaced(customers.dim_customer, ["snapshot_customers"]),
        _replaced(dimensions.dim_accounts, ["accounts"]),
        _replaced(dimensions.dim_payments, ["payments"]),
        _replaced(dimensions.dim_invoices, ["invoices"]),
    ),
    (
        _replaced(
            usage.fact_usages, ["invoices", "v4_invoices", "bills", "bill_lines"]
        ),
        _replaced(accounts.dim_sale_account, ["accounts", "dim_first_cycle"]),
        _presorted_model(
            adjustments.report_increase_balance_adjustments,
            ["fact_balance_adjustments", "dim_accounts", "dim_payments"],
            adjustments.INCREASE_ORDER,
        ),
        _presorted_model(
            adjustments.report_decrease_balance_adjustments,
            ["fact_balance_adjustments", "dim_accounts", "dim_invoices"],
            adjustments.DECREASE_ORDER,
        ),
    ),
    (
        _presorted_model(usage.fact_growth, ["fact_usages"], usage.GROWTH_ORDER),
        _replaced(
            revenue.report_revenue,
            ["fact_usages", "dim_sale_account", "dim_customer"],
            measure_accounts=True,
        ),
        _replaced(
            payment_requests.report_churn_customers,
            ["fact_payment_requests", "dim_sale_account", "dim_customer"],
        ),
        _replaced(
            payment_requests.report_overdue_payment_request,
            ["fact_payment_requests", "dim_sale_account"],
        ),
        _replaced(
            adjustments.report_customer_usages, ["report_decrease_balance_adjustments"]
        ),
        _replaced(
            adjustments.report_monthly_customer_usages,
            ["report_decrease_balance_adjustments"],
        ),
    ),
)

MODEL_NAMES = tuple(model.name for layer in MODEL_LAYERS for model in layer)


def build_model_stages(
    warehouse: Warehouse,
    model_names: Collection[str] = MODEL_NAMES,
    layers: Sequence[Sequence[Model]] = MODEL_LAYERS,
) -> list[Stage]:
    """Build one stage per layer, with a rebuild step for each of its models in ``model_names``."""
    return [
        {
            model.name: partial(model.rebuild, warehouse)
            for model in layer
            if model.name in model_names
        }
        for layer in layers
    ]
