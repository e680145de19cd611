"""Selective rebuild of models and their downstream dependents using only warehouse tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import TOTAL_TYPE, total_of
from tallymill.jobs import accountant, daily
from tallymill.jobs.models import MODEL_LAYERS, MODEL_NAMES, Model, build_model_stages
from tallymill.jobs.stages import has_finished, run_steps
from tallymill.operators.joins import union_all
from tallymill.periods import END_OF_MAY
from tallymill.sources.warehouse import Table, Warehouse

LAYERS = (
    *MODEL_LAYERS,
    (
        Model(
            accountant.REPORT_TABLE,
            accountant.INPUT_TABLES,
            accountant.merge_from_stored,
        ),
    ),
)
MODELS = tuple(model for layer in LAYERS for model in layer)

# A model's control total is the sum of the first of these columns present in its schema.
AMOUNT_COLUMNS = ("total", "total_in_cycle", "total_amount", "amount")


def select_models(selectors: Sequence[str]) -> set[str]:
    """Resolve selectors to model names. A trailing ``+`` also selects all downstream models."""
    selectors = " ".join(selectors).split()
    explicit_names = {selector.removesuffix("+") for selector in selectors}
    if unknown_names := explicit_names - {model.name for model in MODELS}:
        raise ValueError(f"there is no model {', '.join(sorted(unknown_names))}")
    expanded_names = {selector[:-1] for selector in selectors if selector.endswith("+")}
    for model in MODELS:
        if expanded_names.intersection(model.inputs):
            expanded_names.add(model.name)
    return explicit_names | expanded_names


def run_model_rebuild(
    spark: SparkSession,
    warehouse_dir: str,
    models: Sequence[str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Rebuild only the selected models, in dependency order.

    Unselected models are read as stored. First cycles and the balance report keep their incremental
    semantics and leave closed rows unchanged. An unknown model or missing input raises before any
    write, and an interrupted rebuild is safe to rerun. Returns each stored model's row counts
    before and after, and a control total.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    selected = select_models(models) - select_models(exclude)
    required_inputs = {
        name for model in MODELS if model.name in selected for name in model.inputs
    }
    if missing_inputs := sorted(
        name for name in required_inputs - selected if not warehouse.table(name).exists
    ):
        raise FileNotFoundError(
            f"the warehouse lacks the inputs {', '.join(missing_inputs)}"
        )
    if not selected:
        raise ValueError("the selection leaves no model")

    # Checkpoint the initial table versions so that a restart reports against the same baseline.
    log_table = warehouse.table("_rebuilds")
    checkpoint = log_table.notes.get("begun")
    if not checkpoint or checkpoint["models"] != sorted(selected):
        versions = {
            name: warehouse.table(name).version
            for name in sorted({*MODEL_NAMES, *selected})
        }
        checkpoint = {"models": sorted(selected), "versions": versions}
        log_table.annotate({"begun": checkpoint})
    run_steps(spark, build_model_stages(warehouse, selected, LAYERS))
    log_table.annotate({"begun": None})
    return union_all(
        _summarize_rebuild(warehouse.table(name), name in selected, version)
        for name, version in checkpoint["versions"].items()
        if version or name in selected
    )


def replay_model_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = END_OF_MAY,
    models: Sequence[str] = ("fact_usages+", "fact_balance_adjustments+"),
    exclude: Sequence[str] = (accountant.REPORT_TABLE,),
) -> DataFrame:
    """Run the daily pipeline as of ``since``, sync all later rows and rebuild selected models."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse_path = warehouse.location.path
    if not has_finished(warehouse, daily.JOB, since):
        daily.run_daily_revenue(spark, source_dir, warehouse_path, since)
    daily.run_source_sync(spark, source_dir, warehouse_path)
    return run_model_rebuild(spark, warehouse_path, models, exclude)


def _summarize_rebuild(
    table: Table, was_rebuilt: bool, version_before: int
) -> DataFrame:
    after_df = table.read()
    before_df = (
        table.read(version=version_before) if version_before else after_df.limit(0)
    )
    totals = (
        total_of(column) for column in AMOUNT_COLUMNS if column in after_df.columns
    )
    control_total = next(totals, F.lit(None).cast(TOTAL_TYPE))
    rows_before = (
        before_df.groupBy().count().scalar() if was_rebuilt else F.col("rows_after")
    )
    return after_df.agg(
        F.count("*").alias("rows_after"), control_total.alias("amount_after")
    ).select(
        F.lit(table.location.name).alias("table_name"),
        F.lit(was_rebuilt).alias("rebuilt"),
        rows_before.alias("rows_before"),
        "*",
    )
