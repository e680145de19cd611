"""Build a follow-up list for each salesperson, ranking accounts by revenue at risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import last_closed_month, utc_now
from tallymill.learning.churn import (
    MODEL,
    build_churn_examples,
    score_churn,
    train_churn_model,
)
from tallymill.learning.fitting import model_exists
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.rules import filter_sales_accounts
from tallymill.plans.sales.customers import derive_dim_customer
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import Warehouse

OWNER_COLUMNS = ("sale_team", "sale_name")


def churn_follow_ups(
    scored_df: DataFrame, accounts_df: DataFrame, customers_df: DataFrame, count: int
) -> DataFrame:
    """Return each salesperson's top accounts by ``revenue_at_risk`` (monthly total times score).

    Accounts without a salesperson are ranked separately. Ties are broken by lowest account id.
    """
    owners_df = customers_df.select(
        "email", "sale_team", F.col("sale").alias("sale_name")
    )
    at_risk_df = (
        scored_df.filter(F.col("total") > 0)
        .select(
            "account_id",
            "score",
            (F.col("total") * F.col("score")).alias("revenue_at_risk"),
        )
        .join(filter_sales_accounts(accounts_df, "email"), "account_id")
    )
    sort_cols = [F.desc("revenue_at_risk"), "account_id"]
    with_owners_df = lookup_join(at_risk_df, owners_df, "email", "left")
    return top_n_per_group(
        with_owners_df, OWNER_COLUMNS, sort_cols, count, "position"
    ).select(
        *OWNER_COLUMNS, "position", "account_id", "email", "score", "revenue_at_risk"
    )


def publish_churn_follow_ups(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: str | None = None,
    count: int = 20,
    retrain: bool = False,
) -> DataFrame:
    """Score a month's accounts with the saved churn model and overwrite the follow-up lists.

    ``month`` defaults to the last closed month as of the latest invoice update. Current account
    owners are always used. A model is trained only if none exists or ``retrain`` is set.
    """
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if month is None:
        (last_updated_at,) = (
            catalog.delivered("invoices").agg(F.max("_updated")).first()
        )
        month = last_closed_month(last_updated_at or utc_now())
    with scratch_folder(spark) as scratch_dir:
        examples_df = materialize(
            build_churn_examples(catalog.current("invoices")), scratch_dir
        )
        if retrain or not model_exists(warehouse, MODEL):
            train_churn_model(examples_df, month, warehouse)
        scored_df = score_churn(examples_df, month, warehouse)
        accounts_df = catalog.current("accounts")
        follow_ups_df = churn_follow_ups(
            scored_df, accounts_df, derive_dim_customer(catalog), count
        )
        return warehouse.table("churn_follow_ups").replace(
            follow_ups_df, [*OWNER_COLUMNS, "position"]
        )
