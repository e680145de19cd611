"""Accounting checks for the balance report: internal consistency and summary vs. detail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import (
    AMOUNT_TYPE,
    exceeds_tolerance,
    subtract_amounts,
    zero_if_null,
    total_of,
)
from tallymill.operators.joins import union_all
from tallymill.operators.ranking import first_per_group
from tallymill.periods import FIRST_MONTH, LAST_MONTH
from tallymill.plans.accounting.adjustments import (
    build_adjustment_details,
    derive_fact_balance_adjustments,
)
from tallymill.plans.accounting.balances import (
    BUCKETS,
    DIRECTIONS,
    MOVEMENTS,
    derive_report_customer_balances,
)
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize

CHECKS = ("selfcheck", "detail")
MEASURES = tuple(
    f"{bucket}_{direction}" for direction in DIRECTIONS for bucket in BUCKETS
)
_DIFF_COLUMNS = {
    measure: f"diff{number}" for number, measure in enumerate(MEASURES, start=1)
}


def recon_balance_selfcheck(report: DataFrame) -> DataFrame:
    """Find rows whose recalculated balance differs from the closing snapshot beyond tolerance."""
    differences = (
        subtract_amounts(
            f"{bucket}_balance_recalculated", f"{bucket}_balance_end"
        ).alias(f"{bucket}_difference")
        for bucket in BUCKETS
    )
    return report.select("report_key", "email", "month", *differences).filter(
        exceeds_tolerance("primary_difference")
        | exceeds_tolerance("promotion_difference")
    )


def recon_summary_vs_detail(
    report: DataFrame, increases: DataFrame, decreases: DataFrame
) -> DataFrame:
    """Find (month, email) pairs whose summary movements differ from the two detail reports.

    The detail reports identify accounts only by email. When accounts share an email, only the
    report row with the highest key is used, so shared emails surface as mismatches. Null emails are
    treated as equal, and pairs found only in the detail reports are ignored.
    """
    # Nulls match inside a struct. A null-safe join on its fields would shuffle both sides again.
    join_key = F.struct("month", "email").alias("pair")
    summary_cols = [
        F.col(name).alias(f"summary_{measure}")
        for name, measure in zip(MOVEMENTS, MEASURES)
    ]
    summary = first_per_group(
        report.select("*", join_key), ["pair"], [F.desc("report_key")]
    )
    increase_cols = [
        _to_decimal_amount(f"{bucket}_amount").alias(f"{bucket}_increased")
        for bucket in BUCKETS
    ]
    decrease_cols = [
        F.col(f"{bucket}_amount").alias(f"{bucket}_decreased") for bucket in BUCKETS
    ]
    details = (
        union_all(
            [
                increases.select(join_key, *increase_cols),
                decreases.select(join_key, *decrease_cols),
            ]
        )
        .groupBy("pair")
        .agg(*(total_of(measure).alias(measure) for measure in MEASURES))
    )
    differences = {
        name: F.abs(subtract_amounts(f"summary_{measure}", f"detail_{measure}"))
        for measure, name in _DIFF_COLUMNS.items()
    }
    return (
        summary.join(details, "pair", "left")
        .select(
            "pair.*",
            *summary_cols,
            *(zero_if_null(name).alias(f"detail_{name}") for name in MEASURES),
        )
        .withColumns(differences)
        .filter(exceeds_tolerance(F.greatest(*differences)))
    )


def _to_decimal_amount(amount_col: str) -> Column:
    """Cast an increase report amount to decimal, using the exact row total if equal as a double."""
    is_total = F.col(amount_col) == F.col("total_amount").cast("double")
    return F.when(is_total, F.col("total_amount")).otherwise(
        F.col(amount_col).cast(AMOUNT_TYPE)
    )


def month_end_findings(
    report: DataFrame, increases: DataFrame, decreases: DataFrame
) -> DataFrame:
    """Union the findings of both checks, with one row per measure that is out of tolerance."""
    selfcheck_df = recon_balance_selfcheck(report).withColumnsRenamed(
        {f"{bucket}_difference": bucket for bucket in BUCKETS}
    )
    detail_df = recon_summary_vs_detail(
        report, increases, decreases
    ).withColumnsRenamed({name: measure for measure, name in _DIFF_COLUMNS.items()})
    return union_all(
        df.withColumn("check_name", F.lit(check_name)).unpivot(
            ["month", "check_name", "email"], list(measures), "measure", "difference"
        )
        for check_name, df, measures in zip(
            CHECKS, (selfcheck_df, detail_df), (BUCKETS, MEASURES)
        )
    ).filter(exceeds_tolerance("difference"))


def query_recon_balance_selfcheck(
    spark: SparkSession,
    source_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Reconcile each month of the balance report against its own closing snapshots."""
    report = derive_report_customer_balances(
        Catalog(spark, source_dir), first_month, last_month
    )
    return recon_balance_selfcheck(report)


def query_recon_summary_vs_detail(
    spark: SparkSession,
    source_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Reconcile each month of the balance report against the detail reports.

    All three reports are built from one pass over the adjustments. The payment and invoice lookups
    are skipped because they affect neither the rows nor the amounts of the detail reports.
    """
    catalog = Catalog(spark, source_dir)
    columns = ("account_id", "month", "type", "balance_type", "amount")
    fact = materialize(derive_fact_balance_adjustments(catalog).select(*columns))
    accounts = catalog.current("accounts")
    return recon_summary_vs_detail(
        derive_report_customer_balances(catalog, first_month, last_month, fact),
        *(
            build_adjustment_details(fact, accounts, direction)
            for direction in DIRECTIONS.values()
        ),
    )
