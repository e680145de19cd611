"""CRM customers, keyed by exact email, and the SCD Type 2 history of their sales owners."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.keys import surrogate_key
from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.operators.history import (
    build_history,
    extend_history,
    get_current_versions,
    rewind_history,
)
from tallymill.operators.joins import lookup_join, union_all
from tallymill.operators.ranking import first_per_group
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish

# A change to these fields creates a new version. customer_type and is_test are kept but untracked.
KEY_FIELDS = ("id", "email", "customer_code", "sale", "sale_team")
TRACKED_COLUMNS = ("customer_key",)


def deduplicate_customer_records(extracts: DataFrame) -> DataFrame:
    """Keep the record with the highest ID for each non-null email in each extract."""
    with_email = extracts.filter(F.col("email").isNotNull())
    return first_per_group(with_email, ["email", "extracted_at"], [F.desc("id")])


def build_customer_observations(extracts: DataFrame) -> DataFrame:
    """Return deduplicated records with ``valid_from`` and a surrogate key of ``KEY_FIELDS``."""
    return (
        deduplicate_customer_records(extracts)
        .select(surrogate_key(*KEY_FIELDS).alias("customer_key"), "*")
        .withColumnRenamed("extracted_at", "valid_from")
    )


def customer_history(extracts: DataFrame) -> DataFrame:
    """Build the full version history of every customer from all extracts."""
    return build_history(
        build_customer_observations(extracts), "email", TRACKED_COLUMNS
    )


def repair_history(
    history: DataFrame, extracts: DataFrame, emails: DataFrame, since: datetime
) -> DataFrame:
    """Roll back the given emails' history to ``since`` and replay their extracts from then on."""
    rolled_back = rewind_history(
        lookup_join(history, emails, "email", "left_semi"), since
    )
    replay_extracts = extracts.filter(F.col("extracted_at") >= utc_timestamp_lit(since))
    observations = build_customer_observations(
        lookup_join(replay_extracts, emails, "email", "left_semi")
    )
    repaired = extend_history(rolled_back, observations, "email", TRACKED_COLUMNS)
    return union_all([lookup_join(history, emails, "email", "left_anti"), repaired])


def dim_customer(history: DataFrame) -> DataFrame:
    """Return the current version for each email, even if its CRM record now uses another email."""
    return get_current_versions(history)


def derive_dim_customer(catalog: Catalog) -> DataFrame:
    """Build the current customer dimension from raw source data."""
    return dim_customer(customer_history(catalog.delivered("crm_customers")))


def publish_dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of current CRM customers."""
    return publish(
        derive_dim_customer(Catalog(spark, source_dir)), "dim_customer", warehouse_dir
    )
