"""Checks for key constraints that the models rely on but the sources do not enforce."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.keys import digit_key
from tallymill.operators.constraints import find_orphan_keys, find_duplicate_keys
from tallymill.operators.joins import lookup_join, union_all
from tallymill.sources.catalog import Catalog

# Check name -> (table, the one or two columns that should uniquely identify its current rows).
UNIQUE_KEYS = {
    "order_item": ("lineitem", ("l_orderkey", "l_partkey")),
    "invoice_link": ("invoice_invoice_line", ("invoice_line_id", "invoice_id")),
    "account_email": ("accounts", ("email",)),
    "account_tenant": ("accounts", ("tenant_id",)),
    "customer_email": ("crm_customers", ("email",)),
}

# Child table -> {foreign key column: parent table}. Each key references its parent's first column.
FOREIGN_KEYS = {
    "customer": {"c_nationkey": "nation"},
    "supplier": {"s_nationkey": "nation"},
    "orders": {"o_custkey": "customer"},
    "lineitem": {"l_orderkey": "orders", "l_partkey": "part", "l_suppkey": "supplier"},
    "invoices": {"account_id": "accounts"},
    "bills": {"account_id": "accounts"},
    "bill_lines": {"bill_id": "bills"},
    "balance_adjustments": {
        "account_id": "accounts",
        "invoice_id": "invoices",
        "payment_id": "payments",
    },
    "invoice_invoice_line": {
        "invoice_id": "invoices",
        "invoice_line_id": "invoice_lines",
    },
}

# Table -> column containing prefixed codes.
CODE_COLUMNS = {"customer": "c_name", "supplier": "s_name", "nation": "n_name"}


def digit_keys(codes: DataFrame) -> DataFrame:
    """Add each ``code``'s ``digit_key`` and a ``status``: ok, invalid or collision."""
    keyed_df = codes.withColumn("digit_key", digit_key("code"))
    status = (
        F.when(F.col("digit_key").isNull(), "invalid")
        .when(F.col("row_count").isNotNull(), "collision")
        .otherwise("ok")
    )
    return lookup_join(
        keyed_df, find_duplicate_keys(keyed_df, ["digit_key"]), "digit_key", "left"
    ).select(*keyed_df.columns, status.alias("status"))


def query_pk_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the key values that violate a uniqueness constraint, with their row counts."""
    catalog = Catalog(spark, source_dir)
    duplicates = union_all(
        find_duplicate_keys(catalog.current(table), columns).select(
            F.lit(check_name).alias("check_name"),
            *(
                F.col(name).cast("string").alias(f"key_{n}")
                for n, name in enumerate(columns, 1)
            ),
            "row_count",
        )
        for check_name, (table, columns) in UNIQUE_KEYS.items()
    )
    return duplicates.select("check_name", "key_1", "key_2", "row_count")


def query_fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the foreign key values that have no parent row, with their row counts.

    All foreign keys are checked together, and only their indexes are shuffled, not their names.
    """
    catalog = Catalog(spark, source_dir)
    fk_names = []
    fks_by_child = defaultdict(dict)
    fk_ids_by_parent = defaultdict(list)
    for table, parents in FOREIGN_KEYS.items():
        for column, parent in parents.items():
            fks_by_child[table][len(fk_names)] = column
            fk_ids_by_parent[parent].append(len(fk_names))
            fk_names.append(f"{table}.{column}")

    def get_parent_keys(table: str) -> DataFrame:
        # An id exists if any version of it does, so parent tables don't need deduplication.
        versions = catalog.delivered(table)
        return _explode_keys(
            versions, dict.fromkeys(fk_ids_by_parent[table], versions.columns[0])
        )

    child_keys = (
        _explode_keys(catalog.current(table), keys)
        for table, keys in fks_by_child.items()
    )
    orphans = find_orphan_keys(
        union_all(child_keys), union_all(map(get_parent_keys, fk_ids_by_parent))
    )
    return orphans.withColumn("reference", F.lit(fk_names)[F.col("reference")])


def _explode_keys(df: DataFrame, columns_by_fk_id: Mapping[int, str]) -> DataFrame:
    key_structs = (
        F.struct(
            F.lit(fk_id).alias("reference"),
            F.col(name).cast("bigint").alias("missing_key"),
        )
        for fk_id, name in columns_by_fk_id.items()
    )
    return df.select(F.inline(F.array(*key_structs)))


def query_digit_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert retail codes to integer keys and flag invalid codes and collisions within a table."""
    catalog = Catalog(spark, source_dir)
    keyed_dfs = []
    for table, column in CODE_COLUMNS.items():
        df = catalog.current(table)
        codes = df.select(
            F.lit(table).alias("source_table"),
            F.col(df.columns[0]).cast("bigint").alias("source_key"),
            F.col(column).alias("code"),
        )
        keyed_dfs.append(digit_keys(codes))
    return union_all(keyed_dfs)
