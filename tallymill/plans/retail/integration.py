"""Merge the customer database and the sales database into one integrated database.

Both assign IDs independently, and both contain cities and customers. In the integrated database
these cities and customers are deduplicated, and every ID is a prefixed code such as ``CH0163``.
A database here is a mapping from table names to DataFrames with the schemas in ``retail.inputs``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.keys import digit_key, prefixed_code
from tallymill.operators.joins import lookup_join, union_all
from tallymill.plans.retail.inputs import CUSTOMER_LISTS

Database = Mapping[str, DataFrame]

SALES_ONLY_TABLES = ("stores", "products", "stock", "orders", "order_items")
SALES_DB_TABLES = ("cities", "customers", *SALES_ONLY_TABLES)
CUSTOMER_DB_TABLES = ("cities", "customers", *CUSTOMER_LISTS)
INTEGRATED_TABLES = (*CUSTOMER_DB_TABLES, *SALES_ONLY_TABLES)

# Code prefix for each entity.
PREFIXES = {
    "city": "TP",
    "customer": "KH",
    "store": "CH",
    "product": "MH",
    "order": "DH",
}

# Entities present in both databases, mapped to their table names.
SHARED_ENTITIES = {"city": "cities", "customer": "customers"}


def union_databases(customer_db: Database, sales_db: Database) -> dict[str, DataFrame]:
    """Union the tables of both databases, rekeying cities and customers without deduplicating.

    The sales database gets even IDs and the customer database odd IDs. This needs no sequence
    generator and keeps IDs stable when rows are added.
    """

    def rekey(df: DataFrame, parity: int) -> DataFrame:
        keys = (
            f"{entity}_id"
            for entity in _get_referenced_entities(df)
            if entity in SHARED_ENTITIES
        )
        return df.withColumns(
            {key: F.col(key).cast("bigint") * 2 + parity for key in keys}
        )

    databases = list(enumerate((sales_db, customer_db)))
    return {
        name: union_all(
            rekey(db[name], parity) for parity, db in databases if name in db
        )
        for name in INTEGRATED_TABLES
    }


def select_survivors(components: DataFrame) -> DataFrame:
    """Map each matched ID (``number``) to the canonical ID (``survivor``) of its duplicate group.

    The survivor is the group's lowest sales ID, falling back to its lowest ID. ``in_both`` flags
    groups that span both databases. ``components`` holds the connected components of matched IDs.
    """
    record_id = F.col("number")
    members = components.select(
        "parent", F.explode(F.array("node", "parent")).alias("number")
    ).distinct()
    survivors = members.groupBy("parent").agg(
        F.min_by(record_id, F.struct(record_id % 2, record_id)).alias("survivor"),
        (F.min(record_id % 2) < F.max(record_id % 2)).alias("in_both"),
    )
    return lookup_join(members, survivors, "parent").drop("parent")


def remap_to_survivors(df: DataFrame, survivors: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each ID with its survivor ID, given the ``select_survivors`` output per entity."""
    for entity in (name for name in _get_referenced_entities(df) if name in survivors):
        key = f"{entity}_id"
        id_mapping = survivors[entity].select(F.col("number").alias(key), "survivor")
        df = lookup_join(df, id_mapping, key, "left").withColumn(
            key, F.coalesce("survivor", key)
        )
        df = df.drop("survivor")
    return df


def build_integrated_database(
    tables: Database, survivors: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the nine integrated tables, dropping duplicates and remapping keys to the survivors."""
    tables = dict(tables)
    for entity, name in SHARED_ENTITIES.items():
        duplicates = (
            survivors[entity]
            .filter("number <> survivor")
            .withColumnRenamed("number", f"{entity}_id")
        )
        tables[name] = lookup_join(
            tables[name], duplicates, f"{entity}_id", "left_anti"
        )
    return {
        name: _with_codes(remap_to_survivors(df, survivors))
        for name, df in tables.items()
    }


def code_crosswalk(tables: Database, survivors: Mapping[str, DataFrame]) -> DataFrame:
    """Map source city and customer IDs to integrated codes, flagging entities in both databases."""
    record_id = F.col("number")
    return union_all(
        tables[name]
        .select(F.col(f"{entity}_id").alias("number"))
        .join(survivors[entity], "number", "left")
        .select(
            F.lit(entity).alias("entity"),
            F.when(record_id % 2 == 0, "sales")
            .otherwise("customers")
            .alias("source_database"),
            F.shiftright(record_id, 1).alias("source_id"),
            prefixed_code(PREFIXES[entity], F.coalesce("survivor", record_id)).alias(
                "code"
            ),
            F.coalesce("in_both", F.lit(False)).alias("in_both"),
        )
        for entity, name in SHARED_ENTITIES.items()
    )


def _get_referenced_entities(df: DataFrame) -> list[str]:
    return [entity for entity in PREFIXES if f"{entity}_id" in df.columns]


def _with_codes(df: DataFrame) -> DataFrame:
    for entity in _get_referenced_entities(df):
        code = prefixed_code(PREFIXES[entity], f"{entity}_id")
        df = df.withColumn(f"{entity}_id", code).withColumnRenamed(
            f"{entity}_id", f"{entity}_code"
        )
    return df


def with_warehouse_keys(df: DataFrame) -> DataFrame:
    """Replace each code with an integer key parsed from its digits, for loading the star schema."""
    for entity in (name for name in PREFIXES if f"{name}_code" in df.columns):
        key = digit_key(f"{entity}_code", "bigint")
        df = df.withColumn(f"{entity}_code", key).withColumnRenamed(
            f"{entity}_code", f"{entity}_id"
        )
    return df
