"""Retail warehouse jobs: integrate two source databases, load the star schema, build rollups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.components import find_connected_components
from tallymill.operators.constraints import count_orphans, find_duplicate_keys
from tallymill.operators.joins import union_all
from tallymill.plans.retail import dimensions, facts, integration, matching, rollups
from tallymill.plans.retail.extracts import read_source_databases
from tallymill.plans.retail.inputs import CUSTOMER_LISTS, read_retail_table
from tallymill.plans.retail.integration import INTEGRATED_TABLES, Database
from tallymill.session import map_concurrently
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import Warehouse

# Maps each star schema join key to its dimension table.
DIMENSIONS = {
    "city_id": "city_dim",
    "customer_id": "customer_dim",
    "store_id": "store_dim",
    "product_id": "product_dim",
    "time_id": "time_dim",
}


def _write_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        return warehouse.table(name).replace(tables[name])

    return dict(zip(tables, map_concurrently(warehouse.spark, write_table, tables)))


def integrate_databases(
    customer_db: Database,
    sales_db: Database,
    warehouse: Warehouse,
    merge_repeats: bool = False,
) -> DataFrame:
    """Overwrite the integrated database's tables, and write and return its code crosswalk."""
    tables = integration.union_databases(customer_db, sales_db)
    survivor_maps = {}
    with scratch_folder(warehouse.spark) as scratch_dir:
        # Deduplicate cities first, because customers are matched on their merged city.
        for entity, match_rule in (
            ("city", matching.same_cities),
            ("customer", matching.same_customers),
        ):
            entity_df = integration.remap_to_survivors(
                tables[integration.SHARED_ENTITIES[entity]], survivor_maps
            )
            components_df = find_connected_components(
                match_rule(materialize(entity_df, scratch_dir), merge_repeats),
                scratch_dir,
            )
            survivor_maps[entity] = materialize(
                integration.select_survivors(components_df), scratch_dir
            )
        integrated_db = integration.build_integrated_database(tables, survivor_maps)
        integrated_db["code_crosswalk"] = integration.code_crosswalk(
            tables, survivor_maps
        )
        return _write_tables(warehouse, integrated_db)["code_crosswalk"]


def read_integrated(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the integrated database with the integer keys that ``load_star_schema`` expects."""
    return {
        name: integration.with_warehouse_keys(warehouse.read(name))
        for name in INTEGRATED_TABLES
    }


def load_star_schema(source_db: Database, warehouse: Warehouse) -> DataFrame:
    """Overwrite the five dimensions, then the two facts; return row and orphan counts per table.

    A duplicate dimension key would fan out downstream joins, so it fails the load before the facts
    are written. Orphan rows are loaded and counted, not dropped.
    """
    customer_dfs = (source_db[name] for name in ("customers", *CUSTOMER_LISTS))
    star_tables = _write_tables(
        warehouse,
        {
            "city_dim": dimensions.city_dim(source_db["cities"]),
            "customer_dim": dimensions.customer_dim(*customer_dfs),
            "store_dim": dimensions.store_dim(source_db["stores"]),
            "product_dim": dimensions.product_dim(source_db["products"]),
            "time_dim": dimensions.time_dim(
                source_db["order_items"], source_db["stock"]
            ),
        },
    )
    _require_unique_keys(star_tables)
    sold_items_df = facts.sold_items(
        source_db["order_items"], source_db["orders"], star_tables["customer_dim"]
    )
    star_tables |= _write_tables(
        warehouse,
        {
            "sale_fact": facts.sale_fact(sold_items_df),
            "inventory_fact": facts.inventory_fact(source_db["stock"]),
        },
    )
    return union_all(_count_table_orphans(name, star_tables) for name in star_tables)


def _require_unique_keys(star_tables: Mapping[str, DataFrame]) -> None:
    duplicates_df = union_all(
        find_duplicate_keys(star_tables[name], [key]).select(
            F.lit(name).alias("name"), F.col(key).alias("key")
        )
        for key, name in DIMENSIONS.items()
    )
    if duplicate := duplicates_df.first():
        raise ValueError(
            f"{duplicate.name} holds the key {duplicate.key} more than once"
        )


def _count_table_orphans(
    table_name: str, star_tables: Mapping[str, DataFrame]
) -> DataFrame:
    parent_dfs = {
        key: star_tables[dimension]
        for key, dimension in DIMENSIONS.items()
        if key in star_tables[table_name].columns and dimension != table_name
    }
    return count_orphans(star_tables[table_name], parent_dfs).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def run_retail_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    customer_lists: Database | None = None,
) -> DataFrame:
    """Load the star schema from the retail source data and return its row and orphan counts.

    ``tour_customers`` and ``post_customers`` are also read from ``source_dir``, unless they are
    passed in ``customer_lists``.
    """
    catalog = Catalog(spark, source_dir)
    overrides = customer_lists or {}
    source_db = {
        name: overrides[name] if name in overrides else read_retail_table(catalog, name)
        for name in INTEGRATED_TABLES
    }
    return load_star_schema(source_db, Warehouse(spark, warehouse_dir))


def run_retail_integration(
    spark: SparkSession, customer_db_dir: str, sales_db_dir: str, warehouse_dir: str
) -> DataFrame:
    """Integrate the two source databases, load the star schema and return row and orphan counts.

    Each database directory holds its tables as ``<name>.parquet``.
    """

    def read_database(db_dir: str, table_names: Sequence[str]) -> Database:
        return {
            name: spark.read.parquet(f"{db_dir}/{name}.parquet") for name in table_names
        }

    warehouse = Warehouse(spark, warehouse_dir)
    integrate_databases(
        read_database(customer_db_dir, integration.CUSTOMER_DB_TABLES),
        read_database(sales_db_dir, integration.SALES_DB_TABLES),
        warehouse,
    )
    return load_star_schema(read_integrated(warehouse), warehouse)


def run_extract_integration(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Integrate the source database extracts, load the star schema and return the code crosswalk.

    Duplicate cities and customers within a single database are also merged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    databases = read_source_databases(Catalog(spark, source_dir))
    crosswalk_df = integrate_databases(*databases, warehouse, merge_repeats=True)
    load_star_schema(read_integrated(warehouse), warehouse)
    return crosswalk_df


def publish_olap_tables(warehouse: Warehouse) -> DataFrame:
    """Overwrite the star schema's three rollups and return their control totals, which must match."""
    sale_fact_df = warehouse.read("sale_fact")
    time_dim_df = warehouse.read("time_dim")
    rollup_specs = {
        "quantity_sale_year_fact": (rollups.sales_by_year, rollups.YEAR_ORDER),
        "quantity_sale_quarter_fact": (rollups.sales_by_quarter, rollups.QUARTER_ORDER),
        "all_order": (rollups.all_order, rollups.CUSTOMER_ORDER),
    }

    def publish_rollup(name: str) -> DataFrame:
        build_rollup, order_by = rollup_specs[name]
        rollup_df = warehouse.table(name).replace(
            build_rollup(sale_fact_df, time_dim_df), order_by
        )
        return rollup_df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *(F.sum(measure).alias(measure) for measure in facts.SALE_MEASURES),
        )

    return union_all(map_concurrently(warehouse.spark, publish_rollup, rollup_specs))


def run_retail_olap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the rollups, first building ``sale_fact`` and ``time_dim`` if either is missing."""
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not (warehouse.table("sale_fact").exists and warehouse.table("time_dim").exists):
        sale_fact_df = facts.sale_fact(facts.derive_sold_items(catalog))
        _write_tables(
            warehouse,
            {
                "sale_fact": sale_fact_df,
                "time_dim": dimensions.derive_time_dim(catalog),
            },
        )
    return publish_olap_tables(warehouse)
