"""Reconstruct the source tables of the customer and sales databases from their extracts.

Tables with an id arrive in ``retail_records``, which may contain duplicates; the rest arrive in
``retail_links``. The ``source_table`` column identifies each row's original table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ranking import first_per_group
from tallymill.sources.catalog import Catalog

# Table -> (source table name in the extracts, select expressions).
CUSTOMER_DB = {
    "cities": ("custdb_cities", "id city_id, name city_name, office_addr, state"),
    "customers": (
        "custdb_customers",
        "id customer_id, name customer_name, city_id, first_order_date",
    ),
    "tour_customers": ("custdb_tour_customers", "customer_id, tour_guide"),
    "post_customers": ("custdb_mail_customers", "customer_id, postal_addr"),
}
SALES_DB = {
    "cities": ("salesdb_cities", CUSTOMER_DB["cities"][1]),
    "customers": ("salesdb_customers", CUSTOMER_DB["customers"][1]),
    "stores": ("salesdb_stores", "id store_id, phone_number, city_id"),
    "products": ("salesdb_products", "id product_id, description, size, weight, price"),
    "orders": ("salesdb_orders", "id order_id, customer_id, order_date ordered_on"),
    "order_items": (
        "salesdb_order_items",
        "order_id, product_id, quantity, price amount",
    ),
    "stock": ("salesdb_stock", "store_id, product_id, quantity"),
}


def read_source_databases(catalog: Catalog) -> list[dict[str, DataFrame]]:
    """Read the customer and sales databases, each as a mapping of table name to DataFrame."""

    def read_table(source_table: str, columns: str) -> DataFrame:
        has_id = columns.startswith("id ")
        df = catalog.delivered("retail_records" if has_id else "retail_links")
        df = df.filter(F.col("source_table") == source_table)
        df = first_per_group(df, ["id"], ["recorded_on"]) if has_id else df
        return df.selectExpr(*columns.split(", "), "recorded_on")

    return [
        {name: read_table(*db[name]) for name in db} for db in (CUSTOMER_DB, SALES_DB)
    ]
