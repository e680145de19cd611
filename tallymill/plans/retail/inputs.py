"""Map the retail source tables to the table and column names used by the star schema.

Nations map to cities, regions to states and suppliers to stores. Each line item serves as both an
order item and a stock record for the store that shipped it.
"""

from pyspark.sql import DataFrame

from tallymill.sources.catalog import Catalog

CUSTOMER_LISTS = ("tour_customers", "post_customers")

# Retail table -> (source table, {target column: source column}).
_SOURCE_MAPPINGS = {
    "states": ("region", {"state_id": "r_regionkey", "state": "r_name"}),
    "cities": (
        "nation",
        {"city_id": "n_nationkey", "city_name": "n_name", "state_id": "n_regionkey"},
    ),
    "customers": (
        "customer",
        {
            "customer_id": "c_custkey",
            "customer_name": "c_name",
            "city_id": "c_nationkey",
        },
    ),
    **{name: (name, {"customer_id": "customer_id"}) for name in CUSTOMER_LISTS},
    "stores": (
        "supplier",
        {"store_id": "s_suppkey", "store_name": "s_name", "city_id": "s_nationkey"},
    ),
    "products": (
        "part",
        {
            "product_id": "p_partkey",
            "description": "p_name",
            "size": "p_size",
            "price": "p_retailprice",
        },
    ),
    "orders": (
        "orders",
        {
            "order_id": "o_orderkey",
            "customer_id": "o_custkey",
            "ordered_on": "o_orderdate",
        },
    ),
    "order_items": (
        "lineitem",
        {
            "order_id": "l_orderkey",
            "product_id": "l_partkey",
            "quantity": "l_quantity",
            "amount": "l_extendedprice",
            "recorded_on": "l_shipdate",
        },
    ),
    "stock": (
        "lineitem",
        {
            "store_id": "l_suppkey",
            "product_id": "l_partkey",
            "quantity": "l_quantity",
            "recorded_on": "l_shipdate",
        },
    ),
}


def read_retail_table(catalog: Catalog, name: str) -> DataFrame:
    """Read a retail table listed in ``_SOURCE_MAPPINGS``, using the star schema's column names."""
    source_table, column_mapping = _SOURCE_MAPPINGS[name]
    df = (
        catalog.current(source_table)
        .select(*column_mapping.values())
        .toDF(*column_mapping)
    )
    if name == "cities":
        return df.join(read_retail_table(catalog, "states"), "state_id", "left").drop(
            "state_id"
        )
    return df
