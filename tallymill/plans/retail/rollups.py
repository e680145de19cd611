"""Star schema rollups. Where ``sales`` is only summed, it can be the sale fact or sold items."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.money import zero_if_null
from tallymill.operators.joins import lookup_join, union_all
from tallymill.plans.retail.dimensions import product_dim
from tallymill.plans.retail.facts import (
    SALE_MEASURES,
    derive_sold_items,
    sale_fact,
    stock_records,
    sum_sales,
)
from tallymill.plans.retail.inputs import read_retail_table
from tallymill.sources.catalog import Catalog
from tallymill.sources.loading import rows_per_partition
from tallymill.sources.warehouse import publish

YEAR_ORDER = ("year",)
QUARTER_ORDER = ("quarter", "year")
CUSTOMER_ORDER = ("customer_id",)


def _with_calendar(sales: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Add year, quarter and month from the month dimension if given, otherwise from ``time_id``."""
    if months is not None:
        # Safe to broadcast: the month dimension has twelve rows a year regardless of sales volume.
        return sales.join(F.broadcast(months), "time_id")
    month = F.pmod("time_id", F.lit(100))
    year = (F.col("time_id") / 100).cast("int")
    quarter = F.ceil(month / 3).cast("int")
    return sales.withColumns({"year": year, "quarter": quarter, "month": month})


def sales_by_year(sales: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Sum units sold and sales amount by year."""
    return sum_sales(_with_calendar(sales, months), "year")


def sales_by_quarter(sales: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Sum units sold and sales amount by quarter and year."""
    return sum_sales(_with_calendar(sales, months), "quarter", "year")


def all_order(fact: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Denormalize the sale fact with year, quarter and month so it can be sliced without a join."""
    period_cols = ("time_id", "year", "quarter", "month")
    return _with_calendar(fact, months).select(
        "customer_id", "city_id", "product_id", *SALE_MEASURES, *period_cols
    )


def retail_sales_cube(
    sales: DataFrame, products: DataFrame, sale_count: int | None = None
) -> DataFrame:
    """Aggregate sales and distinct customers over all eight grouping sets of year, city and size.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for city and 1 for product
    size. Sales are pre-aggregated by customer, year and size, and each customer's first row per
    year, per size and overall is flagged. A customer has one city, so summing the flags gives the
    distinct customer count at every level, and the cube only expands the few aggregates per year,
    city and size.

    The per-customer aggregates have nearly as many rows as the sales, so their partition count
    scales with ``sale_count``. An estimate is sufficient; if omitted, the sales are counted.
    """
    spark = sales.sparkSession
    sale_count = sales.count() if sale_count is None else sale_count
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        sale_count // rows_per_partition(spark) + 1,
    )
    customer_cols = ("customer_id", "city_id")
    cube_cols = ("year", "city_id", "size")

    def is_first_occurrence(column: str) -> Column:
        value = F.struct(column)
        return (
            ~F.lag(value)
            .over(Window.partitionBy(*customer_cols).orderBy(column))
            .eqNullSafe(value)
        )

    first_row_flags = {
        "of_all": F.row_number().over(
            Window.partitionBy(*customer_cols).orderBy("year")
        )
        == 1,
        "in_year": is_first_occurrence("year"),
        "in_size": is_first_occurrence("size"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in SALE_MEASURES]
    count_exprs = [F.count_if(name).alias(name) for name in first_row_flags]
    product_sizes = products.select("product_id", "size")
    base_aggregates = (
        lookup_join(_with_calendar(sales), product_sizes, "product_id", "left")
        .repartition(num_partitions, *customer_cols, "year", "size")
        .transform(sum_sales, *customer_cols, "year", "size")
        .repartition(num_partitions, *customer_cols)
        .withColumns(first_row_flags)
        .groupBy(*cube_cols)
        .agg(F.count("*").alias("in_cell"), *count_exprs, *sum_exprs)
    )
    by_year = F.grouping("year") == 0
    by_size = F.grouping("size") == 0
    customer_count = (
        F.when(by_year & by_size, F.sum("in_cell"))
        .when(by_year, F.sum("in_year"))
        .when(by_size, F.sum("in_size"))
        .otherwise(F.sum("of_all"))
    )
    return (
        base_aggregates.cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            customer_count.alias("customers"),
            *sum_exprs
        )
        .select("level", *cube_cols, "customers", *SALE_MEASURES)
    )


def stock_vs_sales(stock: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare a city's store stock with units sold to its customers, per month and product.

    The two inputs are unioned and aggregated together, which takes one shuffle and no outer join.
    """
    keys = ["time_id", "city_id", "product_id"]
    stock_with_city = lookup_join(
        stock, stores.select("store_id", "city_id"), "store_id"
    )
    return (
        union_all(
            [
                stock_with_city.select(*keys, "quantity"),
                sales.select(*keys, "units_sold"),
            ]
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum("quantity")).alias("stocked"),
            zero_if_null(F.sum("units_sold")).alias("sold"),
        )
        .withColumn("is_short", F.col("sold") > F.col("stocked"))
    )


def publish_sales_by_year(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the yearly sales table, ordered by year."""
    catalog = Catalog(spark, source_dir)
    yearly_sales = sales_by_year(derive_sold_items(catalog))
    return publish(yearly_sales, "quantity_sale_year_fact", warehouse_dir, YEAR_ORDER)


def publish_sales_by_quarter(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarterly sales table, ordered by quarter and then year."""
    catalog = Catalog(spark, source_dir)
    quarterly_sales = sales_by_quarter(derive_sold_items(catalog))
    return publish(
        quarterly_sales, "quantity_sale_quarter_fact", warehouse_dir, QUARTER_ORDER
    )


def publish_all_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalized sale fact table, ordered by customer."""
    catalog = Catalog(spark, source_dir)
    denormalized = all_order(sale_fact(derive_sold_items(catalog)))
    return publish(denormalized, "all_order", warehouse_dir, CUSTOMER_ORDER)


def query_retail_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cube of sales by year, city and product size."""
    catalog = Catalog(spark, source_dir)
    products = product_dim(read_retail_table(catalog, "products"))
    item_count = read_retail_table(catalog, "order_items").count()
    return retail_sales_cube(derive_sold_items(catalog), products, item_count)


def query_stock_vs_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare stock with sales by month, city and product, flagging shortages."""
    catalog = Catalog(spark, source_dir)
    stock = stock_records(read_retail_table(catalog, "stock"))
    return stock_vs_sales(
        stock, derive_sold_items(catalog), read_retail_table(catalog, "stores")
    )
