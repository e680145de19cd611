"""Parse payment gateway responses from loosely typed JSON into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import AMOUNT_TYPE
from tallymill.operators.conform import conform_json
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import Warehouse

DETAIL_FIELDS = (
    f"paid_at timestamp_ntz, value_date date, attempts int, fee {AMOUNT_TYPE}, verified boolean,"
    " tags array<string>"
)


def publish_payment_details(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    field_types: str = DETAIL_FIELDS,
) -> DataFrame:
    """Overwrite and return ``payment_details``, which has one typed row per payment.

    Responses that are malformed or fail type conversion are also written, with their raw text, to
    ``payment_details_quarantine``. Each response is parsed once for both tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    responses = Catalog(spark, source_dir).current("payments").select("id", "details")
    is_invalid = F.col("status").isin("malformed", "rejected")
    conformed = conform_json(responses, "details", field_types)
    with scratch_folder(spark) as scratch_dir:
        conformed = materialize(
            conformed.withColumn("details", F.when(is_invalid, F.col("details"))),
            scratch_dir,
        )
        warehouse.table("payment_details_quarantine").replace(
            conformed.filter(is_invalid).select("id", "status", "bad_fields", "details")
        )
        return warehouse.table("payment_details").replace(conformed.drop("details"))
