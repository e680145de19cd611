"""Edge-case and empty corpus fixtures used to test every operator."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.scratch import materialize
from tests.llm.texts import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """A corpus of edge-case documents.

    Covers nulls in every column, empty and very long texts, ties, duplicates and conflicting
    column names.
    """
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).coalesce(2)
    return materialize(
        docs.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    """An empty materialized corpus with the same schema as ``odd_docs``."""
    return materialize(odd_docs.limit(0))
