"""CSV and JSON Lines readers and writers that round-trip values losslessly."""

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.sources.location import Location

SCHEMA_FILE = "_schema.json"

# Multiline CSV files aren't splittable, so cap the file size to bound the work per read task.
CSV_ROWS_PER_FILE = 1_000_000

_TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, folder: Location, line_end: str = "\n", split_by: str | None = None
) -> None:
    """Write CSV with headers to a new folder. Nulls are empty fields; empty strings are ``""``.

    With ``split_by``, the output is partitioned by that column, which is also kept in the files.
    There is no shuffle and each task writes a file per distinct value, so keep the cardinality low.
    """
    writer = rows.write
    if split_by:
        writer = rows.withColumn("for", rows[split_by]).write.partitionBy("for")
    writer = writer.options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.option("timestampNTZFormat", _TIMESTAMP_WRITE_FORMAT).csv(
        folder.path, lineSep=line_end
    )


def read_csv(location: Location, schema: StructType | str) -> DataFrame:
    """Read CSV with LF or CRLF line endings, failing on a header or type mismatch."""
    return (
        location.spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        # Unquoted empty fields are null regardless of this option; the default also nulls "".
        .option("nullValue", uuid.uuid4().hex)
        .csv(location.path, recursiveFileLookup=True)
    )


def write_json_lines(rows: DataFrame, folder: Location) -> None:
    """Write JSON Lines to a new folder. The schema file is written last as a success marker."""
    writer = rows.write.option("timestampNTZFormat", _TIMESTAMP_WRITE_FORMAT)
    writer.json(folder.path, ignoreNullFields=False)
    (folder / SCHEMA_FILE).create_text(rows.schema.json())


def read_json_lines(folder: Location) -> DataFrame:
    """Read a folder of JSON Lines files using its schema file."""
    schema = StructType.fromJson(json.loads((folder / SCHEMA_FILE).read_text()))
    return folder.spark.read.schema(schema).json(folder.path, mode="FAILFAST")
