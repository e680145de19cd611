"""Parse and validate a JSON string column against a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallymill.functions import typed_json
from tallymill.functions.columns import concat_matching_names


def conform_json(df: DataFrame, json_col: str, schema_ddl: str) -> DataFrame:
    """Add a typed column for each field in ``schema_ddl``, plus ``status`` and ``bad_fields``.

    A missing or JSON-null field is valid and becomes null. Any other value that can't be cast also
    becomes null and its field is listed in ``bad_fields``, sorted by name. ``status`` is missing
    (null input), malformed (not a complete JSON object), rejected (has an invalid field; valid
    fields are kept) or ok. Undeclared fields are ignored regardless of their content, and duplicate
    keys resolve to the last value.
    """
    schema = StructType.fromDDL(schema_ddl)
    json_text = F.col(json_col)
    variant_cols = {}
    string_cols = {}
    typed_cols = {}
    invalid_flags = {}
    for name in sorted(schema.names):
        raw = F.col(f"_raw_{name}")
        variant_cols[f"_raw_{name}"] = typed_json.get_variant_field(
            json_text, F.col("_parsed"), name
        )
        string_cols[f"_text_{name}"] = typed_json.variant_to_string(raw)
        value = typed_json.cast_variant(
            raw, F.col(f"_text_{name}"), schema[name].dataType
        )
        is_present = F.col("_given")[name].isNotNull()
        if isinstance(schema[name].dataType, DecimalType):
            value = F.when(~typed_json.is_underflow(json_text, name, raw), value)
        typed_cols[name], invalid_flags[name] = (
            F.when(is_present, value),
            is_present & F.col(name).isNull(),
        )
    status = (
        F.when(json_text.isNull(), "missing")
        .when(F.col("_given").isNull(), "malformed")
        .when(F.col("bad_fields") != "", "rejected")
        .otherwise("ok")
    )
    # Project each step as its own column to avoid recomputing it in every branch of a cast.
    return (
        df.withColumn(
            "_given", typed_json.parse_field_presence(json_text, schema.names)
        )
        .withColumn("_parsed", typed_json.parse_variant_fields(json_text, schema.names))
        .withColumns(variant_cols)
        .withColumns(string_cols)
        .withColumns(typed_cols)
        .withColumn("bad_fields", concat_matching_names(invalid_flags))
        .select(*df.columns, *schema.names, status.alias("status"), "bad_fields")
    )
