"""Strict type conversion for loosely typed JSON.

A plain cast would coerce ``1.5`` to 1 and ``"yes"`` to true. These expressions accept only values
that match the declared type, quoted or not, and return null otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = "Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9]"
_FLOAT_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_SEAL, _FAILED = "_seal", "_failed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAILED,
}


def parse_field_presence(json_col: Column, field_names: Sequence[str]) -> Column:
    """Parse a JSON object into a struct whose fields are null for missing keys and JSON nulls.

    Return null unless the input is exactly one JSON object. Spark's parser ignores trailing content
    after the first value. To detect it, the input is parsed as the first element of an array whose
    second element must be a sentinel containing the input's hash.
    """
    checksum = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_SEAL}":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json,
        ArrayType(_build_struct_type([*field_names, _SEAL], StringType())),
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        json_col.rlike(r"\A\s*\{") & (F.get(parsed, 1)[_SEAL] == checksum),
        F.get(parsed, 0),
    )


def parse_variant_fields(json_col: Column, field_names: Sequence[str]) -> Column:
    """Parse fields as variants for ``get_variant_field``. Duplicate keys use the last value."""
    return F.from_json(
        json_col,
        _build_struct_type(field_names, VariantType()).add(_FAILED, "string"),
        _STRICT_JSON_OPTIONS,
    )


def get_variant_field(json_col: Column, parsed: Column, field_name: str) -> Column:
    """Return a parsed field, or null if it is missing or can't be represented as a variant.

    An unrepresentable value, such as an object with duplicate keys, aborts parsing for all fields.
    In that case, fall back to parsing the field on its own.
    """
    fallback = parse_variant_fields(json_col, [field_name])
    return F.when(parsed[_FAILED].isNull(), parsed[field_name]).otherwise(
        fallback[field_name]
    )


def is_underflow(json_col: Column, field_name: str, variant: Column) -> Column:
    """Check whether a field was parsed as 0 only because its exponent is too small for a double."""
    without_exponents = F.regexp_replace(json_col, "(?<=[0-9])[eE]-[0-9]+", "")
    mantissa = parse_variant_fields(without_exponents, [field_name])[
        field_name
    ].try_cast("double")
    is_zero = (F.schema_of_variant(variant) == "DOUBLE") & (
        variant.try_cast("double") == 0
    )
    return F.when(is_zero, mantissa != 0).otherwise(False)


def variant_to_string(variant: Column) -> Column:
    """Cast a variant to a string: strings are unquoted and other values are serialized as JSON."""
    return variant.try_cast("string")


def cast_variant(variant: Column, text: Column, target_type: DataType) -> Column:
    """Strictly cast a variant, given its string form; return null if it is missing or invalid."""
    source_type = F.schema_of_variant(variant)
    match target_type:
        case TimestampNTZType():
            return F.when(
                _is_full_match(
                    text, f"{_DATE_PATTERN}T{_TIME_PATTERN}({_OFFSET_PATTERN})?"
                ),
                _parse_utc_timestamp(text),
            )
        case DateType():
            validated = _null_unless_match(text, _DATE_PATTERN)
        case BooleanType():
            validated = _null_unless_match(text, "true|false")
        case IntegerType() | LongType():
            max_digits = 9 if isinstance(target_type, IntegerType) else 18
            validated = _null_unless_match(
                F.when(source_type.isin("BIGINT", "STRING"), text),
                f"[0-9]{{1,{max_digits}}}",
            )
        case DoubleType():
            validated = _null_unless_match(text, _FLOAT_PATTERN)
        case DecimalType():
            return _parse_exact_decimal(source_type, text, target_type)
        case StringType():
            validated = F.when(source_type == "STRING", text)
        case VariantType():
            validated = F.when(source_type.startswith("OBJECT"), variant)
        case ArrayType():
            items = variant.try_cast("array<variant>")
            element_type = target_type.elementType
            typed_items = F.transform(
                items,
                lambda item: cast_variant(item, variant_to_string(item), element_type),
            )
            validated = F.when(
                F.forall(typed_items, lambda item: item.isNotNull()), typed_items
            )
        case _:
            raise ValueError(
                f"JSON fields can't be declared as {target_type.simpleString()}"
            )
    return validated.try_cast(target_type)


def _build_struct_type(field_names: Sequence[str], data_type: DataType) -> StructType:
    return StructType([StructField(name, data_type) for name in field_names])


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A({pattern})\z")


def _null_unless_match(text: Column, pattern: str) -> Column:
    return F.when(_is_full_match(text, pattern), text)


def _parse_utc_timestamp(text: Column) -> Column:
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (21, 24))
    sign = F.substring(text, 20, 1)
    abs_offset = hours * 60 + minutes
    offset_minutes = (
        F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    )
    return local_ts - F.make_dt_interval(mins=offset_minutes)


def _parse_exact_decimal(
    source_type: Column, text: Column, target_type: DecimalType
) -> Column:
    fraction_pattern = (
        rf"(\.[0-9]{{1,{target_type.scale}}})?" if target_type.scale else ""
    )
    fixed_point = _null_unless_match(text, f"-?[0-9]+{fraction_pattern}").try_cast(
        target_type
    )
    # Numbers in scientific notation are parsed as doubles; accept them only if the cast is lossless.
    decimal_value = text.try_cast(target_type)
    lossless = F.when(
        decimal_value.cast("double") == text.try_cast("double"), decimal_value
    )
    return F.when(source_type == "DOUBLE", lossless).otherwise(fixed_point)
