"""Strict JSON parsing with Spark's VARIANT type.

``try_parse_json`` stops after the first value, so it accepts concatenated records and trailing
text. To reject those, the text is wrapped in an envelope, ``[<text>,<checksum>]``. It is exactly
one JSON value if and only if the envelope parses and its second element matches the checksum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    ltrim,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedhouse.functions.evaluation import compute_once, repartition_if_small

# Maps the first three letters of a Spark type name to its JSON type. Excludes objects.
_JSON_TYPE_NAMES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "VOI": "null",
}


def parse_json(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column once, adding ``is_json`` and the ``envelope`` read by :func:`member`.

    Duplicate keys resolve to the last value. Spark only supports this through a session config
    that is read at execution time, so the config is enabled here and never restored.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64(column)
    wrapped = concat(lit("["), column, lit(","), checksum.cast("string"), lit("]"))
    parsed = compute_once(repartition_if_small(df), envelope=try_parse_json(wrapped))
    parsed_checksum = try_variant_get("envelope", "$[1]", "bigint")
    return parsed.withColumn("is_json", parsed_checksum.eqNullSafe(checksum))


def member(*path: str, as_type: str = "variant") -> Column:
    """Extract the value at a key path in the parsed JSON, or null if missing or not castable."""
    return try_variant_get("envelope", ".".join(("$[0]", *path)), as_type)


def as_integer(value: Column) -> Column:
    """Cast a JSON integer variant to ``bigint``. Decimals and numeric strings return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object, without inspecting its fields."""
    return value.try_cast("struct<>").isNotNull()


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name, or SQL null if the value is missing."""
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_NAMES.items() for text in pair)
    )
    type_name = type_map[substring(schema_of_variant(value), 1, 3)]
    return when(is_object(value), "object").otherwise(type_name)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ltrim(line, lit(" \t\n\r\f\v")) == ""
