"""Encoding and decoding of JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stancetide.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_payload(schema: StructType) -> Column:
    """Serialise the schema's columns to a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode_payload(value: ColumnOrName, schema: StructType) -> Column:
    """Parse a payload into a struct, or null unless it is exactly one valid UTF-8 JSON object.

    A field that is missing or has the wrong type becomes null without affecting the other fields.
    """
    text = as_column(value).cast("string")
    return F.when(
        _is_single_json_object(text), F.from_json(text, schema, {"timeZone": "UTC"})
    )


def _is_single_json_object(text: Column) -> Column:
    """Validate JSON syntax by parsing with an empty schema, so that no field is converted.

    `from_json` ignores content after the first value and treats a malformed string as a type
    mismatch. Wrapped in brackets, a single object parses as an array of length 1. Input that
    closes the bracket itself could also pass that check, so a second parse appends a sentinel
    element and verifies that it is counted.
    """

    def count_objects(suffix: str) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(suffix))
        return F.size(
            F.from_json(wrapped, ArrayType(StructType()), _STRICT_JSON_OPTIONS)
        )

    return (
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
        & F.is_valid_utf8(text)
        & (count_objects("]") == 1)
        & (~text.contains("]") | (count_objects(",{}]") == 2))
    )
