"""Strictly typed accessors for JSON values in variant columns.

Spark's built-in casts are lenient: they coerce ``"1.5"`` and ``true`` to numbers and ``5`` to a
string. These accessors return null when the JSON type does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that restrict ``from_json`` to standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_string(value: Column) -> Column:
    """Extract a JSON string by casting through binary, which no other JSON type supports."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double."""
    return F.when(
        json_string(value).isNull(), value.try_cast("string").try_cast("double")
    )


def json_integer(value: Column) -> Column:
    """Extract a JSON number as an int if it has no fraction or exponent and fits in 32 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def parse_json_array(value: Column, element_type: str) -> Column:
    """Parse a JSON array of ``string``, ``double`` or ``int``. Elements of other types become null.

    Casting numbers per element is slow, so it is only a fallback for when parsing the whole array
    fails on a mismatched element.
    """
    if element_type == "string":
        return value.try_cast("array<binary>").cast("array<string>")
    text = value.try_cast("string")
    is_array = json_string(value).isNull() & text.startswith("[")
    parsed_array = F.from_json(text, f"array<{element_type}>", STRICT_JSON_OPTIONS)
    if element_type == "int":
        # Casting a variant to string loses the distinction between 3.0 and 3.
        parsed_array = F.when(
            F.schema_of_variant(value) == "ARRAY<BIGINT>", parsed_array
        )
    elementwise_fallback = F.transform(
        value.try_cast("array<variant>"), JSON_READERS[element_type]
    )
    return F.when(is_array, F.coalesce(parsed_array, elementwise_fallback))


def json_source(text: Column, string: Column) -> Column:
    """Rebuild a value's JSON from its string cast (``text``) and its :func:`json_string` result."""
    quoted = F.btrim(F.to_json(F.array(string)), F.lit("[]"))
    return F.when(string.isNull(), F.ifnull(text, F.lit("null"))).otherwise(quoted)


JSON_READERS = {"string": json_string, "double": json_number, "int": json_integer}
