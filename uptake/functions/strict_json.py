"""Strict JSON parsing built on Spark's variant type.

`from_json` with a typed schema accepts single quotes, coerces "80" to a number, drops 80.0 and
cannot distinguish a null member from a missing one. A variant preserves these distinctions: a
missing member is SQL null, while a null member is a variant of JSON type null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

OBJECT_SCHEMA = "map<string, variant>"
ARRAY_SCHEMA = "array<variant>"


def parse(text: Column, schema: str = "variant") -> Column:
    """Parse text as `schema`, returning null unless it is exactly one valid JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array with its own hash as a sentinel: the sentinel is the second element only
    if nothing follows the first value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return transform(
        array(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", schema),
        ),
    )[0]


def get_member(value: Column, path: str, schema: str = "variant") -> Column:
    """Return the object member at a dotted path, or null if the path does not resolve."""
    return try_variant_get(value, f"$.{path}", schema)


def json_type(value: Column) -> Column:
    """Return the JSON type name: number, string, boolean, null, array or object."""
    # Map the first three letters of each Spark type name to its JSON type.
    types_by_prefix = {
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    lookup = create_map(
        *(lit(text) for pair in types_by_prefix.items() for text in pair)
    )
    return lookup[schema_of_variant(value).substr(1, 3)]


def is_number(value: Column) -> Column:
    """Return whether a value is a JSON number. Quoted numbers do not count."""
    return schema_of_variant(value).substr(1, 3).isin("BIG", "DEC", "DOU")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def integer_value(value: Column) -> Column:
    """Return an integral JSON number (80, 80.0, 8e1) as a bigint if it fits, otherwise null."""
    dtype = schema_of_variant(value)
    is_whole = dtype.like("DECIMAL(%,0)") | (
        (dtype == "DOUBLE") & (value.cast("double") % 1 == 0)
    )
    return when(dtype == "BIGINT", value.cast("bigint")).when(
        is_whole, value.try_cast("decimal(20,0)").try_cast("bigint")
    )
