"""Type casts, and conversions between tags, fields and measurements."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_concat,
    map_filter,
    schema_of_variant,
    substring_index,
    when,
)

from uptake.functions import strict_json
from uptake.functions.numbers import format_plain_decimal
from uptake.functions.text import glob_regex
from uptake.operators.distribution import evaluate_once
from uptake.operators.messages import with_members

NUMERIC_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def cast_to_all_types(text: Column, is_boolean: Column) -> dict[str, Column]:
    """Cast a value's plain string form to each supported type. Failed casts return null.

    Native booleans, marked by `is_boolean`, also convert to 1 or 0. Integers are truncated from the
    decimal string rather than a double to preserve full 64-bit precision.
    """
    numeric_text = when(is_boolean, (text == "true").cast("int").cast("string")).when(
        text.rlike(NUMERIC_PATTERN), text
    )
    integer_part = substring_index(numeric_text, ".", 1).try_cast("decimal(20,0)")
    parsed_boolean = when(text.rlike(r"\A(?i:true|false)\z"), text.cast("boolean"))
    return {
        "float": numeric_text.cast("double"),
        "integer": integer_part.try_cast("bigint"),
        "unsigned": when(integer_part.between(0, Decimal(2**64 - 1)), integer_part),
        "boolean": coalesce(numeric_text.rlike("[1-9]"), parsed_boolean),
        "string": text,
    }


def cast_columns(df: DataFrame, **globs_by_type: Sequence[str]) -> DataFrame:
    """Cast the columns whose names match the given globs, e.g. `integer=["pulls", "*_users"]`."""
    converted = {}
    for target_type, globs in globs_by_type.items():
        for name, dtype in df.dtypes:
            if re.match(glob_regex(*globs), name):
                text = (
                    format_plain_decimal(df[name])
                    if dtype == "double"
                    else df[name].cast("string")
                )
                converted[name] = cast_to_all_types(text, lit(dtype == "boolean"))[
                    target_type
                ]
    return df.withColumns(converted)


def cast_members(messages: DataFrame, name_globs: Sequence[str]) -> DataFrame:
    """Cast each number, string or boolean payload member matching `name_globs` to every type."""
    value, json_type = col("value"), col("kind")
    members = (
        with_members(messages)
        .select("seq", explode("members").alias("name", "value"))
        .where(col("name").rlike(glob_regex(*name_globs)))
    )
    is_double = schema_of_variant(value) == "DOUBLE"
    text = when(is_double, format_plain_decimal(value.cast("double"))).otherwise(
        value.cast("string")
    )
    results = cast_to_all_types(col("text"), json_type == "boolean")
    return (
        evaluate_once(members, kind=strict_json.json_type(value), text=text)
        .where(json_type.isin("number", "string", "boolean"))
        .select(
            "seq",
            "name",
            *(result.alias(f"as_{name}") for name, result in results.items()),
        )
    )


def field_to_tag(metrics: DataFrame, field: str, tag: str | None = None) -> DataFrame:
    """Move an entry of the `fields` map to a tag. The tag 'measurement' sets the measurement."""
    tag = tag or field
    text = format_plain_decimal(metrics["fields"][field])
    existing_tag = col(tag) if tag in metrics.columns else lit(None)
    return metrics.withColumns(
        {tag: coalesce(text, existing_tag), "fields": _fields_without(field)}
    )


def tag_to_field(metrics: DataFrame, tag: str, field: str | None = None) -> DataFrame:
    """Move numeric tag values into the `fields` map, leaving non-numeric values in the tag."""
    field = field or tag
    number = when(col(tag).rlike(NUMERIC_PATTERN), col(tag).cast("double"))
    updated_fields = map_concat(_fields_without(field), create_map(lit(field), number))
    return metrics.withColumns(
        {
            tag: when(number.isNull(), col(tag)),
            "fields": when(number.isNull(), col("fields")).otherwise(updated_fields),
        }
    )


def tag_to_measurement(df: DataFrame, tag: str) -> DataFrame:
    """Replace the measurement with the tag's value where it is not null, then drop the tag."""
    return df.withColumn("measurement", coalesce(tag, "measurement")).drop(tag)


def _fields_without(field: str) -> Column:
    return map_filter("fields", lambda name, _: name != field)
