"""Metric line protocol: `MEASUREMENT[,TAG=TEXT]... FIELD=VALUE[,FIELD=VALUE]... NANOS`.

Commas, spaces, equals signs and backslashes in names and tag values are backslash-escaped. A field
value is a JSON number, an integer with an `i` suffix, `true`, `false` or a double-quoted string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from uptake.functions.numbers import format_plain_decimal

NANOS_PER_SECOND = 10**9

# When parsing, each escape sequence is masked with a line feed (never present in a line) plus a
# letter. The masked line can then be split on its delimiters without a regular expression.
ESCAPE_PLACEHOLDERS = {"\\": "\nb", ",": "\nc", "=": "\ne", " ": "\ns"}

# Patterns for masked lines. Possessive quantifiers let a line of any length match in one pass.
NAME_PATTERN = r"[^,= \\]++"
VALUE_PATTERN = (
    r"(?:-?(?:\d++i|(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)|true|false)"
)
LINE_PATTERN = rf"\A{NAME_PATTERN}(?:,{NAME_PATTERN}={NAME_PATTERN})*+ {NAME_PATTERN}={VALUE_PATTERN}(?:,{NAME_PATTERN}={VALUE_PATTERN})*+ -?\d++\z"
STRING_FIELD_PATTERN = rf'(?s)((?:\A[^ ]*+ |\G,)(?:{NAME_PATTERN}={VALUE_PATTERN},)*+{NAME_PATTERN}=)"(?:[^"\\]++|\\.)*+"'


def escape(text: Column) -> Column:
    """Escape line protocol delimiters and backslashes."""
    for character in ESCAPE_PLACEHOLDERS:
        text = replace(text, lit(character), lit("\\" + character))
    return text


def format_line(tags: Sequence[str]) -> Column:
    """Serialize `measurement`, the given tag columns, the `fields` map and `ts` as a line.

    Null tags are omitted. Tags and fields are each sorted by name.
    """
    tag_pairs = [
        concat(escape(lit(tag)), lit("="), escape(col(tag))) for tag in sorted(tags)
    ]
    field_pairs = transform(
        sort_array(map_entries("fields")),
        lambda field: concat(
            escape(field["key"]), lit("="), format_plain_decimal(field["value"])
        ),
    )
    nanos = unix_micros("ts").cast("decimal(19,0)") * 1000
    return concat_ws(
        " ",
        concat_ws(",", escape(col("measurement")), *tag_pairs),
        array_join(field_pairs, ","),
        nanos.cast("string"),
    )


def get_serialization_error(tags: Sequence[str]) -> Column:
    """Return an error code if a point cannot round-trip through line protocol, otherwise null."""
    name_columns = [col(name) for name in ("measurement", *tags, "field")]
    return (
        when(col("measurement").startswith("#"), "comment")
        .when(
            concat_ws("", *name_columns).rlike(r"[\r\n]") | lit("").isin(name_columns),
            "bad_name",
        )
        .when(
            F.abs(unix_seconds("ts")) > 2**63 // NANOS_PER_SECOND, "time_out_of_range"
        )
        .when(F.abs("value") >= float("inf"), "out_of_range")
    )


def is_blank_or_comment(line: Column) -> Column:
    """Return whether a line is empty or a comment and should be skipped."""
    return (line == "") | line.startswith("#")


def split_line(line: Column) -> Column:
    """Split a line into three masked segments: measurement with tags, fields and timestamp.

    String values are replaced with `true`, since neither strings nor booleans are stored.
    """
    masked = line
    for character, placeholder in ESCAPE_PLACEHOLDERS.items():
        masked = replace(masked, lit("\\" + character), lit(placeholder))
    without_strings = regexp_replace(masked, STRING_FIELD_PATTERN, "$1true")
    normalized = when(line.contains('"'), without_strings).when(
        line.contains("\\"), masked
    )
    return split(normalized.otherwise(line), " ")


def is_well_formed(segments: Column) -> Column:
    """Check a split line for valid syntax, a 64-bit timestamp and unique tag and field keys."""
    keys_are_unique = _has_unique_keys(_extract_tag_pairs(segments)) & _has_unique_keys(
        _extract_field_pairs(segments)
    )
    return (
        array_join(segments, " ").rlike(LINE_PATTERN)
        & _extract_epoch_nanos(segments).isNotNull()
        & keys_are_unique
    )


def extract_measurement(segments: Column, unescape: bool) -> Column:
    """Extract the measurement from a well-formed line, optionally unescaping it."""
    return _unmask(substring_index(get(segments, 0), ",", 1), unescape)


def extract_tag(segments: Column, name: str) -> Column:
    """Extract a tag value from a well-formed line, or null if the tag is absent."""
    series_key = get(segments, 0)
    tag_prefix = f",{name.translate(str.maketrans(ESCAPE_PLACEHOLDERS))}="
    tag_value = substring_index(substring_index(series_key, tag_prefix, -1), ",", 1)
    return when(series_key.contains(tag_prefix), _unmask(tag_value))


def extract_numeric_fields(segments: Column, unescape: bool) -> Column:
    """Extract the numeric fields from a well-formed line as structs of `field` and `value`."""

    def parse_field(pair: Column) -> Column:
        value = rtrim(substring_index(pair, "=", -1), lit("i")).cast("double")
        return struct(
            _unmask(_extract_key(pair), unescape).alias("field"), value.alias("value")
        )

    # Filter out booleans: `true` and `false` both end in "e", and no number does.
    return transform(
        F.filter(_extract_field_pairs(segments), lambda pair: ~pair.endswith("e")),
        parse_field,
    )


def extract_timestamp(segments: Column) -> Column:
    """Extract the timestamp from a well-formed line, floored to whole seconds."""
    nanos = _extract_epoch_nanos(segments)
    truncated_seconds = call_function("div", nanos, lit(NANOS_PER_SECOND))
    return timestamp_seconds(
        truncated_seconds - (nanos % NANOS_PER_SECOND < 0).cast("int")
    )


def _extract_tag_pairs(segments: Column) -> Column:
    return split(get(split(get(segments, 0), ",", 2), 1), ",")


def _extract_field_pairs(segments: Column) -> Column:
    return split(get(segments, 1), ",")


def _extract_epoch_nanos(segments: Column) -> Column:
    return get(segments, 2).try_cast("bigint")


def _extract_key(pair: Column) -> Column:
    return substring_index(pair, "=", 1)


def _has_unique_keys(pairs: Column) -> Column:
    return size(array_distinct(transform(pairs, _extract_key))).eqNullSafe(size(pairs))


def _unmask(text: Column, unescape: bool = True) -> Column:
    for character, placeholder in ESCAPE_PLACEHOLDERS.items():
        text = replace(
            text, lit(placeholder), lit(character if unescape else "\\" + character)
        )
    return text
