"""Row-level transformations of tags and names. Only `map_values` can trigger a shuffle."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    from_utc_timestamp,
    greatest,
    lit,
    regexp_replace,
    timestamp_micros,
    trim,
    try_multiply,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from uptake.functions.text import render_template
from uptake.operators.distribution import join_lookup
from uptake.schemas import series_key, tag_names

EPOCH_UNITS = {
    "unix": unix_seconds,
    "unix_ms": unix_millis,
    "unix_us": unix_micros,
    "unix_ns": lambda ts: try_multiply(unix_micros(ts), lit(1000)),
}


@dataclass(frozen=True)
class Relabelling:
    """Measurement, tag and field renames, followed by a measurement prefix/suffix and tags to set."""

    measurements: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, str] = field(default_factory=dict)
    prefix: str = ""
    suffix: str = ""
    set_tags: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RewriteRule:
    """A regex replace-all on a column, applied in place or written to `into` for matching rows only.

    The replacement references capture groups as $1 or ${name}. The dot matches any character except
    a line feed, and $ matches only at the end of the string.
    """

    column: str
    pattern: str
    replacement: str
    into: str | None = None


def date_tag(
    rows: DataFrame,
    name: str,
    layout: str,
    offset: timedelta = timedelta(0),
    zone: str = "UTC",
) -> DataFrame:
    """Add a column of `ts` plus `offset`. `layout` is a Spark date format or an `EPOCH_UNITS` key."""
    shifted_ts = timestamp_micros(
        unix_micros("ts") + offset // timedelta(microseconds=1)
    )
    if layout in EPOCH_UNITS:
        return rows.withColumn(name, EPOCH_UNITS[layout](shifted_ts))
    return rows.withColumn(
        name, date_format(from_utc_timestamp(shifted_ts, zone), layout)
    )


def compose_tag(rows: DataFrame, name: str, template: str) -> DataFrame:
    """Add a tag from a template such as '{org}/{repo}'. Missing tags render as empty strings."""
    return rows.withColumn(name, render_template(template, absent=""))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill in defaults where a column is missing, null, empty or contains only spaces."""
    dtypes = dict(rows.dtypes)

    def null_if_blank(name: str) -> Column:
        if dtypes.get(name) == "string":
            return when(trim(name) != "", col(name))
        return col(name) if name in dtypes else lit(None)

    return rows.withColumns(
        {
            name: coalesce(null_if_blank(name), lit(default))
            for name, default in defaults.items()
        }
    )


def map_values(
    rows: DataFrame,
    column: str,
    mapping: DataFrame,
    output_defaults: Mapping[str, object | None],
    salt_by: str = "seq",
) -> DataFrame:
    """Map a column through a two-column lookup table of distinct old values and their replacements.

    `output_defaults` maps each output column to its default for unmatched values; None keeps the
    original value. Nulls represent missing tags and stay null.
    """
    value = col(column)
    output_cols = {
        name: when(
            value.isNotNull(),
            coalesce("_new", value if default is None else lit(default)),
        )
        for name, default in output_defaults.items()
    }
    joined = join_lookup(rows, mapping.toDF(column, "_new"), column, salt_by)
    return joined.select(*rows.columns, "_new").withColumns(output_cols).drop("_new")


def relabel(points: DataFrame, relabelling: Relabelling) -> DataFrame:
    """Apply a relabelling to every point."""

    def replace_values(column: str, replacements: Mapping[str, str]) -> Column:
        cases = (when(col(column) == old, new) for old, new in replacements.items())
        return coalesce(*cases, col(column))

    measurement = replace_values("measurement", relabelling.measurements)
    relabelled = points.withColumnsRenamed(dict(relabelling.tags)).withColumns(
        {
            "measurement": concat(
                lit(relabelling.prefix), measurement, lit(relabelling.suffix)
            ),
            "field": replace_values("field", relabelling.fields),
            **{name: lit(value) for name, value in relabelling.set_tags.items()},
        }
    )
    series_cols = series_key(relabelled)
    return relabelled.select(*series_cols, *relabelled.drop(*series_cols).columns)


def add_copies(
    points: DataFrame, condition: Column, relabelling: Relabelling
) -> DataFrame:
    """Return all points plus a relabelled copy of those matching `condition`."""
    return points.unionByName(
        relabel(points.where(condition), relabelling), allowMissingColumns=True
    )


def limit_tags(points: DataFrame, limit: int, keep: Sequence[str] = ()) -> DataFrame:
    """Keep at most `limit` tags per point and record the number removed in `n_dropped`.

    Tags in `keep` take priority, followed by the remaining tags in name order.
    """
    if len(keep) > limit:
        raise ValueError(f"cannot keep {len(keep)} tags under a limit of {limit}")
    optional_tags = sorted(set(tag_names(points)) - set(keep))
    tag_count = sum((col(tag).isNotNull().cast("int") for tag in keep), lit(0))
    columns = {}
    for tag in optional_tags:
        columns[tag] = when(tag_count < limit, col(tag))
        tag_count = tag_count + col(tag).isNotNull().cast("int")
    return points.withColumns(
        {**columns, "n_dropped": greatest(tag_count - limit, lit(0))}
    )


def rewrite(rows: DataFrame, rules: Sequence[RewriteRule]) -> DataFrame:
    """Apply rewrite rules in order, each to the output of the previous one."""
    for rule in rules:
        pattern = _to_whole_text_regex(rule.pattern)
        text = col(rule.column)
        result = regexp_replace(text, pattern, rule.replacement)
        if rule.into:
            existing_value = col(rule.into) if rule.into in rows.columns else None
            result = when(text.rlike(pattern), result).otherwise(existing_value)
        rows = rows.withColumn(rule.into or rule.column, result)
    return rows


def _to_whole_text_regex(pattern: str) -> str:
    """Override Java's defaults, where $ matches before a final newline and . excludes all line breaks."""
    escape_class_or_dollar = r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|(\$)"
    return "(?d)" + re.sub(
        escape_class_or_dollar, lambda m: r"\z" if m[1] else m[0], pattern
    )
