"""String cleaning, formatting and pattern matching helpers."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    transform,
    translate,
    try_validate_utf8,
    unbase64,
    upper,
    when,
)

WHITE_SPACE = " \t\r\n"
PADDED_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def trim(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip the given characters from both ends of a string."""
    return F.trim(text, lit(characters))


def trim_left(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip the given characters from the start of a string."""
    return ltrim(text, lit(characters))


def trim_right(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip the given characters from the end of a string."""
    return rtrim(text, lit(characters))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading `prefix`, if present."""
    stripped = substr(text, lit(len(prefix) + 1))
    return when(text.startswith(prefix), stripped).otherwise(text)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing `suffix`, if present."""
    stripped = left(text, length(text) - len(suffix))
    return when(text.endswith(suffix), stripped).otherwise(text)


def title_case(text: Column) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""
    words = transform(
        split(lower(text), " "),
        lambda word: concat(upper(word.substr(1, 1)), substr(word, lit(2))),
    )
    return array_join(words, " ")


def fold_case(text: Column) -> Column:
    """Case-fold a string for case-insensitive comparison, preserving its length.

    Lowercasing alone is not enough: it expands the dotted capital I to two characters and uses a
    different form of sigma at the end of a word.
    """
    return lower(translate(text, "İΣς", "iσσ"))


def decode_base64(text: Column, min_length: int = 12) -> Column:
    """Decode standard padded base64 to UTF-8 text, returning any other input unchanged.

    Many short words are valid base64 by accident, hence the minimum length.
    """
    decoded = when(
        (length(text) >= min_length) & text.rlike(PADDED_BASE64),
        try_validate_utf8(unbase64(text).cast("string")),
    )
    return coalesce(decoded, text)


def render_template(template: str, absent: str | None = None) -> Column:
    """Substitute column values for the {column} placeholders in a template.

    Nulls are replaced with `absent`. If that is None, any null value makes the result null.
    """
    parts = [lit("")]
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(coalesce(col(name).cast("string"), lit(absent)))
    return concat(*parts)


def glob_regex(*globs: str) -> str:
    """Build a regex that fully matches any of the globs, with * as the only wildcard."""
    patterns = (
        ".*".join(re.escape(part) for part in glob.split("*")) for glob in globs
    )
    return rf"(?s)\A(?:{'|'.join(patterns)})(?!.)"


def wildcard_regex(pattern: Column) -> Column:
    """Convert a LIKE-style pattern to a regex: % matches any sequence and _ any one character.

    Everything else is literal, including backslashes. Each segment between two % wildcards becomes
    a lazy atomic group, so no pattern can cause catastrophic backtracking.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = regexp_replace(
        translate(escaped, "_", "."), r"%([^%]*)(?=%)", "(?>.*?$1)"
    )
    return concat(lit(r"(?s)\A"), replace(segments, lit("%"), lit(".*")), lit(r"\z"))
