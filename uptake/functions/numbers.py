"""Format numbers as plain decimal strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    left,
    length,
    lit,
    printf,
    repeat,
    replace,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

# Doubles represent all integers below this limit exactly, and 17 digits round-trip any double.
EXACT_INTEGER_LIMIT = float(2**53)
MAX_DIGITS = 17


def format_plain_decimal(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip, without scientific notation.

    Casting to string gives 4.3E9 for 4300000000, and on older JVMs 1.9999999999999998E23 for 2e23.
    Counters are integers and take the fast path; only other values need the precision search.
    """
    candidate_formats = transform(
        sequence(lit(0), lit(MAX_DIGITS - 1)),
        lambda precision: concat(lit("%."), precision.cast("string"), lit("e")),
    )

    def keep_first_round_trip(acc: Column, fmt: Column) -> Column:
        formatted = printf(fmt, F.abs(value))
        return coalesce(
            acc, when(formatted.try_cast("double") == F.abs(value), formatted)
        )

    magnitude = aggregate(
        candidate_formats,
        lit(None).cast("string"),
        keep_first_round_trip,
        _expand_scientific_notation,
    )
    return (
        when(
            (value % 1 == 0) & (F.abs(value) < EXACT_INTEGER_LIMIT),
            _format_integer(value),
        )
        .when(value.isNull() | (F.abs(value) >= float("inf")), value.cast("string"))
        .otherwise(concat(when(value < 0, "-").otherwise(""), magnitude))
    )


def _format_integer(value: Column) -> Column:
    return value.cast("bigint").cast("string")


def _expand_scientific_notation(scientific: Column) -> Column:
    """Expand scientific notation by shifting the decimal point, e.g. 1.25e-01 to 0.125."""
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    with_decimal_point = concat(
        left(digits, decimal_pos), lit("."), substr(digits, decimal_pos + 1)
    )
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(with_decimal_point)
    )
