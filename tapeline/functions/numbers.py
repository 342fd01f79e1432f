"""Parse and validate prices and amounts."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    get,
    lit,
    ln,
    when,
)

# Characters allowed in decimal or scientific notation. Spark's cast alone would also accept '1d', '0x1p3' and 'NaN'.
_DECIMAL_CHARACTERS = r"^[0-9.eE+\-\s]++\z"

# At least one decimal place, plus enough optional digits to represent the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 339


def is_positive(value: Column) -> Column:
    """Check that ``value`` is finite and positive. Spark orders NaN above infinity, so NaN is rejected too."""
    return (value > 0) & (value < math.inf)


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return when(is_positive(value), value)


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the log ratio of two positive numbers, finite even if the division overflows or underflows."""
    return coalesce(
        ln(positive_or_null(numerator / denominator)), ln(numerator) - ln(denominator)
    )


def number_from_text(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    number = when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    # Drop infinities with array_remove, because a conditional would evaluate the expression twice.
    return get(array_remove(array_remove(array(number), math.inf), -math.inf), 0)


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest string without an exponent: 1.2E-5 gives '0.000012' and 7 gives '7.0'."""
    return call_function("format_number", number, lit(_PLAIN_FORMAT))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. The result is exact for every bigint."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )
