"""Arithmetic expressions that are exact at boundary values and return null where Spark would raise or overflow."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52

# Formats a double as its shortest round-trip string, which Java only does natively from version 19. Bundled with Spark.
_DOUBLE_TO_DECIMAL_CLASS = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Subtracting a number from itself gives NaN exactly when it is not finite, and zero otherwise.
    return F.nanvl(number - (number - number), F.lit(None))


def round_half_up(number: Column, digits: int) -> Column:
    """Compute ``floor(number * 10**digits + 0.5) / 10**digits`` as a double, even outside the bigint range."""
    shifted = number * 10.0**digits + 0.5
    floored = F.when(
        F.abs(shifted) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(shifted).cast("double")
    ).otherwise(shifted)
    return floored / 10.0**digits


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """Return the exact ratio of two counts rounded half up, or null if ``denominator`` is 0."""
    scale = 10**digits
    scaled_ratio = F.call_function(
        "div",
        numerator.cast("decimal(20, 0)") * (2 * scale) + denominator,
        denominator * 2,
    )
    return F.when(denominator > 0, scaled_ratio / float(scale))


def exact_fraction_of(total: Column, fraction: float) -> Column:
    """Return ``total * fraction`` as an exact decimal, so 85 of 100 rows does not exceed a 0.85 threshold."""
    return total * F.lit(Decimal(str(fraction)))


def exact_sum(integers: Column) -> Column:
    """Sum a bigint column, returning 0 if there are no values and null only if the final total overflows."""
    return F.coalesce(F.sum(integers.cast("decimal(20, 0)")), F.lit(0)).try_cast(
        "bigint"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def short_decimal(rounded: Column) -> Column:
    """Format a number already rounded to two decimal places, omitting the second decimal if it is zero.

    Magnitudes of 1e16 and above use scientific notation with the shortest round-trip representation.
    """
    magnitude = F.abs(rounded)
    hundredths = F.rint(magnitude % 1 * 100).cast("int")
    decimals = F.left(
        F.lpad(hundredths.cast("string"), 2, "0"),
        F.when(hundredths % 10 == 0, 1).otherwise(2),
    )
    text = F.concat(
        F.when(rounded < 0, "-").otherwise(""),
        F.floor(magnitude).cast("string"),
        F.lit("."),
        decimals,
    )
    shortest = F.java_method(
        F.lit(_DOUBLE_TO_DECIMAL_CLASS), F.lit("toString"), rounded
    )
    return F.when(magnitude < 1e16, text).when(
        rounded.isNotNull(), F.regexp_replace(shortest, r"(\.0)?E", "e+")
    )
