"""Numeric parsing and report rounding. Invalid input parses to null, regardless of ANSI mode."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, when

from shelfcover.schema import SKU_TYPE

# A cast alone would also accept 'NaN', 'Infinity', '12.5d' and hexadecimal.
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_SAFE_LONG_PATTERN = r"\A\d{1,18}\z"

# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)

# Differences beyond this decimal place are treated as floating-point noise.
_FLOAT_NOISE_DECIMALS = 8


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. Allows a sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    is_valid = text.rlike(_NUMBER_PATTERN) & (F.abs(number) < inf)
    # Fast path: most landed measures are the "0.0" the extract writes, so skip the regex and cast.
    return _force_codegen_split(when(text == "0.0", 0.0).when(is_valid, number))


def parse_sku(text: Column) -> Column:
    """Parse a SKU as an integer, rounding half away from zero. Returns null beyond 38 digits."""
    # Avoid decimal arithmetic on extreme exponents such as '1e-999999999'.
    is_near_zero = F.abs(text.try_cast("double")) < 0.1
    rounded = when(is_near_zero, lit(0).cast(SKU_TYPE)).otherwise(
        text.try_cast(SKU_TYPE)
    )
    integer_sku = text.try_cast("long").cast(SKU_TYPE)
    return when(text.rlike(_SAFE_LONG_PATTERN), integer_sku).when(
        text.rlike(_NUMBER_PATTERN), rounded
    )


def coalesce_zero(value: Column | str) -> Column:
    """Return the value as a double, replacing null with 0."""
    return coalesce(value, lit(0.0))


def ceil_cents(value: Column) -> Column:
    """Round up to two decimals in double arithmetic."""
    cents = value * 100
    return (
        when(F.abs(cents) < _INTEGRAL_DOUBLE_THRESHOLD, ceil(cents)).otherwise(cents)
        / 100
    )


def remove_float_noise(value: Column) -> Column:
    """Round off the trailing digits of a double, which vary with summation order."""
    return F.round(value, _FLOAT_NOISE_DECIMALS)


def round_total(total: Column) -> Column:
    """Round a sum of doubles to two decimals, half away from zero."""
    return F.round(remove_float_noise(total), 2)


def rounded_sum(value: Column | str) -> Column:
    """Sum the non-null values and round to two decimals. Returns 0 if there are none."""
    return round_total(coalesce_zero(F.sum(value)))


def _force_codegen_split(value: Column) -> Column:
    """Return `value` unchanged, referencing it twice so codegen emits a separate method for it.

    Inlining the parsing of every measure produces a method too large for the JVM to JIT-compile,
    which makes the whole stage about 10x slower.
    """
    return coalesce(value, value)
