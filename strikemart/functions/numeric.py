"""Numeric expressions that tolerate floating-point error from Spark's summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log1p, signum, try_divide, when

# Floating-point tolerances for prices and for dollar gamma exposure.
PRICE_EPSILON = 1e-9
GEX_EPSILON = 1e-6

_DECIMAL_TYPE = "decimal(34,18)"


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, treating values within `PRICE_EPSILON` of a midpoint as ties."""
    scale = 10.0**decimals
    shifted = (F.abs(value) + PRICE_EPSILON) * scale + 0.5
    rounded = signum(value) * floor(shifted) / scale + 0.0
    return when(shifted < 2.0**53, rounded).otherwise(value)


def percent(part: Column, total: Column, decimals: int | None = None) -> Column:
    """Return `part` as a percentage of `total`, optionally rounded, or null if `total` is zero."""
    percentage = try_divide(part * 100.0, total)
    return percentage if decimals is None else round_half_away(percentage, decimals)


def gex_sign(exposure: Column) -> Column:
    """Return the exposure's sign (1 or -1), or 0 if it is null or within `GEX_EPSILON` of zero."""
    return (
        when(exposure > GEX_EPSILON, 1).when(exposure < -GEX_EPSILON, -1).otherwise(0)
    )


def gex_magnitude(exposure: Column) -> Column:
    """Return absolute exposure, zeroed below `GEX_EPSILON` so offset exposures rank equally."""
    return when(F.abs(exposure) < GEX_EPSILON, 0.0).otherwise(F.abs(exposure))


def signed_log(value: Column) -> Column:
    """Apply a monotonic signed log transform that maps all finite doubles into (-710, 710)."""
    return signum(value) * log1p(F.abs(value))


def meets_price_threshold(price: Column, factor: float, level: Column) -> Column:
    """Check `price >= factor * level` with decimal semantics.

    For example, 3.15 >= 1.05 * 3 is true for decimals but false for doubles. Decimal arithmetic
    is slow, so it is only used when the difference is within floating-point tolerance.
    """
    diff = price - level * factor
    decimal_result = price.try_cast(_DECIMAL_TYPE) >= level.try_cast(
        _DECIMAL_TYPE
    ) * lit(Decimal(str(factor)))
    return coalesce(
        when(F.abs(diff) < F.abs(price) * PRICE_EPSILON, decimal_result), diff >= 0
    )
