"""OCC option symbol parsing: root, expiry as YYMMDD, C or P, strike in thousandths."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, length, lit, log1p, when

from strikemart.functions.labels import first_match

SUFFIX_LENGTH = 15
STRIKE_SCALE = 1000


def symbol_suffix(symbol: Column, ticker: Column) -> Column:
    """Return the symbol without its root, or null if the root and ticker differ in length.

    This excludes adjusted contracts, whose deliverable is no longer 100 shares.
    """
    is_standard = length(symbol) == length(ticker) + SUFFIX_LENGTH
    return when(is_standard, symbol.substr(-SUFFIX_LENGTH, SUFFIX_LENGTH))


def may_be_call(symbol: Column) -> Column:
    """Return a cheap prefilter that matches all call symbols and no put symbols."""
    return symbol.substr(-9, 1) == "C"


def _parse_int(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]+\z"), text.cast("int"))


def parse_suffix(suffix: Column) -> dict[str, Column]:
    """Parse a suffix into integer `yymmdd`, `option_type` and `strike`. Invalid fields are null."""
    type_code = suffix.substr(7, 1)
    return {
        "yymmdd": _parse_int(suffix.substr(1, 6)),
        "option_type": first_match({"call": type_code == "C", "put": type_code == "P"}),
        "strike": _parse_int(suffix.substr(8, 8)) / STRIKE_SCALE,
    }


def expiry_date(yymmdd_col: str) -> Column:
    """Convert an integer YYMMDD column to a date in year 20YY, or null if invalid.

    Uses arithmetic because a date parser throws an exception for every invalid symbol.
    """
    month = f"{yymmdd_col} div 100 % 100"
    day = f"{yymmdd_col} % 100"
    date = f"date_add(make_date(2000 + {yymmdd_col} div 10000, {month}, 1), {day} - 1)"
    return expr(
        f"if({month} BETWEEN 1 AND 12, if(day({date}) = {day}, {date}, NULL), NULL)"
    )


def strike_bucket() -> Column:
    """Return the bucket ID for `strike`, or -1 if it is null.

    Each bucket is at most 3% and at most $10 wide, so it holds at most 10,000 distinct strikes.
    """
    strike = col("strike")
    return coalesce(floor(log1p(strike) * 32) + floor(strike / 10), lit(-1))
