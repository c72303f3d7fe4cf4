"""The Black-Scholes model for European options on a non-dividend-paying underlying."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import exp, log, pandas_udf, sqrt

RATE = 0.04
DAYS_PER_YEAR = 365
MIN_VOL = 0.01
MAX_VOL = 5.0
# Implied volatility is indeterminate within half a cent of the price at either volatility bound.
PRICE_MARGIN = 0.005
SQRT_TWO_PI = math.sqrt(2 * math.pi)

_VOL_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100

# Hart's rational approximation of the normal tail, highest power first, as published in
# G. West, "Better approximations to cumulative normal functions" (2005).
_TAIL_NUMERATOR = [
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
]
_TAIL_DENOMINATOR = [
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
]


def gamma_density_params(
    strike: Column, dte: Column, vol: Column
) -> tuple[Column, Column]:
    """Return the mean and standard deviation of gamma * spot as a normal density in log spot."""
    years = dte / DAYS_PER_YEAR
    return log(strike) - (vol * vol / 2 + RATE) * years, vol * sqrt(years)


def model_gamma(spot: Column, strike: Column, dte: Column, vol: Column) -> Column:
    """Compute the gamma of a call or put. All arguments must be positive."""
    mean, stddev = gamma_density_params(strike, dte, vol)
    return exp(((log(spot) - mean) / stddev) ** 2 / -2) / (spot * stddev * SQRT_TWO_PI)


def implied_volatility(
    price: Column, option_sign: Column, spot: Column, strike: Column, dte: Column
) -> Column:
    """Compute implied volatility from `price`. `option_sign` is 1 for a call and -1 for a put.

    Returns null unless the price is at least `PRICE_MARGIN` inside the range of model prices
    from `MIN_VOL` to `MAX_VOL`. Uses a pandas UDF because Spark has no normal CDF.
    """

    @pandas_udf("double")
    def solve(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            solve_volatility(*[column.to_numpy(float) for column in columns])
        )

    # Pickle the solver by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    years = dte / DAYS_PER_YEAR
    return solve(price, option_sign, spot, strike * exp(years * -RATE), sqrt(years))


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF, accurate to about 1e-15."""
    abs_x = np.minimum(np.abs(x), 40.0)
    ratio = np.polyval(_TAIL_NUMERATOR, abs_x) / np.polyval(_TAIL_DENOMINATOR, abs_x)
    tail = np.exp(-abs_x * abs_x / 2) * ratio
    return np.where(x > 0, 1 - tail, tail)


def _price_and_vega(
    params: np.ndarray, vol: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    sign, spot, discounted_strike, sqrt_years = params
    stddev = vol * sqrt_years
    d1 = np.log(spot / discounted_strike) / stddev + stddev / 2
    signed_price = spot * normal_cdf(sign * d1) - discounted_strike * normal_cdf(
        sign * (d1 - stddev)
    )
    return sign * signed_price, spot * sqrt_years * np.exp(-d1 * d1 / 2) / SQRT_TWO_PI


def solve_volatility(price: np.ndarray, *contract_params: np.ndarray) -> np.ndarray:
    """Solve for the implied volatilities of a batch of prices.

    `contract_params` holds the option sign, spot, discounted strike and sqrt(years to expiry).
    Newton's method converges in a few iterations for most rows, with a bisection fallback when a
    step would leave the bracketing interval. Rows with no solution return NaN.
    """
    params = np.array(contract_params)
    result = np.full(len(price), np.nan)
    with np.errstate(all="ignore"):
        above_min = price >= _price_and_vega(params, MIN_VOL)[0] + PRICE_MARGIN
        below_max = price <= _price_and_vega(params, MAX_VOL)[0] - PRICE_MARGIN
        row_idx = np.flatnonzero(above_min & below_max)
        low, vol, high = (
            np.full(len(row_idx), initial) for initial in (MIN_VOL, 0.5, MAX_VOL)
        )
        for _ in range(_MAX_ITERATIONS):
            if not len(row_idx):
                break
            model_price, vega = _price_and_vega(params[:, row_idx], vol)
            residual = model_price - price[row_idx]
            low, high = np.where(residual < 0, vol, low), np.where(
                residual > 0, vol, high
            )
            newton_vol = vol - residual / vega
            next_vol = np.where(
                (low <= newton_vol) & (newton_vol <= high), newton_vol, (low + high) / 2
            )
            result[row_idx] = next_vol
            active = np.abs(next_vol - vol) > _VOL_TOLERANCE
            row_idx, low, vol, high = (
                row_idx[active],
                low[active],
                next_vol[active],
                high[active],
            )
    return result
