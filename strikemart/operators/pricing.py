"""Solve implied volatility from option prices and fit the volatility smile across strikes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    covar_pop,
    kurtosis,
    lit,
    log,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from strikemart.functions.black_scholes import implied_volatility
from strikemart.functions.labels import first_match
from strikemart.functions.symbols import strike_bucket
from strikemart.operators.contracts import dealer_sign
from strikemart.operators.exposure import latest_quote_agg
from strikemart.operators.max_pain import EXPIRY_DAY
from strikemart.operators.skew import BUCKET_COLUMN, with_group_aggregates
from strikemart.schemas import CONTRACT_DAY, TICKER_DAY

_COLLINEARITY_TOLERANCE = 1e-14


def has_model_inputs() -> Column:
    """Return whether a fact row has an option type and a positive spot, strike and mid price."""
    all_positive = (col("spot") > 0) & (col("strike") > 0) & (col("mid_price") > 0)
    return col("option_type").isNotNull() & coalesce(all_positive, lit(False))


def with_solved_iv(facts: DataFrame) -> DataFrame:
    """Add `solved_iv`, the volatility implied by the mid price, or null if there is no solution."""
    price = when(has_model_inputs(), col("mid_price"))
    model_inputs = map(col, ["spot", "strike", "dte"])
    return facts.withColumn(
        "solved_iv", implied_volatility(price, dealer_sign(), *model_inputs)
    )


def build_solved_iv_report(facts: DataFrame) -> DataFrame:
    """Report the solved IV, vendor IV and solver status for each fact row."""
    rules = {"no_input": ~has_model_inputs(), "solved": col("solved_iv").isNotNull()}
    status = first_match(rules, "out_of_range").alias("status")
    solved = with_solved_iv(facts)
    return solved.select(*CONTRACT_DAY, "mid_price", "implied_vol", "solved_iv", status)


def iv_smile_fit(facts: DataFrame) -> DataFrame:
    """Fit a quadratic in x = ln(strike / spot) to the implied volatilities per expiry and day.

    Least squares needs only aggregated moments, so a hot key can be spread across tasks. The basis
    polynomials are orthogonal over each expiry's strikes, which keeps the fit numerically stable
    when strikes are clustered or far from the spot. RMSE is computed from the returned
    coefficients.
    """
    bucket = strike_bucket().alias(BUCKET_COLUMN)
    inputs = facts.select(
        *EXPIRY_DAY, bucket, "strike", "implied_vol", "spot", "pull_ts_utc"
    )
    x = col("x")
    y = col("implied_vol")
    spot = col("latest.spot")
    points = (
        with_group_aggregates(inputs, TICKER_DAY, {"latest": latest_quote_agg()})
        .filter((y > 0) & (col("strike") > 0) & (spot > 0))
        .select(
            *EXPIRY_DAY,
            BUCKET_COLUMN,
            "strike",
            y,
            log(col("strike") / spot).alias("x"),
        )
    )
    moments = {
        "lowest": F.min("strike"),
        "highest": F.max("strike"),
        "mean_x": avg(x),
        "mean_y": avg(y),
        "scale": stddev_pop(x),
        "skew": skewness(x),
        "excess_kurtosis": kurtosis(x),
        "cov_x": covar_pop(x, y),
        "cov_xx": covar_pop(x * x, y),
    }
    coefficients = _quadratic_coefficients()
    residual = col("atm_level") + col("slope") * x + col("curvature") * x * x - y
    is_interior_strike = (col("strike") > col("lowest")) & (
        col("strike") < col("highest")
    )
    return (
        with_group_aggregates(points, EXPIRY_DAY, moments)
        .withColumns(coefficients)
        .groupBy(*EXPIRY_DAY)
        .agg(
            count("*").alias("points"),
            *[F.max(name).alias(name) for name in coefficients],
            sqrt(avg(residual * residual)).alias("rmse"),
            bool_or(is_interior_strike).alias("has_three_strikes"),
        )
        .filter("has_three_strikes")
        .drop("has_three_strikes")
    )


def _quadratic_coefficients() -> dict[str, Column]:
    """Derive the quadratic's coefficients from the moments.

    With x standardised as z, the orthogonal basis is 1, z and z^2 - skew * z - 1.
    """
    mean = col("mean_x")
    scale = col("scale")
    skew = col("skew")
    cov_z = try_divide("cov_x", scale)
    cov_zz = try_divide(col("cov_xx") - 2 * mean * col("cov_x"), scale * scale)
    norm = col("excess_kurtosis") + 2 - skew * skew
    quad_coef = when(
        norm > _COLLINEARITY_TOLERANCE, (cov_zz - skew * cov_z) / norm
    ).otherwise(0.0)
    curvature = try_divide(quad_coef, scale * scale)
    slope_at_mean = try_divide(cov_z - quad_coef * skew, scale)
    return {
        "atm_level": col("mean_y")
        - quad_coef
        - slope_at_mean * mean
        + curvature * mean * mean,
        "slope": slope_at_mean - 2 * curvature * mean,
        "curvature": curvature,
    }
