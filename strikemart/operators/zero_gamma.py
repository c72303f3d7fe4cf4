"""The zero-gamma level: the price at which a ticker's net exposure would change sign.

Every contract is repriced on a grid around spot. The cell with the nearest zero crossing is then
searched on finer grids. Each search is one aggregation over all tickers and days. Grid prices are
exp(`origin` + `width` * offset), for a fixed list of offsets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    exp,
    expr,
    get,
    lit,
    log,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
)

from strikemart.functions.black_scholes import SQRT_TWO_PI, gamma_density_params
from strikemart.functions.numeric import gex_sign
from strikemart.functions.symbols import strike_bucket
from strikemart.operators.contracts import SHARES_PER_CONTRACT, SPOT_MOVE, dealer_sign
from strikemart.operators.exposure import latest_quote_agg
from strikemart.operators.skew import (
    BUCKET_COLUMN,
    collect_buckets,
    join_by_bucket,
    with_group_aggregates,
)
from strikemart.schemas import TICKER_DAY
from strikemart.sources.scratch import materialize

# 0.80, 0.82, ..., 1.20 times the spot.
_INITIAL_GRID_OFFSETS = [math.log(percent / 100) for percent in range(80, 121, 2)]
# Two 12-way refinements bring a cell's midpoint within 0.01% of any price in it.
_REFINED_GRID_OFFSETS = [step / 12 for step in range(13)]
_NUM_REFINEMENTS = 2


def _build_exposure_curves(facts: DataFrame) -> DataFrame:
    """Return the parameters of each fact's exposure-by-price curve, with the ticker-day's spot."""
    strike = col("strike")
    vol = col("implied_vol")
    mean, stddev = gamma_density_params(
        strike, col("dte"), when((vol > 0) & (strike > 0), vol)
    )
    scale = dealer_sign() * col("open_interest") * SHARES_PER_CONTRACT * SPOT_MOVE
    curve_params = {
        "centre": mean,
        "spread": stddev,
        "height": scale / stddev / SQRT_TWO_PI,
    }
    bucket = strike_bucket().alias(BUCKET_COLUMN)
    curves = facts.withColumns(curve_params).select(
        *TICKER_DAY, bucket, *curve_params, "spot", "pull_ts_utc"
    )
    with_latest_quote = with_group_aggregates(
        curves, TICKER_DAY, {"latest": latest_quote_agg()}
    )
    return with_latest_quote.select(
        *TICKER_DAY, BUCKET_COLUMN, *curve_params, "latest.spot"
    )


def _compute_exposure_profiles(
    curves_with_grid: DataFrame, offsets: Sequence[float]
) -> DataFrame:
    """Compute each ticker-day's net exposure at every grid price, as the array `profile`."""
    log_prices = [f"(origin + width * {offset:.17e})" for offset in offsets]
    exposure_exprs = [
        f"exp({x}) * sum(height * exp(pow(({x} - centre) / spread, 2) / -2))"
        for x in log_prices
    ]
    grouped = curves_with_grid.groupBy(*TICKER_DAY, "spot", "origin", "width")
    return grouped.agg(
        expr(f"array({', '.join(exposure_exprs)})").alias("profile"), collect_buckets()
    )


def _cell_indices(offsets: Sequence[float]) -> Column:
    return sequence(lit(0), lit(len(offsets) - 2))


def _refine_grid(
    profiles: DataFrame, offsets: Sequence[float], cell_index: Column
) -> DataFrame:
    """Return a finer grid that spans the given cell of each profile."""
    edges, width = lit(offsets), col("width")
    return profiles.select(
        *TICKER_DAY,
        "bands",
        (col("origin") + width * edges[cell_index]).alias("origin"),
        (width * (edges[cell_index + 1] - edges[cell_index])).alias("width"),
    )


def compute_zero_gamma_level(facts: DataFrame) -> DataFrame:
    """Count each ticker-day's zero crossings within 20% of spot, and locate the nearest one."""
    curves = materialize(_build_exposure_curves(facts))
    profile = col("profile")
    with_initial_grid = curves.withColumns({"origin": log("spot"), "width": lit(1.0)})
    crossings = F.filter(
        _cell_indices(_INITIAL_GRID_OFFSETS),
        lambda i: gex_sign(profile[i]) * gex_sign(profile[i + 1]) < 0,
    )
    initial_profiles = materialize(
        _compute_exposure_profiles(with_initial_grid, _INITIAL_GRID_OFFSETS).withColumn(
            "crossings", crossings
        )
    )

    spot_index = _INITIAL_GRID_OFFSETS.index(0)
    crossing_distances = transform(
        "crossings", lambda i: struct(F.abs(i + 0.5 - spot_index), i.alias("cell"))
    )
    nearest_cell = array_min(crossing_distances)["cell"]
    grids = _refine_grid(
        initial_profiles.filter(size("crossings") > 0),
        _INITIAL_GRID_OFFSETS,
        nearest_cell,
    )
    refined_crossings = F.filter(
        _cell_indices(_REFINED_GRID_OFFSETS),
        lambda i: signum(profile[i]) != signum(profile[i + 1]),
    )
    for _ in range(_NUM_REFINEMENTS):
        curves_with_grid = join_by_bucket(curves, grids, TICKER_DAY)
        grids = _refine_grid(
            _compute_exposure_profiles(curves_with_grid, _REFINED_GRID_OFFSETS),
            _REFINED_GRID_OFFSETS,
            get(refined_crossings, 0),
        )

    midpoint = exp(col("origin") + col("width") / 2)
    levels = grids.select(*TICKER_DAY, midpoint.alias("zero_gamma_price"))
    crossing_counts = initial_profiles.select(
        *TICKER_DAY, "spot", size("crossings").alias("crossings")
    )
    return crossing_counts.join(levels, TICKER_DAY, "left")
