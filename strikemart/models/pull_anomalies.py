"""Detect anomalous pulls using per-ticker rolling baselines instead of hard-coded limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from strikemart.functions.dates import daily_window
from strikemart.operators.contracts import gex_contribution
from strikemart.operators.quality import has_any_null
from strikemart.schemas import TICKER_DAY

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_TO_DEVIATION = 1.4826


def _pull_metrics() -> dict[str, tuple[Column, Column]]:
    """Map each pull metric to its aggregate expression and standard deviation floor.

    Magnitudes are log-scaled, so their floors are relative. A rate's floor is at least one row.
    """
    row_count, spot = count("*"), col("spot")

    def rate_metric(condition: Column) -> tuple[Column, Column]:
        return count_if(condition) / row_count, greatest(1 / row_count, lit(0.02))

    return {
        "size": (log(row_count), greatest(1 / row_count, lit(0.08))),
        "spot": (avg(log(when(spot > 0, spot))), lit(0.05)),
        "exposure": (log1p(F.sum(F.abs("gex_contribution"))), lit(0.5)),
        "bad_spots": rate_metric(spot.isNull() | (spot <= 0)),
        "null_greeks": rate_metric(has_any_null(["gamma", "delta", "iv"])),
        "null_quotes": rate_metric(
            has_any_null(["bid", "ask", "open_interest", "volume"])
        ),
        "crossed_quotes": rate_metric(col("bid") > col("ask")),
        "bad_symbols": rate_metric(has_any_null(["expiry", "option_type", "strike"])),
    }


def _median(sorted_values: Column) -> Column:
    middle = (size(sorted_values) - 1) / 2
    lower = F.floor(middle).cast("int")
    upper = ceil(middle).cast("int")
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def score_pulls(
    chain: DataFrame,
    baseline_pulls: int = 20,
    min_pulls: int = 5,
    threshold: float = 5.0,
) -> DataFrame:
    """Compute an anomaly score for every ticker-day in the chain.

    The baseline is the ticker's previous `baseline_pulls` pulls, padded with later pulls at the
    start of its history. Each `<measure>_z` is a robust (median/MAD) z-score against that baseline,
    so one bad pull does not mask the next. `anomaly_score` is the largest absolute z-score and
    `top_reason` names its metric. `is_anomaly` is true when the score exceeds `threshold` and the
    baseline has at least `min_pulls` pulls.
    """
    metrics = _pull_metrics()
    metric_structs = [
        struct(lit(name).alias("measure"), value.alias("value"), floor.alias("floor"))
        for name, (value, floor) in metrics.items()
    ]
    pulls = (
        gex_contribution(chain.withColumnRenamed("underlying_close", "spot"))
        .groupBy(*TICKER_DAY)
        .agg(count("*").alias("row_count"), array(*metric_structs).alias("readings"))
        .select(*TICKER_DAY, "row_count", inline("readings"))
    )

    window = daily_window("ticker", "measure")
    preceding = collect_list("value").over(window.rowsBetween(-baseline_pulls, -1))
    following = collect_list("value").over(window.rowsBetween(1, baseline_pulls))
    baseline = sort_array(F.slice(concat(preceding, following), 1, baseline_pulls))
    abs_deviations = sort_array(
        transform("baseline", lambda x: F.abs(x - col("normal")))
    )
    robust_stddev = greatest(_median(col("gaps")) * _MAD_TO_DEVIATION, "floor")
    scored = (
        pulls.withColumn("baseline", baseline)
        .withColumn("normal", _median(col("baseline")))
        .withColumn("gaps", abs_deviations)
        .withColumn("z", F.round((col("value") - col("normal")) / robust_stddev, 4))
    )

    z = col("z")
    baseline_size = F.max(size("baseline"))
    score = coalesce(F.max(F.abs(z)), lit(0.0))
    return scored.groupBy(*TICKER_DAY, "row_count").agg(
        baseline_size.alias("baseline_pulls"),
        *[
            F.max(when(col("measure") == name, z)).alias(f"{name}_z")
            for name in metrics
        ],
        score.alias("anomaly_score"),
        when(score > 0, F.max(struct(F.abs(z), "measure"))["measure"]).alias(
            "top_reason"
        ),
        ((score > threshold) & (baseline_size >= min_pulls)).alias("is_anomaly"),
    )
