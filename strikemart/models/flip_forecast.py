"""Forecast whether a ticker's net gamma exposure will flip sign on its next pull date."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lead,
    lit,
    log1p,
    sqrt,
    try_divide,
    weekday,
    when,
)

from strikemart.functions.dates import daily_window
from strikemart.functions.numeric import gex_sign
from strikemart.operators.contracts import MIN_DTE, dealer_sign
from strikemart.schemas import TICKER_DAY
from strikemart.sources.scratch import materialize

FEATURES = [
    "margin",
    "is_signless",
    "surviving_margin",
    "interest_margin",
    "recent_margin",
    "margin_in_steps",
    "concentration",
    "flip_rate",
]

_RECENT_ROWS, _HABIT_ROWS = 5, 20
_USUAL_STEP, _LEAST_STEP = 0.2, 0.01
_FRIDAY = 4


def _net_to_gross_ratio(signed_value: Column) -> Column:
    """Aggregate to the net-to-gross ratio, from -1 (all puts) to 1 (all calls)."""
    return coalesce(
        try_divide(F.sum(signed_value), F.sum(F.abs(signed_value))), lit(0.0)
    )


def build_flip_features(facts: DataFrame) -> DataFrame:
    """Build one row per ticker-day with `FEATURES`, `next_date` and the next-day label `flipped`.

    A flip is likely when calls and puts nearly offset, so most features measure the margin of the
    current sign: overall, among contracts that still meet `MIN_DTE` at the next pull, by raw open
    interest, and relative to the ticker's average daily change. All features are scale-invariant
    and free of look-ahead.
    """
    gex = col("gex_contribution")
    days_to_next_pull = when(weekday("pull_date") == _FRIDAY, 3).otherwise(1)
    eligible_next_pull = col("dte") - days_to_next_pull >= MIN_DTE
    daily_df = facts.groupBy(*TICKER_DAY).agg(
        gex_sign(F.sum(gex)).alias("sign"),
        _net_to_gross_ratio(gex).alias("balance"),
        _net_to_gross_ratio(when(eligible_next_pull, gex)).alias("surviving_balance"),
        _net_to_gross_ratio(dealer_sign() * col("open_interest")).alias(
            "interest_balance"
        ),
        try_divide(sqrt(F.sum(gex * gex)), F.sum(F.abs(gex))).alias("concentration"),
    )

    ticker_window = daily_window("ticker")
    sign = col("sign")
    balance = col("balance")
    changes_df = daily_df.withColumns(
        {
            "next_date": lead("pull_date").over(ticker_window),
            "flipped": lead(sign).over(ticker_window) * sign < 0,
            "just_flipped": (lag(sign).over(ticker_window) * sign < 0).cast("double"),
            "step": F.abs(balance - lag(balance).over(ticker_window)),
        }
    )
    short_window = ticker_window.rowsBetween(1 - _RECENT_ROWS, 0)
    long_window = ticker_window.rowsBetween(1 - _HABIT_ROWS, 0)
    avg_step = coalesce(avg("step").over(long_window), lit(_USUAL_STEP)) + _LEAST_STEP
    features = {
        "margin": F.abs(balance),
        "is_signless": (sign == 0).cast("double"),
        "surviving_margin": sign * col("surviving_balance"),
        "interest_margin": sign * col("interest_balance"),
        "recent_margin": sign * avg(balance).over(short_window),
        "margin_in_steps": log1p(F.abs(balance) / avg_step),
        "flip_rate": avg("just_flipped").over(long_window),
    }
    features_df = changes_df.withColumns(features).fillna(0.0, FEATURES)
    return features_df.select(*TICKER_DAY, "next_date", "flipped", *FEATURES)


def fit_flip_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labelled rows from `build_flip_features`.

    One all-zero example per class is added, as in Laplace smoothing, so training still succeeds
    when the history is empty or contains no flips.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        *[lit(0.0).alias(name) for name in FEATURES]
    )
    labelled_df = train_df.select(
        col("flipped").cast("double").alias("label"), *FEATURES
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(labelled_df.unionByName(prior_df))


def score_flips(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict `flip_probability` for each row from `build_flip_features`."""
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias(
        "flip_probability"
    )
    return model.transform(features_df).select(*TICKER_DAY, "flipped", probability)


def forecast_flips(facts: DataFrame, start: date, model_path: str) -> DataFrame:
    """Train on outcomes known before `start`, then forecast every day on or after it.

    The model is saved to `model_path`, which must not exist; load it with `PipelineModel.load`.
    """
    features_df = materialize(build_flip_features(facts))
    model = fit_flip_model(features_df.filter(col("next_date") < start))
    model.save(model_path)
    return score_flips(model, features_df.filter(col("pull_date") >= start))
