"""Impute gammas missing from the vendor data, which would otherwise count as zero exposure.

All Greeks are missing together, so predictions use only a fact's prices and contract terms. These
give two Black-Scholes gammas: one at the volatility implied by the mid price, and one at the
ticker's typical volatility. The model learns the typical volatilities and the linear combination
of the two gammas that best fits the vendor's gamma.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
)

from strikemart.functions.black_scholes import MAX_VOL, MIN_VOL, model_gamma
from strikemart.operators.pricing import with_solved_iv
from strikemart.operators.skew import join_lookup
from strikemart.schemas import CONTRACT_DAY
from strikemart.sources.scratch import materialize

# Prior feature weights: use the price-implied volatility if available, else the typical one.
PRIOR_WEIGHTS = {"priced_gamma": 1.0, "typical_gamma": 0.0, "fallback_gamma": 1.0}
PRIOR_VOL = 0.3
CONTRACT_TERM_COLUMNS = ["option_type", "spot", "strike", "dte", "mid_price"]

_SMALL_ERROR = 0.001


@dataclass(frozen=True)
class GammaModel:
    """Gamma regression. `typical_vols` has one row per ticker, plus a null-ticker market row."""

    typical_vols: DataFrame
    blend: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "GammaModel":
        """Fit the model on `with_solved_iv` output for facts with a non-null gamma."""
        typical_vols = materialize(
            train_df.filter(col("implied_vol").between(MIN_VOL, MAX_VOL))
            .rollup("ticker")
            .agg(exp(avg(log("implied_vol"))).alias("typical_vol"))
        )
        prior = _build_prior_examples(train_df.sparkSession)
        features = (
            _with_features(train_df, typical_vols)
            .select(*prior.columns)
            .unionByName(prior)
        )
        # Stale prices produce outlier gammas. Weighting by the inverse error makes the squared loss
        # approximate an absolute loss, so outliers cannot dominate the fit.
        prior_gamma = sum(col(name) * coef for name, coef in PRIOR_WEIGHTS.items())
        weight = 1 / (F.abs(col("gamma") - prior_gamma) + _SMALL_ERROR)
        assembler = VectorAssembler(inputCols=list(PRIOR_WEIGHTS), outputCol="features")
        regression = LinearRegression(
            labelCol="gamma", weightCol="weight", fitIntercept=False
        )
        blend = Pipeline(stages=[assembler, regression]).fit(
            features.withColumn("weight", weight)
        )
        return cls(typical_vols, blend)

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add `predicted_gamma` to facts returned by `with_solved_iv`."""
        gamma = F.round(greatest("prediction", lit(0.0)), 8).alias("predicted_gamma")
        scored = self.blend.transform(_with_features(facts, self.typical_vols))
        return scored.select(*facts.columns, gamma)

    def save(self, path: str) -> None:
        """Save the model under `path`, which must not already exist."""
        self.typical_vols.write.parquet(f"{path}/typical_vols")
        self.blend.save(f"{path}/blend")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GammaModel":
        return cls(
            spark.read.parquet(f"{path}/typical_vols"),
            PipelineModel.load(f"{path}/blend"),
        )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Encode each prior weight as a synthetic example, so the fit is never underdetermined."""
    examples = [
        struct(
            *[lit(float(name == feature)).alias(name) for name in PRIOR_WEIGHTS],
            lit(weight).alias("gamma"),
        )
        for feature, weight in PRIOR_WEIGHTS.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*examples)))


def _with_features(facts: DataFrame, typical_vols: DataFrame) -> DataFrame:
    market_vol = (
        typical_vols.filter(col("ticker").isNull()).select("typical_vol").scalar()
    )
    spot = col("spot")
    strike = col("strike")
    solved_iv = col("solved_iv")
    typical_vol = coalesce("typical_vol", market_vol, lit(PRIOR_VOL))

    def compute_gamma(vol: Column, condition: Column) -> Column:
        gamma = model_gamma(spot, strike, col("dte"), vol)
        return when(condition & (spot > 0) & (strike > 0), gamma).otherwise(0.0)

    features = {
        "priced_gamma": compute_gamma(solved_iv, solved_iv.isNotNull()),
        "typical_gamma": compute_gamma(col("typical_vol"), solved_iv.isNotNull()),
        "fallback_gamma": compute_gamma(col("typical_vol"), solved_iv.isNull()),
    }
    joined = join_lookup(facts, typical_vols, ["ticker"])
    return joined.withColumn("typical_vol", typical_vol).withColumns(features)


def impute_gamma(facts: DataFrame, start: date, model_path: str) -> DataFrame:
    """Train on non-null gammas before `start`, save the model, and score all other facts.

    Rows with a null gamma get the role 'fill'. The rest form the 'holdout' set for evaluation.
    """
    inputs = facts.select(*CONTRACT_DAY, *CONTRACT_TERM_COLUMNS, "gamma", "implied_vol")
    priced = materialize(with_solved_iv(inputs))
    is_missing = col("gamma").isNull()
    is_train = ~is_missing & (col("pull_date") < start)
    model = GammaModel.fit(priced.filter(is_train))
    model.save(model_path)
    role = when(is_missing, "fill").otherwise("holdout").alias("role")
    predictions = model.predict(priced.filter(~is_train).drop("implied_vol"))
    return predictions.select(*CONTRACT_DAY, role, "gamma", "predicted_gamma")
