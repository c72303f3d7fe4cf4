"""Train models on a built options mart and score later days with the saved models."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strikemart.models.flip_forecast import (
    build_flip_features,
    forecast_flips,
    score_flips,
)
from strikemart.models.gamma_imputation import GammaModel, impute_gamma
from strikemart.operators.pricing import with_solved_iv
from strikemart.schemas import CONTRACT_DAY
from strikemart.sources import catalog
from strikemart.sources.tables import Table


def _apply_flip_model(facts: DataFrame, start: date, model_path: str) -> DataFrame:
    features = build_flip_features(facts).filter(col("pull_date") >= start)
    return score_flips(PipelineModel.load(model_path), features)


def _apply_gamma_model(facts: DataFrame, start: date, model_path: str) -> DataFrame:
    missing_gamma = facts.filter((col("pull_date") >= start) & col("gamma").isNull())
    predictions = GammaModel.load(facts.sparkSession, model_path).predict(
        with_solved_iv(missing_gamma)
    )
    return predictions.select(*CONTRACT_DAY, "predicted_gamma")


# Model name -> (training function, scoring function).
MODELS = {
    "gex_flip": (forecast_flips, _apply_flip_model),
    "gamma": (impute_gamma, _apply_gamma_model),
}


def train_model(
    spark: SparkSession, target: str, name: str, start: date, path: str
) -> DataFrame:
    """Train on days before `start`, save to the new directory `path` and return holdout scores."""
    train_fn, _ = MODELS[name]
    return train_fn(Table(spark, target, catalog.CONTRACT_FACTS).read(), start, path)


def apply_model(
    spark: SparkSession, target: str, name: str, start: date, path: str
) -> DataFrame:
    """Score the mart's days on or after `start` with the model saved at `path`."""
    _, score_fn = MODELS[name]
    return score_fn(Table(spark, target, catalog.CONTRACT_FACTS).read(), start, path)
