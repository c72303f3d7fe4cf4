"""Test ML models for holdout accuracy, data leakage, persistence and small inputs."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, lit

from strikemart import schemas
from strikemart.models.flip_forecast import (
    build_flip_features,
    forecast_flips,
    score_flips,
)
from strikemart.models.gamma_imputation import GammaModel, impute_gamma
from strikemart.models.pull_anomalies import score_pulls
from strikemart.models.regime_clusters import AXES, cluster_regimes
from strikemart.operators.chain import build_daily_chain
from strikemart.operators.pricing import with_solved_iv
from strikemart.queries.common import build_market_layers
from strikemart.queries.research import (
    HOLDOUT_START,
    bar_regime_clusters,
    pull_anomaly_scores,
)
from strikemart.schemas import CONTRACT_DAY, TICKER_DAY
from strikemart.sources.scratch import materialize
from tests.builders import (
    day,
    fact,
    make_facts_df,
    make_df,
    quote,
    symbol,
    collect_tuples,
    values,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return materialize(build_market_layers(spark, str(data_root / "sf0.1")).facts)


def test_flip_forecasts_beat_base_rate_without_lookahead_bias(facts, tmp_path):
    forecasts_df = forecast_flips(facts, HOLDOUT_START, f"{tmp_path}/model")
    labelled_pdf = forecasts_df.dropna().toPandas()
    flipped = labelled_pdf.flipped.astype(bool)
    probability = labelled_pdf.flip_probability
    train_df = build_flip_features(facts).where(col("next_date") < HOLDOUT_START)
    base_rate = train_df.agg(avg(col("flipped").cast("int"))).first()[0]
    roc_auc = (probability.rank()[flipped].mean() - (flipped.sum() + 1) / 2) / (
        ~flipped
    ).sum()
    assert roc_auc > 0.7
    assert ((probability - flipped) ** 2).mean() < ((base_rate - flipped) ** 2).mean()

    cutoff_filter = col("pull_date") <= date_add(lit(HOLDOUT_START), 10)
    expected = forecasts_df.where(cutoff_filter).drop("flipped").toArrow()
    refitted_df = forecast_flips(
        facts.where(cutoff_filter), HOLDOUT_START, f"{tmp_path}/again"
    )
    assert_same_rows(refitted_df.drop("flipped"), expected)
    features_df = build_flip_features(facts.where(cutoff_filter)).where(
        col("pull_date") >= HOLDOUT_START
    )
    rescored_df = score_flips(PipelineModel.load(f"{tmp_path}/model"), features_df)
    assert_same_rows(rescored_df.drop("flipped"), expected)


def test_gamma_imputation_beats_median_baseline_without_using_greeks(
    spark, facts, tmp_path
):
    imputed_df = impute_gamma(facts, HOLDOUT_START, f"{tmp_path}/model")
    pdf = imputed_df.toPandas()
    holdout_pdf = pdf[pdf.role == "holdout"]
    median = (
        facts.where(col("pull_date") < HOLDOUT_START).agg(F.median("gamma")).first()[0]
    )
    mae = (holdout_pdf.predicted_gamma - holdout_pdf.gamma).abs().mean()
    assert mae < 0.2 * (median - holdout_pdf.gamma).abs().mean()
    assert np.isfinite(pdf.predicted_gamma).all() and (pdf.predicted_gamma >= 0).all()
    assert (pdf.role == "fill").sum() == facts.where("gamma IS NULL").count()

    leakage_cols = [
        "implied_vol",
        "gamma",
        "delta",
        "theta",
        "vega",
        "rho",
        "gex_contribution",
    ]
    features_df = with_solved_iv(
        facts.join(imputed_df, CONTRACT_DAY, "left_semi").drop(*leakage_cols)
    )
    rescored_df = GammaModel.load(spark, f"{tmp_path}/model").predict(features_df)
    compare_cols = [*CONTRACT_DAY, "predicted_gamma"]
    assert_same_rows(rescored_df.select(compare_cols), imputed_df.select(compare_cols))


def test_flip_and_gamma_models_handle_empty_training_set(spark, tmp_path):
    df = make_facts_df(spark, fact(gex_contribution=1.0), fact(0, spot=0.0, gamma=None))
    assert values(
        forecast_flips(df, day(0), f"{tmp_path}/flip"), "flip_probability"
    ) == [0.5]
    zero_spot_gamma, typical_gamma = values(
        impute_gamma(df, day(0), f"{tmp_path}/gamma"), "predicted_gamma"
    )
    assert (zero_spot_gamma, typical_gamma) == (0, pytest.approx(0.2, abs=0.01))


def test_kmeans_converges_with_lower_inertia_than_regime_labels(spark, data_root):
    pdf = bar_regime_clusters(spark, str(data_root / "sf0.01")).toPandas()
    points = pdf[AXES].to_numpy()
    by_cluster = pdf.groupby("cluster_id")
    centroids = by_cluster[["centre_adx", "centre_percentile"]].first().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert len(centroids) == 4 and centroids.tolist() == sorted(centroids.tolist())
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).all()
    assert np.abs(by_cluster[AXES].mean().to_numpy() - centroids).max() <= 0.25
    regime_means = pdf.groupby("regime")[AXES].transform("mean").to_numpy()
    assert squared_distances.min(axis=1).sum() < ((points - regime_means) ** 2).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    rows = [
        {AXES[0]: n / 100, AXES[1]: 50.0, "regime": "RANGING"} for n in range(distinct)
    ] * 3
    clusters_df = cluster_regimes(make_df(spark, schemas.BAR_REGIME, rows))
    assert set(values(clusters_df, "cluster_id")) == set(range(min(distinct, 4)))


def test_flags_only_injected_anomalies_and_reports_reasons(spark):
    rng = random.Random(5)
    anomalies = {
        0: {"underlying_close": 2000.0, "gamma": 5e-6},
        20: {"delta": None},
        21: {"bid": 9.0},
    }
    defaults = {"bid": 1.0, "ask": 1.1, "volume": 1, "delta": 0.5, "iv": 0.3}
    quotes = [quote(ticker="NEW", underlying_close=None)]
    for n in range(30):
        fields = {
            **defaults,
            "underlying_close": 20 * rng.uniform(0.97, 1.03),
            **anomalies.get(n, {}),
        }
        quote_count = 12 if n == 10 else rng.randrange(38, 42)
        quotes += [quote(symbol(k), on=n, **fields) for k in range(quote_count)]

    scores_df = score_pulls(build_daily_chain(make_df(spark, schemas.QUOTES, quotes)))
    assert scores_df.where("anomaly_score >= 0").count() == 31
    assert collect_tuples(scores_df.where("is_anomaly"), "pull_date top_reason") == [
        (day(0), "spot"),
        (day(10), "size"),
        (day(20), "null_greeks"),
        (day(21), "crossed_quotes"),
    ]


def test_pulls_with_reported_incidents_have_higher_anomaly_scores(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_pdf = pull_anomaly_scores(spark, str(data_dir)).toPandas()
    incidents_df = spark.read.parquet(str(data_dir / "pull_incidents.parquet"))
    has_incident = scores_pdf.set_index(TICKER_DAY).index.isin(
        collect_tuples(incidents_df, "pull_date ticker")
    )
    assert scores_pdf.anomaly_score.rank(pct=True)[has_incident].mean() > 0.8
