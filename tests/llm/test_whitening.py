import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikemart.llm import queries
from strikemart.llm.subspace_iteration import ConvergenceError, leading_eigenpairs
from strikemart.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import still_mine, with_conflicting_columns

SPECTRA = {
    "flat": np.linspace(64.5, 63.5, 96),
    "spiked": np.r_[4000, 130, np.linspace(68, 48, 94)],
    "decaying": 1 / np.arange(1, 97) ** 2,
    "steep": 0.4 ** np.arange(96),
    "flat with a constant dimension": np.r_[np.linspace(66, 58, 95), 0],
    "flat with five of them": np.r_[np.linspace(64.1, 63.9, 91), np.zeros(5)],
    "tied across the cut": np.r_[9, 8, np.full(60, 5.0), np.linspace(4, 1, 34)],
    "tied to the end": np.r_[9, 8, np.full(94, 5.0)],
    "low rank": np.r_[3, 2, 1, np.zeros(93)],
    "zero": np.zeros(96),
}


def covariance_with(spectrum):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    return eigenvectors * spectrum @ eigenvectors.T


def embeddings(spark, vectors):
    ids = pa.array([None, *range(len(vectors))][: len(vectors)], pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).coalesce(3)


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_within_pass_limit(name):
    spectrum = SPECTRA[name]
    matrix = covariance_with(SPECTRA[name])
    result = leading_eigenpairs(matrix.__matmul__, 96, 24)
    tolerance = 1e-12 * spectrum[0]
    assert result.values == pytest.approx(spectrum[:24], abs=tolerance)
    assert (
        np.abs(matrix @ result.vectors - result.vectors * result.values).max()
        <= tolerance
    )
    assert result.vectors.T @ result.vectors == pytest.approx(np.eye(24), abs=1e-13)
    assert result.passes < 250


def test_leading_eigenpairs_raises_when_not_converged():
    with pytest.raises(ConvergenceError):
        leading_eigenpairs(
            covariance_with(SPECTRA["flat"]).__matmul__, 96, 24, max_passes=5
        )


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    valid_vectors = [
        [1.0, 0.1, 0.0],
        [-1.0, 0.1, 0.0],
        [0.0, 0.1, 2.0],
        [0.0, 0.1, -2.0],
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [np.nan, 0.0, 0.0],
        [0.0, -np.inf, 0.0],
        [1.0] * 100_000,
    ]
    df = with_conflicting_columns(
        embeddings(spark, valid_vectors + invalid_vectors), "whitened", "x", "size"
    )
    model = fit_whitening(df, 3)
    assert (model.count, *model.explained) == pytest.approx((8, 0.8, 0.2))
    assert model.identity_error < 1e-12

    rows = whiten(df, model).orderBy("vec_id").collect()
    expected = 2**0.5 * np.array([[0, 1], [0, -1], [1, 0], [-1, 0]] * 2)
    assert np.array([row.whitened for row in rows[:8]]) == pytest.approx(expected)
    assert [row.whitened for row in rows[8:]] == [None] * len(invalid_vectors)
    assert all(still_mine(row, "x", "size") for row in rows)


@pytest.mark.parametrize("vectors", [[], [[0.1, 0.7]] * 3], ids=["empty", "equal"])
def test_zero_variance_input_returns_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_report_matches_dense_eigendecomposition(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    centred = scaled_deviations / len(x)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]

    report = queries.whitened_embeddings(spark, str(data_root / "sf0.001")).toArrow()
    report = report.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: report[name].to_numpy().reshape(-1, 32) for name in report.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] - signs * expected).max() < 1e-9
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert actual["identity_error"].max() < 1e-12
