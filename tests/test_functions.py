import math
from datetime import date, datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from strikemart.functions.black_scholes import normal_cdf
from strikemart.functions.dates import utc_date, utc_hour
from strikemart.functions.json_text import as_count, parse_number
from strikemart.functions.numeric import meets_price_threshold, round_half_away
from tests.compare import assert_same_rows


def evaluate(spark, function, inputs):
    columns = [function(lit(value)).alias(f"c{n}") for n, value in enumerate(inputs)]
    return list(spark.range(1).select(*columns).toArrow().to_pylist()[0].values())


def test_round_half_away_handles_float_representation_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125: 0.13,
        1.004999: 1.0,
        -0.001: 0.0,
        1e300: 1e300,
    }
    rounded = evaluate(spark, lambda value: round_half_away(value, 2), cases)
    assert list(map(repr, rounded)) == list(map(repr, cases.values()))


def test_thresholds_compare_as_decimals(spark):
    assert 3.15 < 1.05 * 3
    prices = [3.15, 3.149999, 1e30]
    assert evaluate(
        spark, lambda p: meets_price_threshold(p, 1.05, lit(3.0)), prices
    ) == [True, False, True]


def test_utc_date_and_hour_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, tzinfo=timezone.utc) for year in (1969, 2025)
    ]
    assert evaluate(spark, utc_date, timestamps) == [
        date(1969, 12, 31),
        date(2025, 12, 31),
    ]
    assert evaluate(spark, utc_hour, timestamps) == [
        t.replace(minute=0, second=0) for t in timestamps
    ]


def test_parse_number_returns_null_for_invalid_or_non_finite_input(spark):
    raw_values = ["1.5", "-2E3", "n/a", "NaN", "Infinity", "12d", "true", "", "1e999"]
    assert evaluate(spark, parse_number, raw_values) == [1.5, -2000.0] + [None] * 7


def test_as_count_rounds_half_to_even_and_returns_null_on_overflow(spark):
    numbers = [12.0, 2.5, 3.5, 2.7, 2147483647.4, 2147483648.0]
    assert evaluate(spark, as_count, numbers) == [12, 2, 4, 3, 2147483647, None]


def test_normal_cdf_matches_erfc():
    points = np.linspace(-50, 50, 4001)
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in points]
    assert normal_cdf(points) == pytest.approx(expected, abs=1e-15)


@pytest.mark.parametrize(
    "other", [[1.0, 2.001], [1.0, None], [1.0], [1, 2], [1.0, math.nan]]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table({"x": other}))
