from datetime import timedelta

import numpy as np
import pytest

from airledger.analytics.weather import correlate_with_delay
from airledger.prediction.weather_regression import fit_weather_effects
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    DEFAULT_DATE,
    make_flight,
    make_legs_df,
    make_staged_weather_df,
    make_weather_day,
)


def test_correlation_and_regression_are_numerically_stable_with_large_offsets(spark):
    rng = np.random.default_rng(0)
    precip = rng.uniform(0, 20, 30).repeat(4)
    wind = rng.uniform(1e5, 1e5 + 9, 30).repeat(4)
    delays = 1e8 + 0.5 * precip + 0.1 * wind + rng.normal(0, 0.3, len(precip))
    dates = [DEFAULT_DATE + timedelta(i // 4) for i in range(len(precip))]
    legs_df = make_legs_df(
        spark, [make_flight(day, arr_delay=delay) for day, delay in zip(dates, delays)]
    )
    weather_rows = [
        make_weather_day("AAA", day, precip_mm=precip_mm, wind_max_kmh=wind_kmh)
        for day, precip_mm, wind_kmh in set(zip(dates, precip, wind))
    ]

    [(_, _, *correlations)] = collect_sorted_rows(
        correlate_with_delay(legs_df, make_staged_weather_df(spark, weather_rows))
    )
    assert correlations == pytest.approx(
        np.corrcoef([delays, precip, wind])[0, 1:], rel=1e-6
    )
    [(_, _, _, *slopes, _)] = collect_sorted_rows(
        fit_weather_effects(legs_df, make_staged_weather_df(spark, weather_rows))
    )
    centered_features = np.column_stack([precip - precip.mean(), wind - wind.mean()])
    assert slopes == pytest.approx(
        np.linalg.lstsq(centered_features, delays - delays.mean())[0], rel=1e-6
    )
