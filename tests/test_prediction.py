"""Test model accuracy on held-out flights and check for target leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.plans.staging import stage_flights, stg_weather_daily
from airledger.plans.star import to_legs, read_legs
from airledger.prediction import flight_risk, peer_groups, route_forecast
from airledger.prediction.flight_risk import SCORE_FROM
from airledger.prediction.weather_regression import fit_weather_effects
from airledger.session import create_literal_df
from airledger.sources.snapshot import read_table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import (
    DEFAULT_DATE,
    make_flight,
    make_legs_df,
    make_staged_weather_df,
    make_weather_day,
)

ARRIVED_CONDITION = "cancelled = 0 AND arr_delay IS NOT NULL"


def log_loss(event_count, flight_count, probability) -> float:
    return -np.sum(
        event_count * np.log(probability)
        + (flight_count - event_count) * np.log(1 - probability)
    )


def compute_rate_before(flights_df, cutoff_date: date, condition: str) -> float:
    return (
        flights_df.where(F.col("fl_date") < cutoff_date)
        .selectExpr(f"avg(int({condition}))")
        .first()[0]
    )


@pytest.mark.parametrize("data", ["typical_snapshot", "large_snapshot"])
def test_late_arrival_classifier_outperforms_base_rate(spark, request, data):
    snapshot = request.getfixturevalue(data)
    arrived_df = read_legs(spark, snapshot).where(ARRIVED_CONDITION)
    scored_pdf = flight_risk.late_arrival_classifier(spark, snapshot).toPandas()
    labels = scored_pdf.is_late
    probabilities = scored_pdf.late_probability

    assert len(scored_pdf) == arrived_df.where(F.col("fl_date") >= SCORE_FROM).count()
    base_rate = compute_rate_before(arrived_df, SCORE_FROM, "arr_delay > 15")
    assert log_loss(labels, 1, probabilities) < 0.98 * log_loss(labels, 1, base_rate)
    area_under_roc = (
        probabilities.rank()[labels == 1].mean() - (labels.sum() + 1) / 2
    ) / (labels == 0).sum()
    assert area_under_roc > 0.6


def test_cancellation_model_outperforms_base_rate(spark, large_snapshot):
    daily_pdf = flight_risk.cancellation_risk_model(spark, large_snapshot).toPandas()
    probabilities = daily_pdf.expected_cancellations / daily_pdf.flight_count
    assert probabilities.between(0, 1, inclusive="neither").all()
    base_rate = compute_rate_before(
        read_legs(spark, large_snapshot), SCORE_FROM, "cancelled = 1"
    )
    outcomes = daily_pdf.cancelled_flights, daily_pdf.flight_count
    assert log_loss(*outcomes, probabilities) < 0.98 * log_loss(*outcomes, base_rate)


def test_route_forecast_outperforms_overall_rate(spark, large_snapshot):
    routes_pdf = route_forecast.route_on_time_forecast(spark, large_snapshot).toPandas()
    (month,) = routes_pdf.month_start.unique()
    arrived_df = read_legs(spark, large_snapshot).where(ARRIVED_CONDITION)
    overall_rate = compute_rate_before(arrived_df, month, "arr_delay <= 15")

    def weighted_squared_error(forecast) -> float:
        return np.sum(
            routes_pdf.flight_count * (routes_pdf.on_time_rate - forecast) ** 2
        )

    assert routes_pdf.forecast_rate.between(0, 1).all()
    assert weighted_squared_error(
        routes_pdf.forecast_rate
    ) < 0.85 * weighted_squared_error(overall_rate)


def test_predictions_have_no_target_leakage(spark, awkward_snapshot, tmp_path):
    flights_df = read_table(spark, awkward_snapshot, "flights")
    weather_df = stg_weather_daily(spark, awkward_snapshot)
    latest_month = flights_df.selectExpr("trunc(max(fl_date), 'month')").first()[0]

    def run_models(arr_delay_expr: str, cancelled_expr: str, model_dir):
        def with_outcome(column: str, value_expr: str, since: date = SCORE_FROM):
            outcome_col = F.expr(f"if(fl_date >= '{since}', {value_expr}, {column})")
            return to_legs(stage_flights(flights_df.withColumn(column, outcome_col)))

        delayed_df = with_outcome("arr_delay", arr_delay_expr)
        cancelled_df = with_outcome("cancelled", cancelled_expr)
        late_df = flight_risk.predict_late_arrivals(
            delayed_df, weather_df, SCORE_FROM, f"{model_dir}/late"
        )
        daily_df = flight_risk.predict_cancellations(
            cancelled_df, weather_df, SCORE_FROM, f"{model_dir}/days"
        )
        routes_df = route_forecast.forecast_latest_month(
            with_outcome("arr_delay", arr_delay_expr, latest_month)
        )
        return (
            late_df.drop("is_late"),
            daily_df.drop("cancelled_flights"),
            routes_df.drop("on_time_rate"),
        )

    baseline_dfs = run_models("arr_delay", "cancelled", tmp_path / "actual")
    perturbed_dfs = run_models("100 - arr_delay", "1D", tmp_path / "other")
    holdout_df = read_legs(spark, awkward_snapshot).where(
        F.col("fl_date") >= SCORE_FROM
    )
    assert baseline_dfs[0].count() == holdout_df.where(ARRIVED_CONDITION).count() > 0
    for baseline_df, perturbed_df in zip(baseline_dfs, perturbed_dfs):
        assert_rows_equal(baseline_df, collect_sorted_rows(perturbed_df))


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    holdout_df = make_legs_df(
        spark, [make_flight(SCORE_FROM), make_flight(SCORE_FROM, crs_dep_time=None)]
    )
    weather_df = make_staged_weather_df(
        spark, [make_weather_day(day=SCORE_FROM, precip_mm=30.0)]
    )
    late_df = flight_risk.predict_late_arrivals(
        holdout_df, weather_df, SCORE_FROM, str(tmp_path / "late")
    )
    daily_df = flight_risk.predict_cancellations(
        holdout_df, weather_df, SCORE_FROM, str(tmp_path / "days")
    )
    assert collect_sorted_rows(late_df, "late_probability") == [(0.5,)] * 2
    assert collect_sorted_rows(daily_df, "expected_cancellations") == [(1.0,)]
    assert collect_sorted_rows(
        route_forecast.forecast_latest_month(holdout_df), "forecast_rate"
    ) == [(0.5,)]


def test_scores_unseen_categories_when_training_data_has_no_delays(spark, tmp_path):
    unseen_flight = make_flight(
        SCORE_FROM, op_unique_carrier="", origin="NEW", dest="É", crs_dep_time=-5
    )
    flights_df = make_legs_df(spark, [make_flight()] * 50 + [unseen_flight])
    weather_df = make_staged_weather_df(spark, [])
    scored_df = flight_risk.predict_late_arrivals(
        flights_df, weather_df, SCORE_FROM, str(tmp_path / "late")
    )
    assert 0 < scored_df.first().late_probability < 1


def test_regression_recovers_coefficients_and_returns_null_for_degenerate_inputs(spark):
    cases = {
        "PLANE": lambda n: (n % 7, n % 5, 2 + 0.5 * (n % 7) - 3 * (n % 5)),
        "IN LINE": lambda n: (n * 0.1, 20 + n * 0.3, n % 4),
        "DRY": lambda n: (None, n, n % 4),
        "PUNCTUAL": lambda n: (n % 7, n % 5, 0.1),
    }
    flights, weather_days = [], []
    for name, make_observation in cases.items():
        for day_offset in range(30):
            (rain, wind, delay), day = make_observation(
                day_offset
            ), DEFAULT_DATE + timedelta(days=day_offset)
            flights.append(
                make_flight(day, op_unique_carrier=name, origin=name, arr_delay=delay)
            )
            weather_days.append(
                make_weather_day(name, day, precip_mm=rain, wind_max_kmh=wind)
            )
    flights += [flight | {"op_unique_carrier": "FEW"} for flight in flights[:29]]
    unfitted_groups = [("IN LINE", 30), ("DRY", 30), ("PUNCTUAL", 30), ("FEW", 29)]
    assert_rows_equal(
        fit_weather_effects(
            make_legs_df(spark, flights), make_staged_weather_df(spark, weather_days)
        ),
        [
            ("PLANE", 30, 2.0, 0.5, -3.0, 1.0),
            *(row + (None,) * 4 for row in unfitted_groups),
        ],
    )


@pytest.mark.parametrize(
    "data", ["typical_snapshot", "large_snapshot", "awkward_snapshot"]
)
def test_airport_clusters_are_compact_and_converged(spark, request, data):
    airports_pdf = peer_groups.airport_profile_clusters(
        spark, request.getfixturevalue(data)
    ).toPandas()
    features = airports_pdf[list(peer_groups.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(airports_pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert len(centroids) == 4
    assert list(airports_pdf.groupby("cluster_id").airport_iata.min()) == list(
        centroids.index
    )
    assert list(centroids.index[squared_distances.argmin(axis=1)]) == list(
        airports_pdf.cluster_id
    )
    assert squared_distances.min(axis=1).sum() <= 0.7 * scaled_features.size


@pytest.mark.parametrize(
    ("delays", "groups"),
    [([1, 1, 9], "AAC"), ([1, 1.1, 50, 50, 100, 200, 200.1], "AACCEFF")],
)
def test_clustering_handles_duplicate_profiles_and_constant_features(
    spark, delays, groups
):
    rows = [(code, 0.1, delay, 10.0, 0.8) for code, delay in zip("ABCDEFG", delays)]
    features_ddl = ", ".join(f"{name} double" for name in peer_groups.FEATURES)
    profiles_df = create_literal_df(spark, rows, f"airport_iata string, {features_ddl}")
    clustered_df = peer_groups.cluster_profiles(profiles_df)
    assert (
        "".join(
            cluster_id
            for _, cluster_id in collect_sorted_rows(
                clustered_df, "airport_iata", "cluster_id"
            )
        )
        == groups
    )
