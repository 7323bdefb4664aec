"""Predict the probability of a late arrival or cancellation from the schedule and daily weather.

Models are trained on flights before a cut-off date and score flights on or after it, which prevents
target leakage from the scored flights.

Every feature is a small integer. A single pass over the flights counts the feature combinations,
and training iterates only over those weighted rows, whose number does not grow with flight volume.
"""

from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import minute_of_day
from airledger.operators.joins import hot_values, left_join_lookup
from airledger.plans.staging import stg_weather_daily
from airledger.plans.star import FLIGHT_KEY, ROUTE, aggregate_by_origin_day, read_legs
from airledger.prediction.relative_risk import fit_ratios, with_relative_risk
from airledger.storage import checkpoint, new_temp_path, write_through

SCORE_FROM = date(2024, 10, 1)

_LEVELS = (["carrier_code"], ["origin_airport"], ["dest_airport"])
_MIN_PROBABILITY = 1e-6
# Clipping bounds: calm wind has no effect on risk, and risk saturates at the upper bounds.
_CALM_WIND_KMH = 18
_STORM_WIND_KMH = 70
_HEAVY_PRECIP_MM = 40
_WIND_STEP_KMH = 6

# SQL expression for each feature. Nulls are imputed with 0, which is neutral for all of them.
_FEATURES = {
    "risk_of_codes": "rint(8 * ln(relative_risk))",
    "time_from_noon": "rint((minute - 720) / 180)",
    **{f"weekday_{day}": f"weekday(fl_date) = {day}" for day in range(6)},
    **{f"{airport}_rain": f"rint(sqrt({airport}_precip_mm))" for airport in ROUTE},
    **{
        f"{airport}_wind": f"rint({airport}_wind_kmh / {_WIND_STEP_KMH})"
        for airport in ROUTE
    },
    **{f"{airport}_unobserved": f"{airport}_precip_mm IS NULL" for airport in ROUTE},
}


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on weather, time of day, weekday and carrier/airport relative risk."""

    ratios: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model saved by `train_risk_model`."""
        ratios = spark.read.parquet(f"{path}/ratios")
        return cls(ratios, LogisticRegressionModel.load(f"{path}/regression"))

    def score(self, legs: DataFrame, staged_weather: DataFrame) -> DataFrame:
        """Add `chance`, a probability strictly between 0 and 1, even if features are missing.

        The model is applied as a column expression to avoid building a feature vector per row.
        """
        weights = zip(
            _FEATURES, self.regression.coefficients.toArray().tolist(), strict=True
        )
        log_odds = self.regression.intercept + sum(
            F.col(name) * weight for name, weight in weights
        )
        probability = _clamp(
            1 / (1 + F.exp(-log_odds)), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
        features_df = _with_features(legs, staged_weather, self.ratios)
        return features_df.withColumn("chance", probability).selectExpr(
            *legs.columns, "chance"
        )


def train_risk_model(
    legs: DataFrame, staged_weather: DataFrame, label: Column, path: str
) -> None:
    """Train a model on `legs` to predict `label`, and save it to the new directory `path`."""
    spark = legs.sparkSession
    _, ratios = fit_ratios(legs, label, _LEVELS)
    ratios = write_through(ratios, f"{path}/ratios")

    feature_counts = (
        _with_features(legs, staged_weather, ratios)
        .groupBy(label.cast("int").alias("label"), *_FEATURES)
        .count()
    )
    # One neutral example per class keeps the fit finite when the training data has only one
    # class, and gives a probability of 0.5 when it is empty.
    pseudo_counts = spark.range(2, numPartitions=1).selectExpr(
        "id", *("0" for _ in _FEATURES), "1"
    )
    features = array_to_vector(F.array(*_FEATURES)).alias("features")
    train_df = checkpoint(
        feature_counts.union(pseudo_counts).select("label", "count", features)
    )
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, maxIter=30)
    estimator.fit(train_df).save(f"{path}/regression")


def predict_late_arrivals(
    legs: DataFrame, staged_weather: DataFrame, score_from: date, model_path: str
) -> DataFrame:
    """Return the late probability and actual outcome of each arrived flight from `score_from`."""
    arrived = legs.filter(measures.has_arrived())
    scored = _backtest(
        arrived, staged_weather, measures.is_late(), score_from, model_path
    )
    return scored.select(
        *FLIGHT_KEY,
        "crs_dep_time",
        measures.is_late().cast("int").alias("is_late"),
        F.col("chance").alias("late_probability"),
    )


def predict_cancellations(
    legs: DataFrame, staged_weather: DataFrame, score_from: date, model_path: str
) -> DataFrame:
    """Return expected and actual cancellations per origin and day, starting at `score_from`."""
    return aggregate_by_origin_day(
        _backtest(
            legs, staged_weather, measures.is_cancelled(), score_from, model_path
        ),
        measures.flight_count(),
        measures.cancelled_flights(),
        F.sum("chance").alias("expected_cancellations"),
    )


def _backtest(
    legs: DataFrame,
    staged_weather: DataFrame,
    label: Column,
    score_from: date,
    path: str,
) -> DataFrame:
    is_train, is_train_weather = (
        F.col(date_col) < score_from for date_col in ("fl_date", "weather_date")
    )
    train_risk_model(
        legs.filter(is_train), staged_weather.filter(is_train_weather), label, path
    )
    model = RiskModel.load(legs.sparkSession, path)
    return model.score(legs.filter(~is_train), staged_weather.filter(~is_train_weather))


def _with_features(
    legs: DataFrame, staged_weather: DataFrame, ratios: DataFrame
) -> DataFrame:
    precip = _clamp(F.max("precip_mm"), 0, _HEAVY_PRECIP_MM)
    wind = (
        _clamp(F.max("wind_max_kmh"), _CALM_WIND_KMH, _STORM_WIND_KMH) - _CALM_WIND_KMH
    )
    daily_weather = checkpoint(
        staged_weather.groupBy("airport_iata", "weather_date").agg(precip, wind)
    )
    df = with_relative_risk(legs, ratios, _LEVELS)
    get_hot_airports = cache(lambda: hot_values(legs, *ROUTE))
    for airport in ROUTE:
        airport_weather = daily_weather.toDF(
            airport, "fl_date", f"{airport}_precip_mm", f"{airport}_wind_kmh"
        )
        df = left_join_lookup(
            df,
            airport_weather,
            [airport, "fl_date"],
            [*ROUTE, "crs_dep_time"],
            get_hot_airports,
        )
    features = (
        f"coalesce(int({expr}), 0) AS {name}" for name, expr in _FEATURES.items()
    )
    return df.withColumn("minute", minute_of_day("crs_dep_time")).selectExpr(
        "*", *features
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def late_arrival_classifier(
    spark: SparkSession,
    snapshot: str,
    score_from: date = SCORE_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train on earlier flights and predict each recent flight's probability of arriving late."""
    legs = read_legs(spark, snapshot)
    weather = stg_weather_daily(spark, snapshot)
    model_path = model_path or new_temp_path(spark, "late-arrival-model")
    return predict_late_arrivals(legs, weather, score_from, model_path)


def cancellation_risk_model(
    spark: SparkSession,
    snapshot: str,
    score_from: date = SCORE_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the number of cancelled departures per airport and day, starting at `score_from`."""
    legs = read_legs(spark, snapshot)
    weather = stg_weather_daily(spark, snapshot)
    model_path = model_path or new_temp_path(spark, "cancellation-model")
    return predict_cancellations(legs, weather, score_from, model_path)
