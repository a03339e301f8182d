"""Forecast each user's next two weeks of uploads with ridge regression on log-scaled history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shutterhouse.plans.models.linear import LinearModel, fit

PERIOD_DAYS = 14

_LOOKBACK_PERIODS = (1, 2, 4, 8, 26)

_FEATURES = (
    *(f"ln(1 + uploads_{lookback})" for lookback in _LOOKBACK_PERIODS),
    *(f"ln(1 + active_{lookback})" for lookback in _LOOKBACK_PERIODS),
    "ln(days_idle)",
    "ln(days_known)",
    f"ln(1 + {PERIOD_DAYS} * uploads_26 / (least(days_known, 364) + 28))",
    f"ln(1 + {PERIOD_DAYS} * active_26 / (least(days_known, 364) + 28))",
)


def histories(daily_df: DataFrame, start_date: date) -> DataFrame:
    """Return lookback features and the `actual_uploads` target for each user and `period`.

    Period 0 begins on `start_date`. A user has one row for each period after that of their first
    upload, up to period 0, so window partitions are bounded by the number of calendar periods.
    """
    day_offset = F.datediff("full_date", F.lit(start_date))
    activity_df = (
        daily_df.filter(day_offset < PERIOD_DAYS)
        .groupBy("user_id", F.floor(day_offset / PERIOD_DAYS).alias("period"))
        .agg(
            F.sum("uploads").alias("uploads"),
            F.count("*").alias("active"),
            F.min(day_offset).alias("first_day"),
            F.max(day_offset).alias("last_day"),
        )
    )
    period_spine_df = activity_df.groupBy("user_id").agg(
        F.expr("explode(sequence(min(period), 0)) AS period")
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    period_start = F.col("period") * PERIOD_DAYS

    def trailing_sum(measure: str, lookback: int) -> Column:
        return (
            F.sum(measure)
            .over(user_window.rowsBetween(-lookback, -1))
            .alias(f"{measure}_{lookback}")
        )

    return (
        period_spine_df.join(activity_df, ["user_id", "period"], "left")
        .fillna(0, ["uploads", "active"])
        .select(
            *("user_id", "period", F.col("uploads").alias("actual_uploads")),
            *(
                trailing_sum(name, lookback)
                for name in ("uploads", "active")
                for lookback in _LOOKBACK_PERIODS
            ),
            (period_start - F.max("last_day").over(preceding_window)).alias(
                "days_idle"
            ),
            (period_start - F.min("first_day").over(preceding_window)).alias(
                "days_known"
            ),
        )
        .filter("days_known > 0")
    )


def train(daily_df: DataFrame, start_date: date) -> LinearModel:
    """Train on all periods before `start_date`, excluding later uploads to avoid leakage."""
    training_df = histories(
        daily_df.filter(F.col("full_date") < start_date), start_date
    ).filter("period < 0")
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    return fit(
        estimator,
        training_df.drop("user_id", "period"),
        _FEATURES,
        "ln(1 + actual_uploads)",
    )


def predict(model: LinearModel, daily_df: DataFrame, start_date: date) -> DataFrame:
    """Forecast the period beginning on `start_date`, alongside previous and actual uploads."""
    features_df = histories(daily_df, start_date).filter("period = 0")
    return features_df.select(
        "user_id",
        F.col("uploads_1").alias("previous_uploads"),
        "actual_uploads",
        F.expm1(F.greatest(model.value(), F.lit(0.0))).alias("forecast_uploads"),
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> Row:
    """Return the mean squared log error of the `model` and of a previous-period `baseline`."""
    return forecasts_df.selectExpr(
        "avg(pow(log1p(forecast_uploads) - log1p(actual_uploads), 2)) AS model",
        "avg(pow(log1p(previous_uploads) - log1p(actual_uploads), 2)) AS baseline",
    ).first()
