"""Forecast next-day prices from recent returns, using one model shared by all items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.operators.regression import fit_least_absolute, predict
from trovemark.plans.prices.series import (
    daily_closes,
    item_day_window,
    last_price_day,
    with_growth,
)
from trovemark.runtime import materialise, output_folder
from trovemark.sources.sinks import replace_table, write_report
from trovemark.sources.tables import PRICES_HISTORY

FORECASTS = "price_forecasts"
FORECAST_ERRORS = "price_forecast_errors"

_FEATURES = ("spike", "pull", "last_move", "move_before", "drift")

# An absolute log return above this is treated as a bad quote rather than a market move.
_SPIKE_THRESHOLD = 0.5
# Upper bound on the absolute log return between any two usable prices.
_MAX_LOG_RETURN = 42.0


def _zero_if_spike(log_return: Column) -> Column:
    return F.when(F.abs(log_return) <= _SPIKE_THRESHOLD, log_return).otherwise(0.0)


def _build_features(prices_history: DataFrame) -> DataFrame:
    """Build lagged features and the target log return (``move``) for the day after each close."""
    window = item_day_window()
    recent_log_prices = F.col("recent")
    log_price = F.ln(F.col("close_usd").cast("double"))
    is_next_day = F.datediff(F.lead("price_day").over(window), "price_day") == 1
    next_close = F.when(is_next_day, F.lead("close_usd").over(window))
    cleaned_return = _zero_if_spike(F.col("log_return"))
    rolling_median = F.get(
        F.sort_array(recent_log_prices),
        F.shiftright(F.array_size(recent_log_prices), 1),
    )
    gap_to_median = F.col("to_usual")
    return (
        with_growth(daily_closes(prices_history))
        .withColumns(
            {
                "recent": F.collect_list(log_price).over(window.rowsBetween(-4, 0)),
                "last_move": cleaned_return,
                "move_before": F.lag(cleaned_return, 1, 0.0).over(window),
                "drift": F.sum(cleaned_return).over(window)
                / (F.count("*").over(window) + 10),
                "actual_usd": next_close,
            }
        )
        .withColumn(
            "to_usual",
            F.when(
                F.array_size(recent_log_prices) > 2, rolling_median - log_price
            ).otherwise(0.0),
        )
        .select(
            "item_id",
            F.date_add("price_day", 1).alias("price_day"),
            F.col("close_usd").alias("previous_usd"),
            "actual_usd",
            (F.ln(F.col("actual_usd").cast("double")) - log_price).alias("move"),
            (gap_to_median - _zero_if_spike(gap_to_median)).alias("spike"),
            _zero_if_spike(gap_to_median).alias("pull"),
            "last_move",
            "move_before",
            "drift",
        )
    )


def forecast_prices(prices_history: DataFrame, test_days: int = 14) -> DataFrame:
    """Return one-day-ahead forecasts for the last ``test_days`` days and the following day.

    The model learns the mean reversion of spikes and regular returns using only data from before
    the test period. With no training data, it predicts no change.
    """
    age_days = F.datediff(last_price_day(prices_history), "price_day")
    features = materialise(
        _build_features(prices_history).withColumn("past", age_days >= test_days)
    )
    model = fit_least_absolute(
        features.filter("past and move is not null"), _FEATURES, "move"
    )
    predicted_return = F.greatest(
        F.least(predict(model), F.lit(_MAX_LOG_RETURN)), F.lit(-_MAX_LOG_RETURN)
    )
    return features.filter("not past").select(
        "item_id",
        "price_day",
        "previous_usd",
        "actual_usd",
        (F.col("previous_usd").cast("double") * F.exp(predicted_return)).alias(
            "predicted_usd"
        ),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error for the model and a naive no-change baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(
            F.abs(
                F.ln(
                    F.col(prediction_col).cast("double")
                    / F.col("actual_usd").cast("double")
                )
            )
        )

    return forecasts.agg(
        F.count("actual_usd").alias("rows_tested"),
        mean_abs_log_error("predicted_usd").alias("model_error"),
        mean_abs_log_error("previous_usd").alias("baseline_error"),
    )


def price_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write next-day forecasts for the last two weeks and tomorrow, along with test error metrics."""
    folder = output_folder(spark, data_dir, output_dir)
    forecasts = forecast_prices(PRICES_HISTORY.read(spark, data_dir))
    stored = replace_table(forecasts, folder, FORECASTS)
    write_report(evaluate_forecasts(stored), folder, FORECAST_ERRORS)
    return stored
