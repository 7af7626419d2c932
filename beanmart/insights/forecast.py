"""Forecast next year's consumption with one model trained on the pooled history of all countries.

The model works on log consumption. Each country is extrapolated by its own median annual log growth, uncapped.
The pooled regression learns corrections to this baseline: one for a recent change in growth rate, and one for a last
observation that deviates from the country's trend, as with a duplicated or missing report. The weights are fitted by
least absolute deviations. Each iteration aggregates weighted sums into three equations, regardless of panel size.

``reported`` refers to ``Model.reported``: all reported consumption values, with a ``latest_year`` column.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    get,
    greatest,
    lag,
    lit,
    ln,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from beanmart.functions.measures import null_to_zero
from beanmart.functions.years import (
    country_year_window,
    cumulative_window,
    value_at_year_offset,
)
from beanmart.plans.analytics import CONSUMPTION
from beanmart.runtime import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("constant", "change_of_pace", "off_trend")
RECENT_STEPS = 5
RECENT_FIGURES = 3

# Residuals below MIN_RESIDUAL (0.1%) get equal weight. Fitting stops when the relative loss improvement is below the tolerance.
MIN_RESIDUAL = 0.001
CONVERGENCE_TOLERANCE = 0.001

# Round the weights for determinism: further digits would depend on floating-point summation order.
WEIGHT_DIGITS = 6


def build_training_examples(observations: DataFrame) -> DataFrame:
    """Compute point-in-time features and ``usual_step`` (median annual log growth) for rows with positive consumption.

    The ``target`` is the log growth to the next calendar year minus ``usual_step``.
    """
    window = country_year_window()
    year = col("year").cast("double")
    log_kg = ln(CONSUMPTION)

    def median(values: Column) -> Column:
        ordered = sort_array(values)
        count = size(values)
        return null_to_zero(
            (
                get(ordered, shiftright(count - 1, 1))
                + get(ordered, shiftright(count, 1))
            )
            / 2
        )

    def collect_last_n(count: int, value: Column | str) -> Column:
        return collect_list(value).over(window.rowsBetween(1 - count, 0))

    window_columns = {
        "usual_step": median(collect_list("step").over(cumulative_window(window))),
        "recent_step": median(collect_last_n(RECENT_STEPS, "step")),
        "recent": collect_last_n(
            RECENT_FIGURES, struct(year.alias("year"), log_kg.alias("level"))
        ),
        "next_level": value_at_year_offset(log_kg, 1, window),
    }
    median_growth = col("usual_step")
    extrapolated = transform(
        "recent", lambda point: point["level"] + median_growth * (year - point["year"])
    )
    return (
        observations.filter(col(CONSUMPTION) > 0)
        .withColumn(
            "step",
            (log_kg - lag(log_kg).over(window)) / (year - lag(year).over(window)),
        )
        .withColumns(window_columns)
        .select(
            *observations.columns,
            median_growth,
            lit(1.0).alias("constant"),
            (col("recent_step") - median_growth).alias("change_of_pace"),
            (log_kg - median(extrapolated)).alias("off_trend"),
            (col("next_level") - log_kg - median_growth).alias("target"),
        )
    )


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit the feature weights by iteratively reweighted least squares. All are 0 if there are no labeled examples."""
    labeled = examples.filter("target IS NOT NULL")
    weights = dict.fromkeys(FEATURES, 0.0)
    previous_loss = float("inf")
    while True:
        residual = greatest(
            F.abs(col("target") - _predict_correction(weights)), lit(MIN_RESIDUAL)
        )
        sum_exprs = [
            f"sum({left} * {right} / error)"
            for left in FEATURES
            for right in (*FEATURES, "target")
        ]
        loss, *sums = (
            labeled.withColumn("error", residual)
            .selectExpr("sum(error)", *sum_exprs)
            .first()
        )
        if loss is None or loss > previous_loss * (1 - CONVERGENCE_TOLERANCE):
            return weights
        equations = np.reshape(sums, (len(FEATURES), -1))
        solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0]
        weights = dict(
            zip(FEATURES, solution.round(WEIGHT_DIGITS).tolist(), strict=True)
        )
        previous_loss = loss


def _predict_correction(weights: dict[str, float]) -> Column:
    return sum(col(name) * weight for name, weight in weights.items())


def predict(reported: DataFrame, cutoff_year: Column) -> DataFrame:
    """Train through ``cutoff_year`` and predict the next year for countries with positive consumption at the cutoff."""
    year = col("year")
    observations = reported.filter(year <= cutoff_year).withColumn(
        "is_last", year == cutoff_year
    )
    examples = checkpoint(
        build_training_examples(
            observations.select("country_id", year, CONSUMPTION, "is_last")
        )
    ).frame
    weights = fit_weights(examples)
    log.info("forecast weights: %s", weights)
    return examples.filter("is_last").select(
        "country_id",
        (year + 1).alias("year"),
        col(CONSUMPTION).alias("last_kg"),
        (
            col(CONSUMPTION) * exp(col("usual_step") + _predict_correction(weights))
        ).alias("predicted_kg"),
    )


def forecast_next_year(reported: DataFrame) -> DataFrame:
    """Predict the year after the latest one, training on the full history."""
    return predict(reported, col("latest_year"))


def forecast_latest_year(reported: DataFrame) -> DataFrame:
    """Predict the latest year as a holdout and join the actual values to the predictions."""
    actual = reported.filter("year = latest_year").select(
        "country_id", col(CONSUMPTION).alias("actual_kg")
    )
    joined = predict(reported, col("latest_year") - 1).join(
        actual, "country_id", "left"
    )
    return joined.select("country_id", "year", "last_kg", "actual_kg", "predicted_kg")


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecast and the naive last-value baseline."""
    actual = col("actual_kg")

    def median_relative_error(prediction_col: str) -> Column:
        return percentile_approx(F.abs(col(prediction_col) - actual) / actual, 0.5)

    return forecast.filter(actual > 0).agg(
        F.count("*").alias("countries"),
        median_relative_error("predicted_kg").alias("forecast_error"),
        median_relative_error("last_kg").alias("last_figure_error"),
    )


def log_accuracy(forecast: DataFrame) -> None:
    """Log the forecast and last-value baseline errors, at WARNING level if the forecast does not beat the baseline."""
    country_count, error, baseline = evaluate_forecast(forecast).first()
    if country_count:
        level = logging.INFO if error < baseline else logging.WARNING
        log.log(
            level,
            "median error in %d countries: %.4f, or %.4f with the last figure",
            country_count,
            error,
            baseline,
        )
