"""Daily order volume forecast, used as a baseline for detecting incomplete or duplicate loads.

Spark aggregates sales into daily counts. The model is a classical decomposition of those counts into weekly
seasonality, yearly seasonality and a linear trend. Its input is one value per day since the first sale, regardless
of order volume, excluding the placeholder date.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import PLACEHOLDER_DATE
from orderloom.operators.frames import create_small_dataframe
from orderloom.plans.load.orders import filter_sales

_DAYS_PER_WEEK = 7
_DAYS_PER_YEAR = 365
# Half-life, in days, of the exponentially decaying weights used to fit the trend.
_TREND_HALF_LIFE = 12 * _DAYS_PER_WEEK
_MAX_FORECAST_DAYS = _DAYS_PER_YEAR // 2
# Pseudocount that shrinks each ratio toward 1, so noise in sparse counts is not mistaken for seasonality.
_PRIOR_ORDERS = 100.0


def forecast_daily_orders(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return forecast and actual daily sales counts for `days` days from `start`, training only on earlier sales."""
    if not 0 < days <= _MAX_FORECAST_DAYS:
        raise ValueError(f"days must be between 1 and {_MAX_FORECAST_DAYS}, not {days}")
    dated_sales = filter_sales(orders, before=start + timedelta(days=days)).where(
        F.col("order_day") != PLACEHOLDER_DATE
    )
    daily_counts = dict(
        dated_sales.groupBy(F.datediff("order_day", F.lit(start))).count().collect()
    )
    first_offset = min([0, *daily_counts])
    history, actual = np.split(
        np.array(
            [daily_counts.get(offset, 0.0) for offset in range(first_offset, days)]
        ),
        [-first_offset],
    )
    forecast = _extrapolate(history, days)
    rows = [
        (start + timedelta(days=offset), int(actual[offset]), float(forecast[offset]))
        for offset in range(days)
    ]
    return create_small_dataframe(
        orders.sparkSession,
        rows,
        "order_day date, actual_orders bigint, forecast_orders double",
    )


def _extrapolate(history: np.ndarray, days: int) -> np.ndarray:
    if not len(history):
        return np.zeros(days)
    day_indices = np.arange(len(history) + days)
    seasonality = (
        _weekday_factors(history)[day_indices % _DAYS_PER_WEEK]
        * _seasonal_indexes(history)[day_indices % _DAYS_PER_YEAR]
    )
    history_indices, forecast_indices = np.split(day_indices, [len(history)])

    # Fit a slope only if the history is longer than the forecast horizon.
    degree = 1 if len(history_indices) > days else 0
    weights = 0.5 ** ((len(history) - history_indices) / _TREND_HALF_LIFE)
    trend = np.polyfit(
        history_indices - len(history),
        history / seasonality[history_indices],
        degree,
        w=np.sqrt(weights),
    )
    return (
        np.maximum(np.polyval(trend, forecast_indices - len(history)), 0.0)
        * seasonality[forecast_indices]
    )


def _weekday_factors(history: np.ndarray) -> np.ndarray:
    """Return each weekday's volume relative to the centred weekly moving average."""
    return _pooled_ratios(
        history, _centred_moving_average(history, _DAYS_PER_WEEK), _DAYS_PER_WEEK
    )


def _seasonal_indexes(history: np.ndarray) -> np.ndarray:
    """Return the ratio of the weekly to the yearly centred moving average for each day of the year."""
    return _pooled_ratios(
        _centred_moving_average(history, _DAYS_PER_WEEK),
        _centred_moving_average(history, _DAYS_PER_YEAR),
        _DAYS_PER_YEAR,
    )


def _centred_moving_average(history: np.ndarray, window_size: int) -> np.ndarray:
    """Return the centred moving average over `window_size` days, with NaN where the window is incomplete."""
    padding = np.full(window_size // 2, np.nan)
    return np.convolve(
        np.concatenate([padding, history, padding]),
        np.full(window_size, 1 / window_size),
        "valid",
    )


def _pooled_ratios(
    volumes: np.ndarray, baselines: np.ndarray, period: int
) -> np.ndarray:
    """Return the smoothed ratio of total volume to total baseline at each position in the period, or 1 if no baseline exists."""
    valid_indices = np.flatnonzero(~np.isnan(baselines))
    volume_sums, baseline_sums = (
        np.bincount(valid_indices % period, series[valid_indices], period)
        for series in (volumes, baselines)
    )
    return (volume_sums + _PRIOR_ORDERS / _DAYS_PER_WEEK) / (
        baseline_sums + _PRIOR_ORDERS / _DAYS_PER_WEEK
    )
