"""Fit long-term trends and detect growth phases for each series."""

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer

from uptake.models.histories import fit_histories
from uptake.schemas import field_key

EPOCH = date(1970, 1, 1)

# Bisection stops once refining the slope cannot reduce any residual by more than this.
ERROR_TOLERANCE = 1e-6


def fit_robust_trends(closes: DataFrame, origin: date, min_days: int = 14) -> DataFrame:
    """Fit a least absolute deviations (LAD) line to each field's daily closes.

    Unlike least squares, LAD is robust to failed readings. `slope` is the growth per day,
    `intercept` is the fitted value at `origin`, and `abs_error` is the sum of absolute residuals.
    """
    if min_days < 2:
        raise ValueError(f"a line needs at least two days, got {min_days}")
    origin_offset = (origin - EPOCH).days
    fitted = fit_histories(
        closes,
        "close",
        min_days,
        lambda days, values: fit_lad_lines(days - origin_offset, values),
        "struct<slope: double, intercept: double, abs_error: double>",
    )
    return fitted.select(*field_key(closes), "n_days", "fit.*")


def fit_lad_lines(x: np.ndarray, y: np.ndarray) -> list[tuple[float, float, float]]:
    """Return the LAD slope, intercept and error for each row, using bisection on the slope.

    For a given slope, the optimal intercept is the median residual, and the resulting error is
    convex in the slope. The error decreases as long as the upper half of the residuals has a
    larger sum of x values than the lower half.
    """
    step_slopes = np.diff(y) / np.diff(x)
    low = step_slopes.min(axis=1)
    high = step_slopes.max(axis=1)
    half = x.shape[1] // 2
    x_range = x[:, -1] - x[:, 0]
    while True:
        slope = low / 2 + high / 2
        unconverged = (
            ((high - low) * x_range > ERROR_TOLERANCE) & (low < slope) & (slope < high)
        )
        residuals = y - slope[:, None] * x
        if not unconverged.any():
            break
        x_by_residual = np.take_along_axis(x, residuals.argsort(axis=1), axis=1)
        slope_too_low = x_by_residual[:, -half:].sum(axis=1) > x_by_residual[
            :, :half
        ].sum(axis=1)
        low = np.where(unconverged & slope_too_low, slope, low)
        high = np.where(unconverged & ~slope_too_low, slope, high)
    intercept = np.median(residuals, axis=1)
    error = np.abs(residuals - intercept[:, None]).sum(axis=1)
    return list(zip(slope, intercept, error, strict=True))


def detect_growth_phases(
    gains: DataFrame, shortest: int = 7, penalty: float = 2, min_days: int = 14
) -> DataFrame:
    """Segment each field's positive daily gains into phases of at least `shortest` observations.

    The segmentation minimises the squared deviations of the log gains from their phase mean, plus
    `penalty` per phase. `typical_gain` is the geometric mean of a phase's gains.
    """
    fitted = fit_histories(
        gains.where(col("gain") > 0),
        "gain",
        max(min_days, shortest),
        partial(find_optimal_phases, shortest=shortest, penalty=penalty),
        "array<struct<first_day: date, last_day: date, n_days: int, typical_gain: double>>",
    )
    return fitted.select(*field_key(gains), inline_outer("fit"))


def find_optimal_phases(
    days: np.ndarray, gains: np.ndarray, shortest: int, penalty: float
) -> list[list[tuple[int, int, int, float]]]:
    """Segment each row at its change points using optimal partitioning (Jackson et al., 2005).

    The total sum of squares is constant across segmentations, so only per-phase sums are compared.
    """
    n_series, length = gains.shape
    prefix_sums = np.pad(np.log(gains).cumsum(axis=1), ((0, 0), (1, 0)))
    cost = np.full((n_series, length + 1), np.inf)
    cost[:, 0] = 0
    last_start = np.zeros((n_series, length + 1), dtype=int)
    for end in range(shortest, length + 1):
        starts = np.arange(end - shortest + 1)
        explained = (prefix_sums[:, [end]] - prefix_sums[:, starts]) ** 2 / (
            end - starts
        )
        candidates = cost[:, starts] + penalty - explained
        cost[:, end], last_start[:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    segmentations = []
    for row in range(n_series):
        phases, end = [], length
        while end:
            start = int(last_start[row, end])
            geo_mean = np.exp(
                (prefix_sums[row, end] - prefix_sums[row, start]) / (end - start)
            )
            phases.append(
                (int(days[row, start]), int(days[row, end - 1]), end - start, geo_mean)
            )
            end = start
        segmentations.append(phases[::-1])
    return segmentations
