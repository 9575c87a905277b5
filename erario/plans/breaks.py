"""Months from which an entity's revenue follows a new level or trend.

A series of logarithms is cut into segments with a straight line each.  Every cut must
lower the squared residuals by more than a penalty in units of the series' own noise, so
ordinary ups and downs cause none.  The best cuts are found exactly, by extending the best
segmentation of every shorter stretch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest values of a segment, and the penalty of a cut as a multiple of ln(n) and the noise.
LEAST_VALUES = 24
PENALTY = 3.0


def _residuals(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through values ``i`` to ``j - 1``, at ``[i, j]``."""
    t, y = t - t.mean(), y - y.mean()
    sums = [np.append(0.0, np.cumsum(x)) for x in (np.ones(len(t)), t, y, t * t, t * y, y * y)]
    n, st, sy, stt, sty, syy = (x[None, :] - x[:, None] for x in sums)
    n = np.maximum(n, 1)
    tt, ty, yy = stt - st * st / n, sty - st * sy / n, syy - sy * sy / n
    return np.maximum(yy - np.divide(ty * ty, tt, out=np.zeros_like(tt), where=tt > 1e-9), 0.0)


def best_cuts(t: np.ndarray, y: np.ndarray, least: int = LEAST_VALUES, penalty: float = PENALTY) -> tuple[int, ...]:
    """First values of all segments but the first; of equally good cuts the fewest, then the earliest."""
    size = len(y)
    noise = float(np.mean(np.diff(y) ** 2)) / 2 if size > 1 else 0.0
    if size < 2 * least or noise == 0:
        return ()
    cost, price = _residuals(t, y), penalty * math.log(size) * noise
    total, cuts = np.full(size + 1, np.inf), [()] * (size + 1)
    for end in range(least, size + 1):
        total[end], cuts[end] = cost[0, end], ()
        starts = np.arange(least, end - least + 1)
        if not len(starts):
            continue
        sums = total[starts] + cost[starts, end] + price
        least_sum = min(sums.min(), total[end])
        # Sums this close only differ by rounding.
        equal = [(*cuts[i], int(i)) for i in starts[sums <= least_sum + 1e-9 * price]]
        if total[end] > least_sum + 1e-9 * price:
            total[end], cuts[end] = least_sum, min(equal, key=lambda c: (len(c), c))
    return cuts[size]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("t")
    t, y = series["t"].to_numpy(float), series["y"].to_numpy(float)
    bounds = [0, *best_cuts(t, y), len(y)]
    rows, line = [], None
    for i, j in zip(bounds, bounds[1:]):
        middle, level, slope = t[i:j].mean(), y[i:j].mean(), None
        if j - i > 1:
            away = t[i:j] - middle
            slope = float(away @ (y[i:j] - level) / (away @ away))
        at_start = level + (slope or 0.0) * (t[i] - middle)
        shift = None if line is None else at_start - (line[0] + line[1] * (t[i] - line[2]))
        rows.append((series["entity_id"].iloc[0], series["period"].iloc[i], series["period"].iloc[j - 1], j - i, slope, shift))
        line = (level, slope or 0.0, middle)
    return pd.DataFrame(rows, columns=["entity_id", "first_period", "last_period", "n_values", "monthly_growth", "shift"])


def series_breaks(panel: DataFrame) -> DataFrame:
    """The segments of every entity's ICMS, one row each.

    ``monthly_growth`` is the slope of the segment's line of ln(ICMS) on months, ``shift``
    the step from the previous segment's line to it at ``first_period``.  Null, zero and
    negative amounts are left out, and an entity without others has no row.  An entity has at
    most one value a month, so the calendar bounds the series that one task holds.
    """
    month = F.year("period") * 12 + F.month("period")
    series = panel.where("icms > 0").select("entity_id", "period", month.alias("t"), F.ln(F.col("icms").cast("double")).alias("y"))
    return series.groupBy("entity_id").applyInPandas(
        _segments, "entity_id bigint, first_period date, last_period date, n_values bigint, monthly_growth double, shift double"
    )
