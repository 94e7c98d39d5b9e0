"""Executor-side outlier trimming (sigma clipping) of a single biomarker's histogram."""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt, sqrt

import pandas as pd


def trim_histogram_bins(cells: pd.DataFrame, num_stddevs: int) -> pd.DataFrame:
    """Trim outliers iteratively until convergence or until a cutoff falls inside a bin.

    Each row of ``cells`` is a bin of integer values, with their ``count``, ``sum``, sum of
    ``squares``, minimum (``least``) and maximum (``greatest``). Returns one row with the ``low``
    and ``high`` bounds of the remaining values. Its summary statistics are only valid if
    ``settled`` is true. Arithmetic is exact, so a value exactly on a cutoff is kept.
    """
    cells = cells.sort_values("least")
    bin_mins = cells["least"].tolist()
    bin_maxes = cells["greatest"].tolist()
    prefix_sums = [
        list(accumulate(map(int, cells[name]), initial=0))
        for name in ("count", "sum", "squares")
    ]
    start, stop, iterations = 0, len(cells), 0
    while True:
        count, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        variance_numerator = count * sum_squares - total**2
        # A value is kept if |count * value - total| is at most this threshold.
        threshold = isqrt(
            num_stddevs**2 * count * variance_numerator // max(count - 1, 1)
        )
        low = max(bin_mins[start], -((threshold - total) // count))
        high = min(bin_maxes[stop - 1], (total + threshold) // count)
        converged = (low, high) == (bin_mins[start], bin_maxes[stop - 1])
        if converged:
            break
        iterations += 1
        start, stop = bisect_left(bin_maxes, low), bisect_right(bin_mins, high)
        if bin_mins[start] < low or bin_maxes[stop - 1] > high:
            break

    first_row = cells.head(1)
    return first_row[["biomarker"]].assign(
        total_values=max(int(first_row["total_values"].item()), prefix_sums[0][-1]),
        kept_values=count,
        rounds=first_row["rounds"] + iterations,
        mean=total / count,
        stddev=sqrt(variance_numerator / (count * (count - 1))) if count > 1 else None,
        low=low,
        high=high,
        settled=converged,
    )
