"""Exact confidence bounds for a binomial proportion."""

from __future__ import annotations

import math

import numpy as np


def upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= events) is ``alpha``, or 1 for zero trials."""
    if events >= trials:
        return 1.0
    # Truncate the sum: at rates above the observed rate, terms this far below ``events`` are negligible in double precision.
    counts = np.arange(max(0, events - 40 * math.isqrt(events) - 40), events + 1)
    log_binom_coeffs = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high
