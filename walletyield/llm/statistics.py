"""The beta distribution function, for exact binomial bounds and for rates with a beta prior."""

from __future__ import annotations

import math

import numpy as np

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_cdf(x, a, b, steps: int = 400) -> np.ndarray:
    """P(X <= x) for X ~ Beta(a, b), elementwise, by the continued fraction of the incomplete beta function."""
    x, a, b = np.broadcast_arrays(*(np.asarray(v, float) for v in (x, a, b)))
    swap = x > (a + 1) / (a + b + 2)  # the fraction converges fast below this point; above it use the mirror image
    p, q, z = np.where(swap, b, a), np.where(swap, a, b), np.clip(np.where(swap, 1 - x, x), 0, 1)
    tiny = 1e-300
    d = 1 - (p + q) * z / (p + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    c, f = np.ones_like(z), d.copy()
    for m in range(1, steps):
        for t in (
            m * (q - m) * z / ((p + 2 * m - 1) * (p + 2 * m)),
            -(p + m) * (p + q + m) * z / ((p + 2 * m) * (p + 2 * m + 1)),
        ):
            d = 1 + t * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + t / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            f = f * c * d
        if np.all(np.abs(c * d - 1) < 1e-13):
            break
    with np.errstate(divide="ignore"):
        front = np.exp(_log_gamma(p + q) - _log_gamma(p) - _log_gamma(q) + p * np.log(z) + q * np.log1p(-z)) / p
    part = np.clip(front * f, 0, 1)
    return np.where(swap, 1 - part, part)


def rate_is_below(events, trials, limit: float, error: float) -> np.ndarray:
    """Whether the exact one-sided binomial bound at level ``error`` puts the true rate below ``limit``.

    This is the Clopper-Pearson upper bound: it holds when at most ``events`` in ``trials`` would be seen with
    probability ``error`` or less if the rate were ``limit``.  No trials prove nothing.
    """
    k, n = np.asarray(events, float), np.asarray(trials, float)
    seen = np.where(k >= n, 1.0, 1 - beta_cdf(limit, np.clip(k, 0, np.maximum(n - 1, 0)) + 1, np.maximum(n - k, 1)))
    return (n > 0) & (seen <= error)
