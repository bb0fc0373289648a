"""Tail probabilities for test statistics, evaluated on the driver for aggregated values only
(one number per coefficient, model or group). Degrees of freedom are whole numbers, for which
the tails are finite sums."""

from __future__ import annotations

import math

# Above so many degrees of freedom Student's t is read off the normal distribution after a
# change of variable that is exact to about 1 / df**2.
LARGE_DF = 10_000


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper(x: float, df: int) -> float:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom: the chance that a
    Poisson process of rate x/2 has fewer than df/2 events, in half steps when df is odd."""
    if df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, df % 2
    powers = [k + odd / 2.0 for k in range(df // 2)]
    tail = math.fsum(math.exp(k * math.log(half) - half - math.lgamma(k + 1.0)) for k in powers)
    return min(1.0, tail + (math.erfc(math.sqrt(half)) if odd else 0.0))


def t_two_sided(t: float, df: int) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom, from the integral of a power
    of the cosine over the angle whose tangent is t / sqrt(df)."""
    if df > LARGE_DF:
        return normal_two_sided(t * (1.0 - 1.0 / (4.0 * df)) / math.sqrt(1.0 + t * t / (2.0 * df)))
    angle = math.atan(abs(t) / math.sqrt(df))
    cosine, term, inside = math.cos(angle), math.sin(angle), 0.0
    if df % 2:
        term *= cosine
    for k in range(2 + df % 2, df + 1, 2):
        inside += term
        term *= cosine * cosine * (k - 1) / k
    if df % 2:
        inside = (inside + angle) * 2.0 / math.pi
    return max(0.0, 1.0 - inside)


def _stirling_error(n: float) -> float:
    """What Stirling's formula leaves out of ln n!."""
    if n < 16:
        return math.lgamma(n + 1.0) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2.0 * math.pi) if n else 0.0
    return (1.0 / 12.0 - (1.0 / 360.0 - 1.0 / (1260.0 * n * n)) / (n * n)) / n


def _log_binomial(k: int, n: int, p: float) -> float:
    """ln P(X = k) for X of ``n`` trials, from the distance of k / n to p; no large terms cancel."""
    if k in (0, n):
        return n * (math.log1p(-p) if k == 0 else math.log(p))
    distance = k * math.log(k / (n * p)) + (n - k) * math.log((n - k) / (n * (1.0 - p)))
    return (_stirling_error(n) - _stirling_error(k) - _stirling_error(n - k) - distance
            + 0.5 * math.log(n / (2.0 * math.pi * k * (n - k))))


def binomial_upper(k: int, n: int, p: float) -> float:
    """P(X >= k) for the successes X of ``n`` trials with chance ``p``.

    The smaller tail is summed from its largest term until terms no longer count, which takes
    some multiple of sqrt(n) steps."""
    if k <= 0 or p >= 1.0:
        return 1.0
    if k > n or p <= 0.0:
        return 0.0
    if k <= n * p:
        return 1.0 - binomial_upper(n - k + 1, n, 1.0 - p)
    odds, term, total, j = p / (1.0 - p), 1.0, 1.0, k
    while j < n and term > total * 1e-18:
        term *= (n - j) / (j + 1) * odds
        total += term
        j += 1
    return min(1.0, math.exp(_log_binomial(k, n, p) + math.log(total)))


def binomial_interval(k: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact two-sided (Clopper-Pearson) limits of the chance behind ``k`` successes in ``n`` trials."""
    def limit(successes: int, tail: float) -> float:
        low, high = 0.0, 1.0
        while high - low > 1e-15 * high and low < (middle := (low + high) / 2.0) < high:
            low, high = (middle, high) if binomial_upper(successes, n, middle) < tail else (low, middle)
        return high

    rest = (1.0 - level) / 2.0
    return (limit(k, rest) if k else 0.0), (limit(k + 1, 1.0 - rest) if k < n else 1.0)
