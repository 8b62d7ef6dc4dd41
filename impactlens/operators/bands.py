"""Tolerance bands and percentage deviations.

With centre ``c``, spread ``sd`` and ``k = cfg.band_sigmas``, ``lo = c - k*sd`` and
``hi = c + k*sd``.  The lower edge differs by metric, most of all for keys that were not
seen in every history week (not ``full``): those can never be flagged for a drop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def count_band(c, sd, full, cfg: ImpactConfig = DEFAULT) -> tuple[Column, Column]:
    """Volume and size band: min is ``lo`` when ``c > 0``, ``lo > 0`` and full, else 0."""
    c, sd, full = _c(c), _c(sd), _c(full)
    lo = c - F.lit(cfg.band_sigmas) * sd
    hi = c + F.lit(cfg.band_sigmas) * sd
    return F.when((c > 0) & (lo > 0) & full, lo).otherwise(F.lit(0.0)), hi


def rate_band(c, sd, full, cfg: ImpactConfig = DEFAULT, cap: bool = True) -> tuple[Column, Column]:
    """Error-rate band (``cap``) and mean-latency band (no cap).

    Min is 0 when ``c <= 0``; otherwise ``lo`` when it exceeds epsilon and the key is
    full; otherwise epsilon.  Max is ``hi``, capped at ``cfg.error_rate_cap`` for rates.
    """
    c, sd, full = _c(c), _c(sd), _c(full)
    eps = F.lit(cfg.epsilon)
    lo = c - F.lit(cfg.band_sigmas) * sd
    hi = c + F.lit(cfg.band_sigmas) * sd
    mn = F.when(c <= 0, F.lit(0.0)).when((lo > eps) & full, lo).otherwise(eps)
    mx = F.least(hi, F.lit(cfg.error_rate_cap)) if cap else hi
    return mn, mx


def percentile_band(c, sd, full, cfg: ImpactConfig = DEFAULT) -> tuple[Column, Column]:
    """Percentile-latency band: min is 0 when not full or ``c = 0``, else the larger of
    ``lo`` and epsilon.  Max is ``hi``."""
    c, sd, full = _c(c), _c(sd), _c(full)
    lo = c - F.lit(cfg.band_sigmas) * sd
    hi = c + F.lit(cfg.band_sigmas) * sd
    return F.when(~full | (c == 0), F.lit(0.0)).otherwise(F.greatest(lo, F.lit(cfg.epsilon))), hi


def delta_pct(c, t, mn, mx) -> Column:
    """How far ``t`` lies outside ``[mn, mx]``, in percent of the crossed edge.

    0 when the centre is not positive or ``t`` is inside; the upper edge is tested
    first, so a band with ``mn > mx`` reads as a rise.
    """
    c, t, mn, mx = _c(c), _c(t), _c(mn), _c(mx)
    return (
        F.when(c <= 0, F.lit(0.0))
        .when(t > mx, F.try_divide(t - mx, mx) * 100)
        .when(t < mn, F.try_divide(t - mn, mn) * 100)
        .otherwise(F.lit(0.0))
    )


def error_delta_pct(c, t, mn, mx, history_volume) -> Column:
    """Error-rate deviation: as ``delta_pct`` when the history rate is positive;
    otherwise 100 when the key had history traffic and now has errors, else 0."""
    c, t, v = _c(c), _c(t), _c(history_volume)
    fresh = F.when((v > 0) & (t > 0), F.lit(100.0)).otherwise(F.lit(0.0))
    return F.when(c > 0, delta_pct(c, t, mn, mx)).otherwise(fresh)
