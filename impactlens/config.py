"""Parameters of an impact run.

All thresholds of the analysis live in one frozen object so a run is reproducible and
every operator takes the same settings.  The defaults are the values the analysis is
defined with.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum


class Grain(str, Enum):
    """Key granularity: per instance, or per datacenter and instance."""

    INSTANCE = "instance"
    POD = "pod"

    @property
    def entity(self) -> list[str]:
        """Columns of an entity (the thing that gets one impact score)."""
        return ["instance"] if self is Grain.INSTANCE else ["dc", "instance"]

    @property
    def key(self) -> list[str]:
        """Columns of a request key: the entity plus the request type."""
        return self.entity + ["request_type"]


@dataclass(frozen=True)
class ImpactConfig:
    """Thresholds of the comparison calendar, bands, filters and flags."""

    # Calendar: two target days, compared with the same two weekdays of earlier weeks.
    window_days: int = 2
    season_days: int = 7
    history_weeks: int = 8
    bucket: str = "5 minutes"

    # Latency is judged by this percentile of bucket latency.
    latency_percentile: float = 75.0

    # Activity filter of the filtered feed.
    min_activity_share: float = 0.3
    min_feed_activity_share: float = 0.1

    # Tolerance bands: centre plus or minus this many standard deviations.
    band_sigmas: float = 2.0
    epsilon: float = 0.000001
    error_rate_cap: float = 0.999999

    # Flag thresholds on percentage deviations.
    drop_pct: float = -50.0
    rise_pct: float = 100.0

    # Noise gates of the adjusted flag.
    min_volume_share: float = 0.1
    min_latency: float = 1.0
    min_error_rate: float = 0.01

    # A day outside the calendar fails the job instead of being dropped.
    strict: bool = False

    # Compare equal time spans when the log ends part-way through its last day: the
    # last day and the same weekday of every history week keep only buckets up to the
    # time of day of the run's last bucket.
    clip_last_day: bool = False

    feeds: tuple[str, ...] = field(default=("pfe", "simple"))
    # Feeds whose keys are judged only when they are regularly used (the activity filter).
    filtered_feeds: tuple[str, ...] = field(default=("pfe",))

    @property
    def max_offset(self) -> int:
        """Largest day offset that still falls in the calendar (57 by default)."""
        return self.history_weeks * self.season_days + self.window_days - 1

    @property
    def quantile(self) -> float:
        return self.latency_percentile / 100.0


DEFAULT = ImpactConfig()
