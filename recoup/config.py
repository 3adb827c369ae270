"""Run parameters of the win-back analysis."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from decimal import Decimal

DEFAULT_AS_OF = date(2025, 12, 31)
DEFAULT_BRAND_PATTERN = "%tessaline%"

# Letter grades given to the six score buckets of a lead list, best first.
GRADES = ("A", "B", "C", "D", "D", "D")


def months_back(day: date, months: int) -> date:
    """Calendar months before ``day``, clamped to the month end (May 31 - 3 = Feb 28)."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


def month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def month_ends(first_month: str, last_month: str) -> list[date]:
    """Last days of the calendar months "YYYY-MM" from ``first_month`` to ``last_month``."""
    y, m = int(first_month[:4]), int(first_month[5:7])
    end = (int(last_month[:4]), int(last_month[5:7]))
    days = []
    while (y, m) <= end:
        days.append(month_end(y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return days


@dataclass(frozen=True)
class WinbackConfig:
    """Everything the analysis hard-codes, plus the optional corrections.

    as_of: the as-of date D every lookback hangs off.
    load_time: the time stamped on every row of the loss and lead tables.
    anchor: "earliest" reproduces the source (the earliest line of a pair fills
        the ``last_*`` columns); "latest" takes the latest line.
    label: "source" keeps the source's level-label rule; "deepest" takes the
        deepest present level name.
    cap_at_as_of: ignore lines dated after D in every pair and location measure.
    exact_math: keep the fraction the source's integer division drops in the score.
    dedupe_before_grading: grade distinct lead rows instead of raw candidates.
    """

    as_of: date = DEFAULT_AS_OF
    load_time: datetime | None = None
    lookback_months: int = 15
    recent_months: int = 3
    short_days: int = 30
    growth_days: int = 60
    prior_days: int = 120
    min_loss: Decimal = Decimal(1000)
    rank_buckets: int = 5
    anchor: str = "earliest"
    label: str = "source"
    cap_at_as_of: bool = False
    exact_math: bool = False
    dedupe_before_grading: bool = False

    def __post_init__(self):
        if self.anchor not in ("earliest", "latest"):
            raise ValueError(f"anchor must be 'earliest' or 'latest', not {self.anchor!r}")
        if self.label not in ("source", "deepest"):
            raise ValueError(f"label must be 'source' or 'deepest', not {self.label!r}")
        if self.lookback_months % self.recent_months:
            raise ValueError("lookback_months must be a multiple of recent_months")

    def with_(self, **changes) -> "WinbackConfig":
        return replace(self, **changes)

    @property
    def stamp(self) -> datetime:
        """Load time; midnight of the as-of date unless given, so reruns stamp alike."""
        if self.load_time is not None:
            return self.load_time
        return datetime(self.as_of.year, self.as_of.month, self.as_of.day)

    @property
    def periods(self) -> int:
        """How many recent periods fit in the lookback (15 / 3 = 5)."""
        return self.lookback_months // self.recent_months

    @property
    def lookback_start(self) -> date:
        return months_back(self.as_of, self.lookback_months)

    @property
    def recent_start(self) -> date:
        return months_back(self.as_of, self.recent_months)

    @property
    def short_start(self) -> date:
        return self.as_of - timedelta(days=self.short_days)

    @property
    def current_start(self) -> date:
        return self.as_of - timedelta(days=self.growth_days)

    @property
    def prior_start(self) -> date:
        return self.as_of - timedelta(days=self.prior_days)
