"""Parameters of the trade preparation build, checked once."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date

# Default analysis settings of the study: quote window, price cap, activity
# threshold and the 999/1000 per-collection price quantile.
DEFAULT_START = date(2017, 10, 19)
DEFAULT_END = date(2025, 4, 1)
DEFAULT_MAX_PRICE_USD = 5_000_000.0
DEFAULT_MIN_ACTIVE_WEEKS = 8
DEFAULT_QUANTILE_RESOLUTION = 1000
DEFAULT_QUANTILE_OFFSET = 999

CUTOFF_METHODS = ("exact", "approx")

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Return ``name`` if it is a plain SQL identifier, else raise.

    Database and table names reach Spark SQL only through this check, so a
    parameter can never inject query text.
    """
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class BuildConfig:
    """Thresholds and switches of one build.

    ``start`` and ``end`` bound the quote window as UTC midnights, start
    included and end excluded.  The per-collection cutoff is the value at
    rank ``max(1, ceil(n * offset / resolution))`` of the collection's priced
    trades; ``cutoff_method`` chooses an exact cutoff or one within a rank error.
    ``rank_accuracy`` bounds the rank error of approximate cutoffs, and
    ``broadcast_max_rows`` the largest per-key table that is broadcast
    instead of shuffled.
    """

    start: date = DEFAULT_START
    end: date = DEFAULT_END
    max_price_usd: float = DEFAULT_MAX_PRICE_USD
    min_active_weeks: int = DEFAULT_MIN_ACTIVE_WEEKS
    quantile_resolution: int = DEFAULT_QUANTILE_RESOLUTION
    quantile_offset: int = DEFAULT_QUANTILE_OFFSET
    cutoff_method: str = "exact"
    rank_accuracy: int = 1_000_000
    broadcast_max_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if isinstance(self.start, str):
            object.__setattr__(self, "start", date.fromisoformat(self.start))
        if isinstance(self.end, str):
            object.__setattr__(self, "end", date.fromisoformat(self.end))
        if self.start >= self.end:
            raise ValueError(f"start {self.start} must be before end {self.end}")
        if int(self.quantile_resolution) < 1:
            raise ValueError("quantile_resolution must be at least 1")
        if not 0 <= int(self.quantile_offset) <= int(self.quantile_resolution):
            raise ValueError("quantile_offset must lie in 0..quantile_resolution")
        if self.cutoff_method not in CUTOFF_METHODS:
            raise ValueError(f"cutoff_method must be one of {CUTOFF_METHODS}")
        if int(self.min_active_weeks) < 0:
            raise ValueError("min_active_weeks must not be negative")
        if int(self.rank_accuracy) < 1:
            raise ValueError("rank_accuracy must be positive")

    def with_(self, **changes) -> "BuildConfig":
        return replace(self, **changes)

    def fingerprint(self) -> str:
        """Stable text of every parameter, used to tell stale tables apart."""
        return (
            f"start={self.start.isoformat()};end={self.end.isoformat()};"
            f"cap={float(self.max_price_usd)!r};weeks={int(self.min_active_weeks)};"
            f"R={int(self.quantile_resolution)};k={int(self.quantile_offset)};"
            f"method={self.cutoff_method};accuracy={int(self.rank_accuracy)}"
        )
