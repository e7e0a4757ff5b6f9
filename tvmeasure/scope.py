"""The parameters of a report: its window, country, app, deals and inventory rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

# Sellers whose delivery lets a deal's universe use the report window with no lookback.
LISTED_SELLERS = ("86", "88", "1", "256027", "237147", "escg8-6k2bc", "amgyk-mxvjr")

# Default cutoff: models and progress reports use only rows loaded before this timestamp.
AS_OF = datetime(2024, 1, 17)

ORDER_VERSIONS = ("earliest", "latest")


@dataclass(frozen=True)
class Period:
    """A UTC time range with inclusive bounds. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def before(cls, end: datetime, start: datetime | None = None) -> Period:
        """Return the period up to but excluding ``end``."""
        return cls(start, end - timedelta(microseconds=1))


ALL_TIME = Period()


@dataclass(frozen=True)
class Scope:
    """The scope of a report. Times are naive UTC datetimes and refer to when rows were loaded.

    ``app`` is the product whose use counts as a conversion. ``deals`` limits deal reports to
    those deal numbers; ``None`` means every deal. ``order_version`` controls whether reports show
    an order as first booked (``earliest``) or as last updated (``latest``).
    """

    start: datetime = datetime(2024, 1, 1, 10, 30)
    end: datetime = datetime(2024, 1, 31, 12, 30)
    country: str = "US"
    app: str = "VideoApp"
    deals: tuple[int, ...] | None = None
    listed_sellers: tuple[str, ...] = LISTED_SELLERS
    lookback_days: int = 30
    owned_exchange: int = 6
    owned_seller: str = "86"
    order_version: str = "earliest"

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if not isinstance(bound, datetime) or bound.tzinfo is not None:
                raise ValueError(
                    f"start and end must be datetimes without a zone: {bound!r}"
                )
        if self.end < self.start:
            raise ValueError(
                f"the window ends ({self.end}) before it starts ({self.start})"
            )
        if not self.country or not self.app:
            raise ValueError("country and app must not be empty")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.deals is not None and not all(
            isinstance(deal, int) for deal in self.deals
        ):
            raise ValueError(f"deals must be whole numbers: {self.deals!r}")
        if isinstance(self.listed_sellers, str):
            raise ValueError(
                "listed_sellers must be a sequence of seller ids, not one text"
            )
        if self.order_version not in ORDER_VERSIONS:
            raise ValueError(f"order_version must be one of {ORDER_VERSIONS}")

    @property
    def window(self) -> Period:
        """The report window."""
        return Period(self.start, self.end)

    @property
    def lookback_start(self) -> datetime:
        """Midnight ``lookback_days`` before the window's start date."""
        return datetime.combine(
            self.start.date() - timedelta(days=self.lookback_days), time.min
        )

    @property
    def lead_up(self) -> Period:
        """The lookback period before the window, used as a TV's pre-exposure baseline."""
        return Period.before(self.start, self.lookback_start)

    @property
    def window_qualifier(self) -> str:
        """The label of a universe that covers the report window only."""
        return "Superset"

    @property
    def lookback_qualifier(self) -> str:
        """The label of a universe that also covers the lookback period."""
        return f"Superset +{self.lookback_days} days"

    @property
    def universe_starts(self) -> dict[str, datetime]:
        """The universe start time for each qualifier."""
        return {
            self.window_qualifier: self.start,
            self.lookback_qualifier: self.lookback_start,
        }


DEFAULT_SCOPE = Scope()
