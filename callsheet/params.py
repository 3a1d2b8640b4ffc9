"""Business parameters shared by all jobs."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction


@dataclass(frozen=True)
class Params:
    """The as-of date, signal windows, scoring settings and home vendor.

    Attributes:
        as_of_date: The date the tables describe. Later installs are ignored.
        renewal_window_days: A renewal at most this many days away is approaching.
        recent_switch_days: A switch at most this many days old is recent.
        volume_weight: The share of the score that comes from downloads and users;
            revenue supplies the rest.
        home_vendor: The vendor whose sales team reads the results.
        unknown_is_smallest: Whether a null measure gets the lowest percentile instead of the
            highest.
    """

    as_of_date: date = date(2026, 9, 14)
    renewal_window_days: int = 90
    recent_switch_days: int = 120
    volume_weight: float | Fraction = 0.5
    home_vendor: str = "Velmoro"
    unknown_is_smallest: bool = False

    def __post_init__(self) -> None:
        if self.renewal_window_days < 0 or self.recent_switch_days < 0:
            raise ValueError(
                "renewal_window_days and recent_switch_days must not be negative"
            )
        if not 0 <= self.volume_weight <= 1:
            raise ValueError("volume_weight must lie between 0 and 1")
        if not self.home_vendor:
            raise ValueError("home_vendor must not be empty")

    @property
    def exact_weight(self) -> Fraction:
        """The volume weight as a fraction without floating-point error: 0.1 is exactly 1/10."""
        return Fraction(self.volume_weight).limit_denominator(10**9)


DEFAULT_PARAMS = Params()

# The later date that the predefined queries compare with the default as-of date.
FOLLOW_UP_DATE = date(2026, 10, 2)
