"""Run configuration: the as-of time and business rules."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class ReportSettings:
    """Parameters that, together with the input tables, fully determine a report's results.

    Attributes:
        as_of: Wall-clock report time. No job reads the system clock, so runs are reproducible.
        window_days: Length of the look-back window, in days.
        paying_threshold: Minimum amount billed on an order line for its patient to count as paying.
        cashiers: Cashiers whose order lines are included in daily revenue.
        currency: Currency code prefixed to formatted amounts.
    """

    as_of: datetime
    window_days: int = 30
    paying_threshold: Decimal = Decimal(1000)
    cashiers: tuple[str, ...] = ("1", "8", "9")
    currency: str = "MWK"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is a wall-clock time, like the billing tables, and takes no time zone"
            )
        if self.window_days < 0:
            raise ValueError(
                f"window_days must not be negative, got {self.window_days}"
            )
        if isinstance(self.cashiers, str) or not all(
            isinstance(cashier, str) for cashier in self.cashiers
        ):
            raise ValueError(
                f"cashiers must be a sequence of strings, got {self.cashiers!r}"
            )

    @property
    def today(self) -> date:
        """The report date."""
        return self.as_of.date()

    @property
    def window_start(self) -> date:
        """The first date of the look-back window."""
        return self.days_ago(self.window_days)

    def days_ago(self, days: int) -> date:
        """Return the report date minus the given number of days."""
        return self.today - timedelta(days=days)


# Default settings for named queries. The fixed as-of time keeps their results deterministic.
DEFAULT_SETTINGS = ReportSettings(as_of=datetime(2024, 2, 14, 12))
