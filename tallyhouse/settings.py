"""Run dates and business thresholds."""

import tomllib
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """All parameters that affect results. Jobs never read the system clock, so every run is reproducible."""

    # The business date that every model treats as "today", and the logical timestamp of the run.
    as_of: date = date(2025, 5, 1)
    run_time: datetime = datetime(2025, 5, 1, 7)

    # Days without an order after which a customer is at risk, then churned.
    active_days: int = 30
    churn_days: int = 90

    # Days without a sale after which a product is a slow mover, then dead inventory.
    fast_mover_days: int = 30
    dead_inventory_days: int = 180

    # Days from order to dispatch, and from dispatch to delivery, beyond which an order is slow.
    ship_within_days: int = 3
    deliver_within_days: int = 7

    # Date dimension range: start inclusive, end exclusive.
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2026, 12, 31)

    # Maximum difference allowed when reconciling two amounts.
    money_tolerance: Decimal = Decimal("0.02")

    # Source freshness thresholds, measured as the age of the latest row.
    stale_warn_hours: int = 24
    stale_error_hours: int = 48

    # Score the best RFM quintile as 5 instead of 1. The segment labels assume that 5 is best.
    rfm_best_is_five: bool = False

    # Attribute an order to its latest purchase event instead of its earliest.
    last_touch: bool = False

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load overrides such as ``churn_days = 60`` from a TOML file, which cannot set ``as_of`` or ``run_time``."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file, parse_float=Decimal)
        types = {
            setting.name: setting.type
            for setting in fields(cls)
            if setting.name not in ("as_of", "run_time")
        }
        if invalid_keys := [
            name
            for name, value in overrides.items()
            if type(value) is not types.get(name)
        ]:
            raise ValueError(
                f"{path} has unknown or wrongly typed settings: {', '.join(invalid_keys)}"
            )
        return cls(**overrides)

    def days_ago(self, days: int) -> date:
        """Return the date ``days`` days before ``as_of``."""
        return self.as_of - timedelta(days=days)

    def month_start(self, months_ago: int = 0) -> date:
        """Return the first day of the month ``months_ago`` months before ``as_of``."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - months_ago, 12
        )
        return date(year, month + 1, 1)


DEFAULTS = Settings()
