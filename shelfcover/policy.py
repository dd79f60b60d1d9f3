"""The replenishment policy: how many days of stock each region should hold."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Thresholds:
    """Stock thresholds in days of cover.

    Attributes:
        critical: at or below this, a position is Critical.
        excess: at or above this, a position is Excess.
        target: the cover that a suggested order aims for.
        skip: above this, no order is suggested.
    """

    critical: float
    excess: float
    target: float
    skip: float

    def __post_init__(self) -> None:
        if self.critical > self.excess:
            raise ValueError(
                f"critical cover {self.critical} is above excess cover {self.excess}"
            )


@dataclass(frozen=True)
class Policy:
    """Thresholds keyed by exact region name. Unlisted regions get no stock band or suggested order.

    Attributes:
        horizon_years: the years of history retained in the reporting mart.
        clamp_indent: suggest no order when stock is above target. By default the suggested
            quantity is the absolute difference from the target, so for an item with no sales it
            equals the stock on hand.
    """

    regions: Mapping[str, Thresholds]
    horizon_years: int = 2
    clamp_indent: bool = False

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Policy:
        """Build a policy from parsed JSON or YAML whose keys match this class's fields."""
        regions = {
            name: Thresholds(**thresholds)
            for name, thresholds in config["regions"].items()
        }
        return cls(**{**config, "regions": regions})

    def horizon_start(self, run_date: date) -> date:
        """Return the mart's earliest date. 29 February maps to the 28th in a non-leap year."""
        year = run_date.year - self.horizon_years
        try:
            return run_date.replace(year=year)
        except ValueError:
            return run_date.replace(year=year, day=28)


# Default thresholds. Central stores are restocked often, so they need less cover than remote ones.
CENTRAL = Thresholds(critical=5, excess=25, target=25, skip=15)
REMOTE = Thresholds(critical=10, excess=50, target=50, skip=45)
DEFAULT_POLICY = Policy(
    {"Central Warehouse": CENTRAL, "Metro Region": CENTRAL, "Remote Region": REMOTE}
)
