"""Run and marketplace configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# A listing's outcome is measured this many days after its first full day online.
HORIZON_DAYS = 45


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def of(cls, start: str, end: str) -> Period:
        """Build a period from two ISO dates."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"


@dataclass(frozen=True)
class Marketplace:
    """Marketplace-specific values used in the source tables.

    Attributes:
        site_label: Label identifying the contract lines sold for this marketplace.
        excluded_sources: Event sources to exclude as third-party traffic.
        add_on_families: Product families that are billed on top of a dealer's plan.
    """

    site_label: str = "main"
    excluded_sources: tuple[str, ...] = (
        "partner:showcase",
        "partner:web",
        "partner:mobile",
    )
    add_on_families: tuple[str, ...] = (
        "Option de visibilité",
        "Call Tracking",
        "Livraison",
        "Diffusion",
    )
