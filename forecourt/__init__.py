"""Listing, lead and dealer analytics for a vehicle marketplace, built on Spark."""

from forecourt.config import Marketplace, Period
from forecourt.session import build_session
from forecourt.sources.warehouse import Warehouse

__all__ = ["Marketplace", "Period", "Warehouse", "build_session"]
