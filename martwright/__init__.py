"""Turns dirty raw feeds into an incrementally maintained dimensional warehouse on Spark."""

from martwright.plans.refresh import discard, refresh, refresh_gold, refresh_silver
from martwright.plans.schedule import Load
from martwright.session import open_session
from martwright.sources.warehouse import Warehouse

__all__ = [
    "Load",
    "Warehouse",
    "discard",
    "open_session",
    "refresh",
    "refresh_gold",
    "refresh_silver",
]
