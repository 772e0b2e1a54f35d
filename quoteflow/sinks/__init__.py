"""Tables the jobs write: history, staging, quarantine, outbox and load progress."""

from quoteflow.sinks.tables import Warehouse

__all__ = ["Warehouse"]
