"""Readers of the raw ride and collision data, and table writers."""

from riderisk.sources.tables import read_crashes, read_table, read_trips, read_vehicles

__all__ = ["read_crashes", "read_table", "read_trips", "read_vehicles"]
