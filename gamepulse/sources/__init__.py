"""Reading the input tables."""

from gamepulse.sources.tables import Tables, scan_day_partitions

__all__ = ["Tables", "scan_day_partitions"]
