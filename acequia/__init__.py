"""Irrigation analytics on Spark: from raw weather, soil and device data to watering decisions."""

__version__ = "0.1.0"
