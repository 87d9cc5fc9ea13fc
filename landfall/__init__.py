"""Landfall builds, validates, refreshes and analyses a data lake of traveller arrivals on Spark."""

__version__ = "0.1.0"
