"""Spark jobs for city records: parking tickets, street maps, taxi trips, complaints and text."""

__version__ = "0.1.0"
