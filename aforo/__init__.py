"""A Spark warehouse of health providers and their installed capacity."""

__version__ = "0.1.0"
