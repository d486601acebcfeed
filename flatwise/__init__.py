"""Clean, profile and price flat listings with Apache Spark."""

__version__ = "0.1.0"
