"""Ingestion, transformation, monitoring and forecasting of market price ticks on Apache Spark."""

__version__ = "0.1.0"
