"""Data preparation, forecasting and evaluation of daily revenue across many locations on Apache Spark."""

__version__ = "0.1.0"
