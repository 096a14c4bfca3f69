"""Demand forecasting and store replenishment for retail chains, on Apache Spark."""

__version__ = "0.2.0"
