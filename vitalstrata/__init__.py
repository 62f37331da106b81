"""A medallion (bronze, silver, gold) data lake for wearable, body-scale and weather data, built on Apache Spark."""

__version__ = "0.2.0"
