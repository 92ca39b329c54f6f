"""Daily weather-station tables and rainfall models on Apache Spark."""

__version__ = "0.1.0"
