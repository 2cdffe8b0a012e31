"""Retail demand features, model retraining and promotion on Apache Spark."""

__version__ = "0.1.0"
