"""Web access-log analytics and character n-grams on Apache Spark."""

__version__ = "0.1.0"
