"""Market-signal analytics on Apache Spark: from price bars to votes, trades and models."""

__version__ = "0.1.0"
