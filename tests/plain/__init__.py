"""Slow, row-by-row reference implementations that compute expected test results without Spark."""
