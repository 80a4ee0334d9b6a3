"""Batch jobs. Each takes a SparkSession and the input tables directory and returns a DataFrame."""
