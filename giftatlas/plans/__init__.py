"""Batch jobs. Each takes a SparkSession and the input data location, and returns its result as a DataFrame."""
