"""Predefined queries. Each takes a SparkSession and the directory of stored tables and returns a DataFrame."""
