"""Spark pipeline that predicts users' star ratings for businesses, from raw files to CSV output."""

__version__ = "0.1.0"
