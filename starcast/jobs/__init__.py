"""Batch jobs that write predictions, reports, models and feature tables."""
