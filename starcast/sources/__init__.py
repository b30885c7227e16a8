"""Readers and writers for tables, raw input files, predictions and persisted state."""
