"""Structured Streaming jobs that incrementally update tables from incoming ratings, pairs and activity."""
