"""Queries, summaries and statistics for a study, written as DataFrame transformations."""
