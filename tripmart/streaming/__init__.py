"""Continuous versions of the ingestion and trip-table jobs."""
