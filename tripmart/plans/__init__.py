"""Composed jobs over the trip feeds: warehouse, interval pipeline, analyses."""
