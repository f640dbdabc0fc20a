"""Reusable DataFrame operators: relational helpers and data-quality checks."""
