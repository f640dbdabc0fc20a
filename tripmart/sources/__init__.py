"""Readers and writers: stored feeds, files, lookup seeds and stateful tables."""
