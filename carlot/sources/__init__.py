"""Readers and writers: input tables, the JSON feed, CSV exports and stored tables."""
