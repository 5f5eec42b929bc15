"""Readers: the landed tables, the CSV extracts and the two lookup seeds."""
