"""Data quality reports on the feeds, intended for source system owners."""
