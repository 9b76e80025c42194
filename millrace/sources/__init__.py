"""Data sources and sinks: raw feeds, master data, the calendar dimension and the warehouse."""
