"""Transformations from raw feeds to silver and gold (KPI) tables, and the jobs that write them."""
