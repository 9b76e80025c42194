"""Monitoring for KPI tables and predictions: threshold alerts, column profiling and drift."""
