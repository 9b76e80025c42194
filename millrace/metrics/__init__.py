"""Metric views: named measures that are defined once and evaluated at any grain."""
