"""Reports over the KPI tables. Each takes any ``Tables`` and returns a lazy DataFrame.

Rankings and thresholds compare means rounded to nine decimal places and break ties by ID, so
results are deterministic.
"""
