"""Manufacturing operations analytics on Spark: from raw plant feeds to KPIs, risk and alerts."""

__version__ = "0.1.0"
