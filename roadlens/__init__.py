"""Spark-native analytics for large tables of road-accident reports.

The package turns raw, text-only accident feeds into a typed table and builds
trend reports, city profiles, street hotspot detection, change-feed merging
and streaming counters on top of it, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
