"""mealmetrics: purchase, loyalty and delivery analytics as Spark DataFrame jobs.

Every query is a lazy function from DataFrames to a DataFrame built from
Spark's own column expressions, so Catalyst plans it, pushes filters and
column pruning into the scans, and the same code runs on a laptop or a
cluster.  ``mealmetrics.jobs`` holds one ``(spark, root)`` entry point per
query, reading the raw tables from ``root``.
"""

__all__ = ["jobs", "__version__"]

# Part of the path of every stored result that later runs resume from, so a
# new version never resumes from an older version's outputs.
__version__ = "0.2.0"
