"""revlens: revenue-operations analytics on Spark.

Raw CRM, marketing, product-usage, billing and support extracts are conformed
into typed dimensions and facts, then scored, labelled, aggregated into marts
and shaped into activation feeds and dashboard tables.  Every model is a plain
function from DataFrames to a DataFrame; Spark plans and runs the work.
"""

from revlens.config import Settings, configure_session

__all__ = ["Settings", "configure_session"]
