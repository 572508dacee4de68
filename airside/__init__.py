"""Flight-operations analytics for a hub airport, on Apache Spark.

Polled feed responses move through four layers: raw (append-only history), enriched (decoded),
curated (congestion, delay and punctuality) and insights (summaries and a delay model).
"""

from airside.rules import Rules
from airside.sources.lake import Lake

__all__ = ["Lake", "Rules"]
