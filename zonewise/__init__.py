"""Spark-native analytics for a zone-query service and the traffic around it.

The package answers zone queries (counts, areas, densities, density comparisons
and confidence histograms) for whole tables of requests at once, replays the
cache service's lookups, episodes, timeouts and dead letters from its topic
logs, and computes the service's windowed metrics, in batch or as Structured
Streaming jobs.  Every operator is a plain ``DataFrame -> DataFrame`` function.
"""

from zonewise.session import checkpoint_dir, get_session

__all__ = ["get_session", "checkpoint_dir"]
