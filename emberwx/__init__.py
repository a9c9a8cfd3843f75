"""emberwx: a Spark-native ingestion and analytics library for two climate feeds.

The fire feed carries satellite fire detections and the weather feed carries daily
station summaries. Both arrive as landed CSV files and as a keyed message log of JSON
records. The library turns them into typed, validated, feature-enriched silver tables
(batch or Structured Streaming), rebuilds gold snapshots, derives per-station time
series, and trains and scores random-forest regressors with MLlib.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst keeps it inside whole-stage code generation and the same
function serves a batch read and a streaming read.
"""

from emberwx.feeds import FIRE, WEATHER, Feed

__all__ = ["FIRE", "WEATHER", "Feed"]
__version__ = "0.1.0"
