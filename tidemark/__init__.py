"""tidemark: a Spark-native processor for news and world-event feeds.

The package turns five raw feeds (coded event exports, conflict-data pages,
syndication feeds, social posts and wiki changes) into one envelope schema,
drops stale, non-Latin-script and duplicate envelopes, classifies, locates and
scores the rest, keeps them in a date-partitioned event table and answers
recent-event, regional, density and pipeline-health queries.  Every operator is
a ``DataFrame -> DataFrame`` function, so batch backfills and Structured
Streaming share the same code.
"""

__version__ = "0.1.0"
