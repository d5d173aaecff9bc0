"""The live map's tables, built together and switched at once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dashboard as DB
from tidemark.operators.classify import fallback_class, metadata_value
from tidemark.operators.writers import LEASE_SECONDS, WriterLog

EVENT_TYPES = ("conflict", "protest", "disaster", "political", "terrorism", "other")
SOURCES = ("gdelt", "acled", "rss", "bluesky", "wikipedia")


def typed_live(live: DataFrame) -> DataFrame:
    """Live events with missing types filled from the second rule set."""
    code = F.coalesce(metadata_value("event_code"), metadata_value("EventCode"))
    return live.withColumn("event_type", fallback_class(
        F.col("source"), F.col("event_type"), metadata_value("event_type"), code, F.col("title"), F.col("raw_text")))


def dashboard_tables(working: DataFrame, as_of: str | datetime) -> dict[str, DataFrame]:
    """All tables of the map from one working set (see ``typed_live`` and
    ``merge_live_history``):

    ``events`` shown, with type, display fields and weight; ``newest`` 200 of
    them; their ``heat_grid``; ``source_counts`` and ``feed_stats`` of the whole
    working set, shown or not."""
    shown = DB.filter_facets(working, EVENT_TYPES, SOURCES)
    weight = F.greatest(F.coalesce("severity", F.lit(5)), F.lit(3)).alias("weight")
    display = DB.to_feed(shown, as_of)
    events = shown.select("event_id", "source", "event_type", weight).join(display, "event_id")
    return {
        "events": events.select("event_id", "source", "event_type", *[c for c in display.columns if c != "event_id"], "weight"),
        "newest": DB.feed_top(shown, "newest", 200).select("event_id", "rank"),
        "heat_grid": DB.heat_grid(shown),
        "source_counts": DB.source_counts(working),
        "feed_stats": DB.feed_stats(working),
    }


class Dashboard:
    """Tables under ``path`` that are published together.

    A refresh writes every table into a folder named by its snapshot number.
    Readers see them from the moment the refresh is complete, and always all
    tables of one refresh; one that stops halfway is never seen."""

    def __init__(self, spark: SparkSession, path: str, lease_seconds: float = LEASE_SECONDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = WriterLog(spark, f"{self.path}/_snapshots", lease_seconds)

    def refresh(self, live: DataFrame, stored: DataFrame, as_of: str | datetime) -> int:
        """Builds and publishes all tables; returns the snapshot number.  The
        working set is written first, so that all of them describe the same one."""
        with self.log.turn("dashboard", lambda: 1) as (version, facts):
            place = f"{self.path}/{version:08d}"
            DB.merge_live_history(typed_live(live), stored).write.parquet(f"{place}/working_set")
            for name, rows in dashboard_tables(self.spark.read.parquet(f"{place}/working_set"), as_of).items():
                rows.write.parquet(f"{place}/{name}")
            facts["snapshot"] = version
        return version

    def tables(self, snapshot: int | None = None) -> dict[str, DataFrame]:
        """All tables of one refresh, by default the last complete one."""
        number = snapshot or self.log.state()[1]["facts"].get("snapshot")
        if number is None:
            raise FileNotFoundError(f"nothing was published under {self.path}")
        names = ("events", "newest", "heat_grid", "source_counts", "feed_stats", "working_set")
        return {n: self.spark.read.parquet(f"{self.path}/{number:08d}/{n}") for n in names}
