"""Backfill of historical export archives straight into the event table.

No freshness, language or content-duplicate filter applies: every located
conflict line of every archive in the slot range becomes a stored row, one
per event id (the latest slot, then the latest line, then the greatest file
name wins).  Without a range, a backfill covers all landed archives.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import hour_bucket, stamp_to_timestamp, strip
from tidemark.operators.classify import cameo_class, severity
from tidemark.operators.dedup import first_per_key
from tidemark.operators.places import region_of
from tidemark.operators.store import EventTable
from tidemark.plans.producers import coded_fields, coded_rows
from tidemark.schemas import STORED_COLUMNS
from tidemark.session import path_exists
from tidemark.sources.exports import SLOT_SECONDS, decode_archives, export_slots, export_stamp, scan_export_archives


def backfill_slots(spark: SparkSession, files: DataFrame, start: datetime | None = None,
                   end: datetime | None = None) -> DataFrame:
    """The slots from ``start`` to ``end``, by default from the earliest to
    the latest archive stamp; none without archives.  Only names are read."""
    start, end = _range(files, start, end)
    if start is None:
        return export_slots(spark, _EPOCH, _EPOCH + timedelta(seconds=1)).limit(0)
    return export_slots(spark, start, end if end > start else start + timedelta(seconds=1))


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _range(files: DataFrame, start: datetime | None, end: datetime | None) -> tuple[datetime | None, datetime | None]:
    if start is not None and end is not None:
        return start, end
    stamp = F.date_format(export_stamp(F.col("file_name")), "yyyyMMddHHmmss")
    found = [t and datetime.strptime(t, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
             for t in files.agg(F.min(stamp), F.max(stamp)).first()]
    return start or found[0], end or found[1]


def _slot_files(files: DataFrame, slots: DataFrame) -> DataFrame:
    """The archives of the slots.  The plain range on the name reaches the
    Parquet scan, so bodies of archives before or after are not read."""
    stamp_text = F.regexp_extract("file_name", r"^(\d{14})", 1)
    first, last = slots.agg(F.min("stamp_text"), F.max("stamp_text")).first()
    files = files.filter((F.col("file_name") >= (first or "")) & (F.col("file_name") < (last or "") + "~"))
    return files.withColumn("stamp_text", stamp_text).join(
        slots.select("stamp_text"), "stamp_text", "left_semi"
    )


def backfill_lines(files: DataFrame, slots: DataFrame) -> DataFrame:
    """Located conflict lines of the archives in the slots, as stored rows
    plus their ``stamp``, ``line_no`` and ``file_name`` (one row per surviving line)."""
    chosen = _slot_files(files, slots).drop("stamp_text")
    rows = coded_fields(coded_rows(scan_export_archives(chosen)))
    t = F.coalesce(stamp_to_timestamp(strip(F.get(F.col("fields"), 59))), F.col("stamp"))
    kind, conf = cameo_class(F.col("_code"))
    staged = rows.withColumns({"event_time": t, "event_type": kind, "confidence": conf})
    sev = severity(F.lit("gdelt"), F.col("_g").cast("string"), F.lit(None).cast("string"),
                   F.col("event_type"))
    return staged.select(
        region_of(F.col("_cc")).alias("region"),
        hour_bucket(F.col("event_time")).alias("time_bucket"),
        "event_time",
        F.col("_id").alias("event_id"),
        F.lit("gdelt").alias("source"),
        "event_type",
        F.lit(None).cast("string").alias("title"),
        F.col("_text").alias("raw_text"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("_cc").alias("country_code"),
        F.lit(None).cast("string").alias("location_name"),
        "confidence",
        sev.alias("severity"),
        F.col("_url").alias("source_url"),
        "stamp",
        "line_no",
        "file_name",
    )


def latest_per_id(lines: DataFrame) -> DataFrame:
    """One row per event id: the latest slot, the latest line, the greatest file name."""
    order = [F.col(c).desc() for c in ("stamp", "line_no", "file_name")]
    return first_per_key(lines, ["event_id"], order).select(*STORED_COLUMNS)


def backfill_exports(spark: SparkSession, files: DataFrame, start: datetime | None = None,
                     end: datetime | None = None) -> DataFrame:
    """The stored rows one backfill run over ``start``..``end`` writes."""
    return latest_per_id(backfill_lines(files, backfill_slots(spark, files, start, end)))


def backfill_summary(spark: SparkSession, files: DataFrame, start: datetime | None = None,
                     end: datetime | None = None) -> DataFrame:
    """Slots processed, empty slots and events written (before merging ids).

    A slot is empty with no archive, a broken or empty archive, or no line
    surviving the filters.
    """
    slots = backfill_slots(spark, files, start, end)
    lines = backfill_lines(files, slots)
    per_slot = lines.groupBy(F.date_format("stamp", "yyyyMMddHHmmss").alias("stamp_text")).agg(
        F.count(F.lit(1)).alias("written")
    )
    counted = slots.join(per_slot, "stamp_text", "left")
    return counted.agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.coalesce(F.col("written"), F.lit(0)) == 0).alias("empty_slots"),
        F.coalesce(F.sum("written"), F.lit(0)).cast("bigint").alias("events_written"),
    )


def slot_status(spark: SparkSession, files: DataFrame, start: datetime | None = None,
                end: datetime | None = None) -> DataFrame:
    """Per slot: archives found, archives decoded and lines written."""
    slots = backfill_slots(spark, files, start, end)
    chosen = _slot_files(files, slots)
    decoded = decode_archives(chosen.drop("stamp_text")).withColumn(
        "stamp_text", F.regexp_extract("file_name", r"^(\d{14})", 1)
    )
    arch = decoded.groupBy("stamp_text").agg(
        F.count(F.lit(1)).alias("archives"), F.count_if(F.col("status") == "ok").alias("decoded")
    )
    lines = backfill_lines(files, slots).groupBy(
        F.date_format("stamp", "yyyyMMddHHmmss").alias("stamp_text")
    ).agg(F.count(F.lit(1)).alias("written"))
    return slots.join(arch, "stamp_text", "left").join(lines, "stamp_text", "left").select(
        "stamp", "stamp_text",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("archives", "decoded", "written")],
    )


class ResumableBackfill:
    """A backfill that survives being stopped.

    Slots are processed in batches.  Each batch appends its surviving lines
    (with slot stamp and line number) to a staging folder and then records
    its slots in a ``done`` folder; a restart skips recorded slots.  A batch
    cut short before it is recorded is simply written again: the final read
    keeps one row per event id by (stamp, line), so a repeated write adds
    nothing.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.lines_path = f"{state_dir.rstrip('/')}/lines"
        self.done_path = f"{state_dir.rstrip('/')}/done"

    def done_slots(self) -> DataFrame:
        if path_exists(self.spark, f"{self.done_path}/_SUCCESS"):
            return self.spark.read.parquet(self.done_path)
        return self.spark.createDataFrame([], "stamp_text string")

    def run(self, files: DataFrame, start: datetime | None = None, end: datetime | None = None, batch_slots: int = 672,
            stop_after_batches: int | None = None) -> int:
        """Process the remaining slots; returns the number of batches run.

        Batches are consecutive slot ranges computed from the arguments, so
        nothing is collected from the data.  ``stop_after_batches`` stops
        early, as an interrupted run would.
        """
        start, end = _range(files, start, end)
        if start is None:
            return 0
        if start.tzinfo is None:
            start = start.replace(tzinfo=timezone.utc)
        if end.tzinfo is None:
            end = end.replace(tzinfo=timezone.utc)
        first = start.replace(minute=(start.minute // 15) * 15, second=0, microsecond=0)
        step = timedelta(seconds=SLOT_SECONDS * batch_slots)
        ran = 0
        lo = first
        while lo <= end:
            if stop_after_batches is not None and ran >= stop_after_batches:
                break
            hi = min(lo + step - timedelta(seconds=SLOT_SECONDS), end)
            batch = export_slots(self.spark, lo, hi if hi > lo else lo + timedelta(seconds=1))
            todo = batch.join(self.done_slots(), "stamp_text", "left_anti").cache()
            if todo.limit(1).count() > 0:
                lines = backfill_lines(files, todo)
                lines.write.mode("append").parquet(self.lines_path)
                todo.select("stamp_text").write.mode("append").parquet(self.done_path)
                ran += 1
            todo.unpersist()
            lo = lo + step
        return ran

    def result(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.lines_path}/_SUCCESS"):
            return self.spark.createDataFrame([], ", ".join(
                ["region string", "time_bucket string", "event_time timestamp", "event_id string",
                 "source string", "event_type string", "title string", "raw_text string",
                 "lat double", "lon double", "country_code string", "location_name string",
                 "confidence double", "severity int", "source_url string"]))
        return latest_per_id(self.spark.read.parquet(self.lines_path))

    def publish(self, table: EventTable) -> int:
        """Upsert the finished backfill into the event table."""
        return table.append(self.result())


__all__ = [
    "ResumableBackfill", "backfill_exports", "backfill_lines", "backfill_summary", "latest_per_id",
    "slot_status",
]
