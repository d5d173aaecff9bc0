"""The region-hour event table: rows, results, versions and reads."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import rules
from tidemark.functions import canonical_uuid, hour_bucket, iso_naive, parse_iso_instant, uuid5
from tidemark.operators.dedup import first_per_key
from tidemark.operators.places import region_of
from tidemark.operators.writers import LEASE_SECONDS, WriterLog
from tidemark.schemas import STORED_COLUMNS, STORED_KEY, TABLE_COLUMNS, TABLE_SCHEMA
from tidemark.session import materialize, path_exists

# Ids that are not UUID texts are replaced by a UUID derived from the
# message coordinates, so a rerun stores the same row again.
_REPLACEMENT_NAMESPACE = rules.ENVELOPE_NAMESPACE


def to_stored(enriched: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten enriched records into event-table rows.

    event_time is the parsed timestamp else the arrival time; the hour bucket
    and region follow from it and from the country code.  A ``_t`` column,
    when present, is taken as the already parsed timestamp.  ``keep`` names
    extra input columns to carry through.
    """
    parsed = F.col("_t") if "_t" in enriched.columns else parse_iso_instant(F.col("timestamp"))
    t = F.coalesce(parsed, F.col("ingest_ts"))
    replacement = uuid5(
        _REPLACEMENT_NAMESPACE,
        F.concat_ws("|", F.col("topic"), F.col("kafka_partition").cast("string"), F.col("seq").cast("string")),
    )
    return enriched.select(
        region_of(F.col("geo.country_code")).alias("region"),
        hour_bucket(t).alias("time_bucket"),
        t.alias("event_time"),
        F.coalesce(canonical_uuid(F.col("event_id")), replacement).alias("event_id"),
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col("event_type"), F.lit("other")).alias("event_type"),
        F.col("title"),
        F.coalesce(F.col("raw_text"), F.lit("")).alias("raw_text"),
        F.col("geo.lat").alias("lat"),
        F.col("geo.lon").alias("lon"),
        F.col("geo.country_code").alias("country_code"),
        F.col("geo.location_name").alias("location_name"),
        F.coalesce(F.col("confidence"), F.lit(0.0)).alias("confidence"),
        F.coalesce(F.col("severity"), F.lit(1)).cast("int").alias("severity"),
        F.col("source_url"),
        *(keep or []),
    )


def last_arrival_per_key(stored: DataFrame) -> DataFrame:
    """Of rows that share a table key, the one that arrived last; ``stored``
    also carries ingest_ts, seq, kafka_partition and topic."""
    arrival = [F.col(c).desc() for c in ("ingest_ts", "seq", "kafka_partition", "topic")]
    return first_per_key(stored, STORED_KEY, arrival).select(*STORED_COLUMNS)


def with_event_date(stored: DataFrame) -> DataFrame:
    return stored.withColumn("event_date", F.to_date(F.col("event_time")))


def to_result(stored: DataFrame) -> DataFrame:
    """Query-result shape: defaults, ISO time without offset, nested place."""

    def blank_to(col: str, default: str) -> Column:
        c = F.col(col)
        return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)

    return stored.select(
        F.coalesce(F.col("event_id"), F.lit("")).alias("event_id"),
        blank_to("source", "unknown").alias("source"),
        blank_to("event_type", "other").alias("event_type"),
        F.col("title"),
        F.coalesce(F.col("raw_text"), F.lit("")).alias("raw_text"),
        iso_naive(F.col("event_time")).alias("timestamp"),
        F.col("source_url"),
        F.struct("lat", "lon", "country_code", "location_name").alias("geo"),
        F.when(F.col("confidence").isNull() | (F.col("confidence") == 0), F.lit(0.0))
        .otherwise(F.col("confidence")).cast("double").alias("confidence"),
        F.when(F.col("severity").isNull() | (F.col("severity") == 0), F.lit(1))
        .otherwise(F.col("severity")).cast("int").alias("severity"),
        F.array().cast("array<string>").alias("entities"),
    )


def compact_event_store(writes: DataFrame, dated: bool = False) -> DataFrame:
    """Latest version of every key; replayed writes count once.

    ``dated`` says that ``event_date`` is the date of ``event_time`` in every
    row.  It then joins the window's key, which changes nothing but lets a date
    filter on the result reach the scan and prune partitions.
    """
    key = ["event_date", *STORED_KEY] if dated else STORED_KEY
    w = Window.partitionBy(*key).orderBy(F.col("write_version").desc())
    return writes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


class EventTable:
    """An append-only, date-partitioned Parquet event table read latest-wins.

    Writers append rows with a ``write_version`` above every earlier one; a
    rerun appends the same rows again with a newer version, which the
    latest-wins read collapses, so reruns are idempotent.  A row marked
    ``deleted`` hides the older rows of its key.  ``history`` names
    read-only folders holding earlier writes of the same table.

    Writers take turns (see ``WriterLog``): rows count once their writer's turn
    has ended well, so a writer that dies leaves nothing to clean up, and one
    that wakes up too late cannot commit.  ``writer`` names the writer; one
    that starts again under the same name goes on at once.

    ``rewrite_closed`` keeps closed dates in compacted form, under
    ``_closed/version=N``; which form counts is committed with the turn.  Files
    that a rewrite replaced are no longer read; ``replaced_files`` lists them,
    so that the storage's retention can remove them.
    """

    def __init__(self, spark: SparkSession, path: str, history: list[str] | None = None, writer: str | None = None,
                 lease_seconds: float = LEASE_SECONDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = list(history or [])
        self.writer = writer or uuid.uuid4().hex
        self.log = WriterLog(spark, f"{self.path}/_writers", lease_seconds)

    def _closed_dates(self, facts: dict) -> DataFrame:
        """event_date and the version of its compacted form, one row per closed date."""
        rows = [(date.fromisoformat(d), v) for d, v in facts.get("closed", {}).items()]
        return F.broadcast(self.spark.createDataFrame(rows, "event_date date, _v bigint"))

    def writes(self, first: date | None = None, last: date | None = None) -> DataFrame | None:
        """All rows that count, old versions and deletions included, in
        TABLE_COLUMNS; with dates, those whose event_time lies between them."""

        def between(rows: DataFrame, day: Column) -> DataFrame:
            return rows if first is None else rows.filter(day.between(F.lit(first), F.lit(last)))

        _, state = self.log.state()
        hidden = [*state["void"], *([state["version"]] if state["until"] else [])]
        frames = [between(self.spark.read.parquet(p), F.to_date("event_time")) for p in self.history]
        if path_exists(self.spark, f"{self.path}/_SUCCESS"):
            own = self.spark.read.schema(TABLE_SCHEMA).parquet(self.path)
            frames.append(between(own, F.col("event_date")).filter(~F.col("write_version").isin(hidden)) if hidden
                          else between(own, F.col("event_date")))
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        if "deleted" not in out.columns:
            out = out.withColumn("deleted", F.lit(None).cast("boolean"))
        out = out.select(*TABLE_COLUMNS)
        if not state["facts"].get("closed"):
            return out
        dates = self._closed_dates(state["facts"])
        later = out.join(dates, "event_date", "left").filter("_v is null or write_version > _v")
        closed = self.spark.read.schema(f"{TABLE_SCHEMA}, version bigint").parquet(f"{self.path}/_closed")
        closed = between(closed, F.to_date("event_time")).join(dates, "event_date").filter("version = _v")
        return later.select(*TABLE_COLUMNS).unionAll(closed.select(*TABLE_COLUMNS))

    def rewrite_closed(self, before: date) -> DataFrame:
        """Rewrites the dates before ``before`` so that only the latest version
        of each event remains, in few files.  Returns event_date, rows_before
        and rows_after; dates without new rows since their last rewrite are
        listed but not written again.  An event's deletion is its latest
        version and stays."""
        with self._turn() as (version, facts):
            rows = self.writes().filter(F.col("event_date") < F.lit(before))
            counted = materialize(rows.groupBy("event_date").agg(
                F.count(F.lit(1)).alias("rows_before"), F.max("write_version").alias("_top"),
                F.to_date(F.min("event_time")).alias("_from"), F.to_date(F.max("event_time")).alias("_to")))
            changed = counted.join(self._closed_dates(facts), "event_date", "left").filter("_v is null or _top > _v").collect()
            if not changed:
                return counted.select("event_date", "rows_before", F.col("rows_before").alias("rows_after"))
            # A newer version may be stored under another date, so all rows of the same times are compared.
            same_times = self.writes(min(r["_from"] for r in changed), max(r["_to"] for r in changed))
            dates = F.broadcast(self.spark.createDataFrame([(r["event_date"],) for r in changed], "event_date date"))
            target = f"{self.path}/_closed/version={version}"
            write_event_rows(compact_event_store(same_times).join(dates, "event_date", "left_semi"), target, "errorifexists")
            after = self.spark.read.schema(TABLE_SCHEMA).parquet(target).groupBy("event_date").agg(F.count(F.lit(1)).alias("_n"))
            wrote = dates.withColumn("_new", F.lit(True)).join(after, "event_date", "left")
            report = materialize(counted.join(wrote, "event_date", "left").select(
                "event_date", "rows_before",
                F.when(F.col("_new"), F.coalesce("_n", F.lit(0).cast("bigint"))).otherwise(F.col("rows_before")).alias("rows_after")))
            facts["closed"] = {**facts.get("closed", {}), **{r["event_date"].isoformat(): version for r in changed}}
        return report.filter("rows_before > 0")

    def replaced_files(self) -> DataFrame:
        """Files of this table that no reader needs any more: ``file``, with the
        newest version in it.  Storage rules may remove them."""
        _, state = self.log.state()
        own = self.spark.read.schema(TABLE_SCHEMA).parquet(self.path).withColumn("file", F.input_file_name())
        files = own.groupBy("event_date", "file").agg(F.max("write_version").alias("newest"))
        return files.join(self._closed_dates(state["facts"]), "event_date").filter("newest <= _v").select("file", "newest")

    def latest(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """The latest version of every event; with dates, of events between
        them, read from those dates' files alone."""
        w = self.writes(first, last)
        if w is None:
            raise FileNotFoundError(self.path)
        return compact_event_store(w, dated=not self.history).filter("deleted is null or not deleted").drop("deleted")

    def _first_version(self) -> int:
        """One above every version of the history, or 1."""
        if not self.history:
            return 1
        tops = [self.spark.read.parquet(p).agg(F.max("write_version")).first()[0] or 0 for p in self.history]
        return int(max(tops)) + 1

    def _turn(self):
        return self.log.turn(self.writer, self._first_version)

    def append(self, stored: DataFrame, rebalance: bool = True) -> int:
        """Append rows partitioned by event date; returns the version used.

        ``stored`` may have a column ``deleted``.  ``rebalance`` is described
        at ``write_event_rows``."""
        deleted = F.col("deleted") if "deleted" in stored.columns else F.lit(None).cast("boolean")
        with self._turn() as (version, _):
            rows = with_event_date(stored.select(*STORED_COLUMNS, deleted.alias("deleted"))).withColumn(
                "write_version", F.lit(version).cast("bigint")
            )
            write_event_rows(rows, self.path, "append", rebalance)
        return version


def write_event_rows(rows: DataFrame, path: str, mode: str, rebalance: bool = True) -> None:
    """Write event-table rows partitioned by event date.

    Rows are clustered by date so a date folder gets a few large files
    instead of a small file from every task; the rebalance lets adaptive
    execution split a date holding a large share of the rows across several
    tasks.  Files are sorted by region and time for row-group pruning.
    Micro-batches of a stream run without adaptive execution, so they use a
    plain hash clustering by date (``rebalance=False``).
    """
    clustered = rows.hint("rebalance", "event_date") if rebalance else rows.repartition("event_date")
    (clustered
     .sortWithinPartitions("region", "event_time")
     .write.mode(mode).partitionBy("event_date").parquet(path))


def upsert_events(table: EventTable, stored: DataFrame) -> DataFrame:
    """Merge a run's rows into the table; the same key overwrites."""
    table.append(stored)
    return table.latest()


def _bucket_of(ts: datetime) -> str:
    return ts.strftime("%Y-%m-%dT%H")


def _as_datetime(as_of: str | datetime) -> datetime:
    if not isinstance(as_of, datetime):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def recent_events(stored: DataFrame, as_of: str | datetime, region: str | None = None,
                  time_bucket: str | None = None, event_type: str | None = None,
                  source: str | None = None, hours: int = 168, limit: int = 1000) -> DataFrame:
    """Newest events of the last ``hours`` hour buckets (or of one bucket).

    Validates arguments, filters by bucket range (with a date predicate that
    prunes event-date partitions), region, type and source, and takes an
    exact top-``limit`` by event time, ties by id.
    """
    if not isinstance(hours, int) or not 1 <= hours <= 8760:
        raise ValueError("hours must be between 1 and 8760")
    if not isinstance(limit, int) or not 1 <= limit <= 20000:
        raise ValueError("limit must be between 1 and 20000")
    now = _as_datetime(as_of)
    if time_bucket is not None:
        first = datetime.strptime(time_bucket, "%Y-%m-%dT%H")
        cond = F.col("time_bucket") == time_bucket
        lo, hi = first, first
    else:
        lo = now - timedelta(hours=hours - 1)
        hi = now
        cond = (F.col("time_bucket") >= _bucket_of(lo)) & (F.col("time_bucket") <= _bucket_of(hi))
    # One day of margin on both sides keeps the pruning safe at day edges.
    cond = cond & F.col("event_date").between(
        (lo - timedelta(days=1)).date().isoformat(), (hi + timedelta(days=1)).date().isoformat()
    )
    if region is not None:
        cond = cond & (F.col("region") == region)
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    if source is not None:
        cond = cond & (F.col("source") == source)
    top = stored.filter(cond).orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(limit)
    return to_result(top)


def bucket_events(stored: DataFrame, region: str, time_bucket: str, event_type: str | None = None,
                  source: str | None = None, limit: int = 1000) -> DataFrame:
    """One region-hour, newest first: type filters before the limit, source after."""
    day = datetime.strptime(time_bucket, "%Y-%m-%dT%H") if _valid_bucket(time_bucket) else None
    cond = (F.col("region") == region) & (F.col("time_bucket") == time_bucket)
    if day is not None:
        cond = cond & F.col("event_date").between(
            (day - timedelta(days=1)).date().isoformat(), (day + timedelta(days=1)).date().isoformat()
        )
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    top = stored.filter(cond).orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(limit)
    if source is not None:
        top = top.filter(F.col("source") == source)
    return to_result(top)


def _valid_bucket(text: str) -> bool:
    try:
        datetime.strptime(text, "%Y-%m-%dT%H")
        return True
    except ValueError:
        return False


def newest_per_bucket(stored: DataFrame, n: int = 76) -> DataFrame:
    """The newest ``n`` rows of every (region, time_bucket), with their rank."""
    w = Window.partitionBy("region", "time_bucket").orderBy(
        F.col("event_time").desc(), F.col("event_id").asc()
    )
    ranked = stored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(*STORED_KEY, F.col("rank").cast("int"))


def region_hour_counts(stored: DataFrame, as_of: str | datetime, hours: int = 168) -> DataFrame:
    """Rows per (region, time_bucket) over the hour of ``as_of`` and the
    ``hours - 1`` before it, with the same pruning as ``recent_events``."""
    if not isinstance(hours, int) or not 1 <= hours <= 8760:
        raise ValueError("hours must be between 1 and 8760")
    now = _as_datetime(as_of)
    lo = now - timedelta(hours=hours - 1)
    cond = (F.col("time_bucket") >= _bucket_of(lo)) & (F.col("time_bucket") <= _bucket_of(now)) & F.col(
        "event_date").between((lo - timedelta(days=1)).date().isoformat(),
                              (now + timedelta(days=1)).date().isoformat())
    return stored.filter(cond).groupBy("region", "time_bucket").agg(F.count(F.lit(1)).alias("events"))


def unusual_days(stored: DataFrame, days: int = 28) -> DataFrame:
    """Events per country and day against the ``days`` days before.

    ``usual`` is their mean, days without events counting as 0, ``spread``
    their population standard deviation, and ``score`` how many spreads (of at
    least 1) the day lies above.  All three are null on a country's first
    ``days`` days.  Only one row per country and day meets in a window.
    """
    counts = stored.filter(F.col("country_code") != "").groupBy(
        F.upper("country_code").alias("country"), F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    number = F.unix_date("day")
    country = Window.partitionBy("country").orderBy(number)
    before = country.rangeBetween(-days, -1)
    total = F.coalesce(F.sum("events").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("events") * F.col("events")).over(before), F.lit(0))
    staged = counts.withColumns({"_sum": total, "_squares": squares, "_since": number - F.min(number).over(country)})
    known = F.col("_since") >= days
    usual = F.col("_sum") / days
    # In whole numbers up to the root, so that equal counts have a spread of exactly 0.
    spread = F.sqrt(days * F.col("_squares") - F.col("_sum") * F.col("_sum")) / days
    staged = staged.withColumns({"usual": F.when(known, usual), "spread": F.when(known, spread)})
    score = (F.col("events") - F.col("usual")) / F.greatest(F.col("spread"), F.lit(1.0))
    return staged.select("country", "day", "events", "usual", "spread", F.when(known, score).alias("score"))
