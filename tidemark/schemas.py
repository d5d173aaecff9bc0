"""Declared record types.  Nothing is inferred at a boundary."""

from pyspark.sql import types as T

GEO = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("location_name", T.StringType()),
    ]
)

# The JSON envelope every producer writes.
ENVELOPE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("geo", GEO),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

# The envelope plus the enrichment members of the enriched topic.
ENRICHED_ENVELOPE = T.StructType(
    ENVELOPE.fields
    + [
        T.StructField("event_type", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("entities", T.ArrayType(T.StringType())),
        T.StructField("dedupe_hash", T.StringType()),
    ]
)

ENVELOPE_FIELDS = [f.name for f in ENVELOPE.fields]

# Columns of the region-hour event table, in key-first order.
STORED_COLUMNS = [
    "region",
    "time_bucket",
    "event_time",
    "event_id",
    "source",
    "event_type",
    "title",
    "raw_text",
    "lat",
    "lon",
    "country_code",
    "location_name",
    "confidence",
    "severity",
    "source_url",
]
STORED_KEY = ["region", "time_bucket", "event_time", "event_id"]
# What the table keeps besides: the partition, the order of writes, deletions.
TABLE_COLUMNS = [*STORED_COLUMNS, "event_date", "write_version", "deleted"]
TABLE_SCHEMA = (
    "region string, time_bucket string, event_time timestamp, event_id string, source string, event_type string, "
    "title string, raw_text string, lat double, lon double, country_code string, location_name string, "
    "confidence double, severity int, source_url string, event_date date, write_version bigint, deleted boolean"
)

RESULT_COLUMNS = [
    "event_id",
    "source",
    "event_type",
    "title",
    "raw_text",
    "timestamp",
    "source_url",
    "geo",
    "confidence",
    "severity",
    "entities",
]

# Key of one message on a raw or enriched topic dump.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
ENVELOPE_KEY = ["topic", "kafka_partition", "seq"]
