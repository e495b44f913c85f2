"""Fixed rules of the warehouse: cleansing presets, limits, zones and schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Value written in place of a missing status or place.
UNKNOWN = "UNKNOWN"

# Whole-value corrections applied after upper-casing.
STATUS_RENAMES = {"DELIVRD": "DELIVERED"}
PLACE_RENAMES = {"JKT": "JAKARTA", "BDG": "BANDUNG"}

# Column -> rename map: the cleansing preset of the shipment table.
SHIPMENT_CLEANSE_RULES = {
    "last_status": STATUS_RENAMES,
    "pos_origin": PLACE_RENAMES,
    "pos_destination": PLACE_RENAMES,
}

# Length limits of the warehouse tables, in Unicode code points.
SHIPMENT_MAX_LENGTHS = {"last_status": 20, "pos_origin": 50, "pos_destination": 50}
METRIC_ID_MAX_LENGTH = 50

SHIPMENT_KEYS = ["id"]
SHIPMENT_DATA_COLUMNS = ["customer_id", "last_status", "pos_origin", "pos_destination"]
SHIPMENT_COLUMNS = ["id"] + SHIPMENT_DATA_COLUMNS
AUDIT_COLUMNS = ["created_at", "updated_at", "deleted_at"]
SYNCED_COLUMNS = SHIPMENT_COLUMNS + AUDIT_COLUMNS

# Daily metric rows are keyed by metric id and local calendar day.
METRIC_KEYS = ["id", "runtime_date"]
METRIC_COLUMNS = ["id", "runtime_date", "load_time", "message"]

# Calendar zone of the daily metric tables; Jakarta is UTC+7 all year.
REPORTING_ZONE = "Asia/Jakarta"

# Separator between the distinct message texts of one daily row.
MESSAGE_SEPARATOR = "; "

SYNCED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("last_status", T.StringType()),
    T.StructField("pos_origin", T.StringType()),
    T.StructField("pos_destination", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
])

RAW_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("json_content", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

POINT_SCHEMA = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("runtime_date", T.DateType()),
    T.StructField("load_time", T.DoubleType()),
    T.StructField("message", T.StringType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("runtime_date", T.DateType()),
    T.StructField("load_time", T.DoubleType()),
    T.StructField("message", T.StringType()),
])

# The parts of a metric document the jobs read. Arrays are read as text so
# that one bad element does not null the whole array.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("MetricDataResults", T.ArrayType(T.StructType([
        T.StructField("Id", T.StringType()),
        T.StructField("Timestamps", T.ArrayType(T.StringType())),
        T.StructField("Values", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("Messages", T.StringType()),
])
