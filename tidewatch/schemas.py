"""Declared schemas. Event text is never type-inferred: '36.80' must stay '36.80'."""

from pyspark.sql import types as T

EVENT_FIELDS = ["camera_id", "location", "latitude", "longitude", "timestamp", "source_file"]

# The six fields of a camera event, all text exactly as the camera wrote them.
EVENT = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_FIELDS])

# One decoded message of the event topic.
TOPIC_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_partition", T.IntegerType(), False),
    T.StructField("msg_key", T.StringType(), True),
    *EVENT.fields,
    T.StructField("ingest_ts", T.TimestampType(), False),
])

IMAGE_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

MODEL_OUTPUT = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("scores", T.ArrayType(T.FloatType()), True),
])

SPOOL_FILE = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

LABEL_FILE = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

GEO_POINT = T.StructType([
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

PHOTO_MESSAGE = T.StructType([
    T.StructField("caption", T.StringType(), True),
    T.StructField("photo", T.StructType([
        T.StructField("name", T.StringType(), True),
        T.StructField("contents", T.BinaryType(), True),
    ]), True),
])

# Output of the detection core, one row per kept message.
DETECTION = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("camera_id", T.StringType(), True),
    T.StructField("route", T.StringType(), False),
    T.StructField("label", T.StringType(), True),
    T.StructField("probability", T.FloatType(), True),
    T.StructField("reason", T.StringType(), True),
])

# A classified message as the detection stream stages it per batch: the
# message plus its file's verdict and route.
CLASSIFIED_MESSAGE = T.StructType([
    *TOPIC_MESSAGE.fields,
    T.StructField("stored", T.BooleanType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("label", T.StringType(), True),
    T.StructField("probability", T.FloatType(), True),
    T.StructField("route", T.StringType(), True),
])
