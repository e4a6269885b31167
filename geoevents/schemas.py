"""Fixed schemas of the files and tables the jobs exchange."""

from pyspark.sql.types import (ArrayType, DoubleType, FloatType, LongType, StringType,
                               StructField, StructType, TimestampType)

# A located post, as the collector appends it to CSV and the detector reads it.
POST = StructType([
    StructField("id", LongType()),
    StructField("time", TimestampType()),
    StructField("latitude", FloatType()),
    StructField("longitude", FloatType()),
    StructField("text", StringType()),
])

# The same CSV files read back for offline analysis, with wider coordinates.
ARCHIVE = StructType([
    StructField("tweet_id", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("tweet", StringType()),
])

# Hand-labelled training rows, ``label;text``.
LABELLED = StructType([
    StructField("label", LongType()),
    StructField("text", StringType()),
])

# A detected event, one JSON line each in the detector's output folder.
EVENT = StructType(POST.fields + [StructField("prediction", DoubleType())])

# Raw feed lines and captured file lines as they arrive.
RAW_LINES = StructType([
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

FILE_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TOKEN_TAG = ArrayType(StructType([StructField("token", StringType()), StructField("tag", StringType())]))

# Columns of a CSV post line, all read as text first and typed afterwards so a
# single bad field becomes null instead of spoiling the whole line.
CSV_TEXT_FIELDS = "c0 string, c1 string, c2 string, c3 string, c4 string"

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
