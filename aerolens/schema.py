"""Record layouts shared by every job.

A reading is one JSON object with six fields; the message layout is what a
Kafka source delivers; the commit layout is one entry of a file sink's log.
"""

from pyspark.sql import types as T

# The six reading fields, in the order the archive and the encoders use.
READING_FIELDS = ("id", "timestamp", "latitude", "longitude", "altitude", "dangerousity")
DOUBLE_FIELDS = ("latitude", "longitude", "altitude", "dangerousity")

READING = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("dangerousity", T.DoubleType()),
    ]
)

# Columns of a topic as Spark's Kafka source delivers them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One "add" entry of a file sink's commit log, plus the batch that wrote it.
COMMIT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("modification_time", T.LongType()),
        T.StructField("block_replication", T.IntegerType()),
        T.StructField("block_size", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# A reading is an alert when its risk score is strictly above this value.
ALERT_THRESHOLD = 0.9

# Timestamps that a producer can mean: [low, high), up to the end of the year 9999.
TIMESTAMP_DOMAIN = (1, 253_402_300_800_000)

# Domains the producer documents for each double field: [low, high).
DOMAINS = {
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
    "altitude": (0.0, 12000.0),
    "dangerousity": (0.0, 1.0),
}
