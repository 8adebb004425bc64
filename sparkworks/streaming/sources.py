"""Streaming sources: stored tables replayed as streams, file arrivals and message topics.

Every source declares its schema up front, as streaming reads require, so no
data is sampled to infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a message record, as the stored message tables and the Kafka
# reader below name them.
MESSAGE_SCHEMA = ("msg_offset bigint, msg_partition int, msg_timestamp timestamp_ntz, "
                  "msg_key binary, msg_value binary")
# Columns of an arrived-file record as stored in tables.
ARRIVAL_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"

# Columns of a file-arrival record, as Spark's binaryFile source produces them.
FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


#: File sources forget, and never take, files this much older than the newest one
#: seen. No file is: late and restored files keep their old modification time.
NEVER_TOO_OLD = "365000d"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """The stored Parquet table ``<data_dir>/<name>.parquet`` read as a stream.

    Parquet part files are taken in modification-time order, oldest first, and
    a checkpointed query never takes a file twice, nor leaves one out for its age.
    The table may lie in any storage that Spark reads. The schema comes from the
    table's footers unless it is declared, never from sampling rows.
    """
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    table = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(table.schema).format("parquet").option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream watches a folder; a table stored as a single file is picked
    # out of its folder by name.
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(base)
    return reader.load(path)


def file_arrivals(spark: SparkSession, root: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None,
                  max_file_age: str = NEVER_TOO_OLD) -> DataFrame:
    """Newly arrived files under ``root`` (any depth) as ``(path,
    modificationTime, length, content)`` rows, oldest first.

    A file that lands late with an older modification time is still taken as
    long as it is within ``max_file_age`` of the newest file seen; the source
    remembers seen files for that long, so the window bounds its state.
    """
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", max_file_age))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root)


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "latest",
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as ``(msg_offset, msg_partition, msg_timestamp, msg_key,
    msg_value)`` rows, the column names the stored message tables use.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_columns(reader.load())


def kafka_columns(records: DataFrame) -> DataFrame:
    """Kafka source records ``(key, value, topic, partition, offset, timestamp,
    ...)`` as message rows ``(msg_offset, msg_partition, msg_timestamp,
    msg_key, msg_value)``; the record time keeps its wall-clock value."""
    return records.selectExpr("offset AS msg_offset", "partition AS msg_partition",
                              "CAST(timestamp AS TIMESTAMP_NTZ) AS msg_timestamp",
                              "key AS msg_key", "value AS msg_value")


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder another query writes to, read as a stream with the
    schema of what is already there."""
    reader = (spark.readStream.schema(spark.read.parquet(path).schema).format("parquet")
              .option("maxFileAge", NEVER_TOO_OLD))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
