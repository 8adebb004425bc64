"""Streaming sinks that survive restarts.

A query's progress lives in its checkpoint folder, so a restarted query resumes
after the last committed micro-batch. Sinks that Spark does not make
exactly-once by itself write each micro-batch to a folder named by its batch id
with overwrite, so a retried batch replaces its own earlier attempt and never
adds rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_available(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` on everything available now and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def append_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None):
    """Append mode into a file sink; Spark's file sink commits each batch once."""
    w = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.option("path", path)


def batch_log(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
              transform=None):
    """Every micro-batch's rows written to ``<path>/batch_id=<n>``, replacing an
    earlier attempt at the same batch. ``transform(batch_df, batch_id)`` may
    reshape the rows first."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(write))


def latest_per_key(log: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """From a log of updated rows, each key's row from its latest batch: the
    current state of an update-mode aggregation."""
    value_cols = [c for c in log.columns if c not in keys and c != batch_col]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(batch_col)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append messages (``value`` bytes or text, optional ``key``) to a folder
    that a file stream can subscribe to."""
    messages.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish each row's ``value`` (and ``key`` when present) as one Kafka
    record. Needs the Spark Kafka connector on the class path."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
