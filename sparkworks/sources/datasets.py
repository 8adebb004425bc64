"""Datasets that a later run replaces, and logs of what was delivered."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


def replace_dataset(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Put a new dataset at ``path``, whatever was there before.

    ``write`` gets a folder beside ``path`` to write to. Only when that has succeeded is
    the old dataset renamed and the new one given its name, so a failed run leaves
    the old one in place. Nothing is deleted: the old dataset's new name is returned, or
    None if there was none.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    written, replaced = f"{path}.new-{run}", f"{path}.replaced-{run}"
    write(written)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename(old: str, new: str) -> None:
        if not files.rename(hadoop(old), hadoop(new)):
            raise OSError(f"cannot rename {old} to {new}")

    if not files.exists(hadoop(path)):
        rename(written, path)
        return None
    rename(path, replaced)
    try:
        rename(written, path)
    except Exception:
        rename(replaced, path)
        raise
    return replaced


def log_entries(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Everything that ``add_log_entry`` wrote to ``path``; nothing if there is no log."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException:
        return []


def add_log_entry(spark: SparkSession, path: str, schema: str, values: tuple) -> None:
    """One more row in the log at ``path``, as one file, so it is there whole or not at all."""
    entry: DataFrame = spark.createDataFrame([values], schema)
    entry.coalesce(1).write.mode("append").parquet(path)
