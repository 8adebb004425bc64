"""Reading the stored tables and raw files the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir`` (``<data_dir>/<name>.parquet``).

    Parquet keeps column pruning and filter pushdown in the scan, so later
    projections and predicates reach the files.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, col: str = "line") -> DataFrame:
    """Every text line of the files under ``path`` (any depth), one row each."""
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", col)


def read_csv_header(spark: SparkSession, path: str, names: list[str] | None = None,
                    schema=None) -> DataFrame:
    """A CSV dataset with a header line. Fields are text unless ``schema`` is
    given; ``names`` renames the columns by position. Quotes inside quoted
    fields are doubled, and quoted fields may span lines."""
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*names) if names else df
