"""Arrived text files: whole-file decoding, line counts and line records.

Each file is one row ``(path, modification_time, length, content)``, the shape
of Spark's ``binaryFile`` source. All work is per row, so the jobs scale with
the number of files without a shuffle; a very large file costs one task only
as much as its own bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import is_utf8, line_count, utf8_text
from sparkworks.operators.joins import join_keyed
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table
from sparkworks.streaming import sinks, sources


def read_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (any depth) as ``(path, modification_time, length, content)``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).withColumnRenamed("modificationTime", "modification_time")


def whole_files(files: DataFrame) -> DataFrame:
    """``(path, text, valid)``: content decoded as UTF-8 exactly; text is null
    and valid false when the bytes are not UTF-8."""
    return files.select("path", utf8_text("content").alias("text"), is_utf8("content").alias("valid"))


def write_invalid_files(files: DataFrame, dst: str) -> None:
    """Quarantine: files whose content is not valid UTF-8, bytes kept as they are."""
    files.where(~is_utf8("content")).write.mode("errorifexists").parquet(dst)


def file_line_counts(files: DataFrame) -> DataFrame:
    """``(path, n_lines)`` with n_lines = line feeds + 1, valid UTF-8 or not."""
    return files.select("path", line_count("content").alias("n_lines"))


def explode_lines(files: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``(path, line_no, line)``: one record per piece of the UTF-8 text split at
    line feeds; line_no is the 1-based position. Files that are not UTF-8 give no
    records. Without ``keep_empty`` empty pieces are dropped and the others keep
    their original positions."""
    text = files.select("path", utf8_text("content").alias("text")).where(F.col("text").isNotNull())
    lines = text.select("path", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    if not keep_empty:
        lines = lines.where(F.col("line") != F.lit(""))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def text_whole_files(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every arrived file decoded as UTF-8 text; undecodable files are also
    written to a quarantine folder."""
    files = _table_files(spark, data_dir)
    write_invalid_files(files, quarantine or fresh_dir(spark, "invalid-utf8-files"))
    return whole_files(files)


def text_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count of every arrived file."""
    return file_line_counts(_table_files(spark, data_dir))


def text_explode_lines(spark: SparkSession, data_dir: str, keep_empty: bool = True) -> DataFrame:
    """Numbered line records of every arrived UTF-8 file, as a producer sends them."""
    return explode_lines(_table_files(spark, data_dir), keep_empty)


def duplicate_contents(files: DataFrame) -> DataFrame:
    """``(path, content_md5, n_copies)`` for every file whose exact bytes occur
    in more than one file. Copies are counted per digest with a partial
    aggregate and joined back on the digest, so that files with one very common
    content are spread over many tasks."""
    digests = files.select("path", F.md5("content").alias("content_md5"))
    copies = digests.groupBy("content_md5").agg(F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1")
    return join_keyed(digests, copies, "content_md5").select("path", "content_md5", "n_copies")


def text_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived files that repeat another file's content byte for byte."""
    return duplicate_contents(_table_files(spark, data_dir))


def stream_line_counts(arrivals: DataFrame) -> DataFrame:
    """Per arrived file: path, modification time and line count."""
    ts = "modificationTime" if "modificationTime" in arrivals.columns else "modification_time"
    return arrivals.select("path", F.col(ts).cast("timestamp_ntz").alias("modification_time"),
                           line_count("content").alias("n_lines"))


def run_line_count_stream(arrivals: DataFrame, out_dir: str, timeout_s: float | None = None) -> None:
    """Count each newly arrived file's lines and append one row per file to
    ``<out_dir>/counts``. Progress is kept in ``<out_dir>/checkpoint``; a rerun
    resumes there and reports only files it has not reported."""
    writer = sinks.append_files(stream_line_counts(arrivals), f"{out_dir}/counts", f"{out_dir}/checkpoint")
    sinks.run_available(writer, timeout_s)


def file_arrival_line_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The arrival records of ``text_files`` consumed as a stream: each file's
    line count, reported once. Returns the committed output."""
    out = out_dir or fresh_dir(spark, "file-line-counts")
    arrivals = sources.table_stream(spark, data_dir, "text_files", schema=sources.ARRIVAL_SCHEMA)
    run_line_count_stream(arrivals, out)
    return spark.read.parquet(f"{out}/counts")


# DuckDB statements stating what the file queries return, over the stored tables.
TEXT_WHOLE_FILES_SQL = """
SELECT path, try(decode(content)) AS text, try(decode(content)) IS NOT NULL AS valid FROM text_files
"""

TEXT_FILE_LINE_COUNTS_SQL = """
SELECT path, CAST(octet_length(content) - octet_length(replace(content::VARCHAR, '\\x0A', '')::BLOB) + 1 AS BIGINT) AS n_lines
FROM text_files
"""

FILE_ARRIVAL_LINE_COUNTS_SQL = """
SELECT path, modification_time,
  CAST(octet_length(content) - octet_length(replace(content::VARCHAR, '\\x0A', '')::BLOB) + 1 AS BIGINT) AS n_lines
FROM text_files
"""

TEXT_EXPLODE_LINES_SQL = """
WITH t AS (SELECT path, try(decode(content)) AS text FROM text_files)
SELECT path, CAST(generate_subscripts(string_split(text, chr(10)), 1) AS INTEGER) AS line_no,
       unnest(string_split(text, chr(10))) AS line
FROM t WHERE text IS NOT NULL
"""

TEXT_DUPLICATE_FILES_SQL = """
WITH d AS (SELECT path, md5(content) AS content_md5 FROM text_files),
c AS (SELECT content_md5, CAST(count(*) AS BIGINT) AS n_copies FROM d GROUP BY 1 HAVING count(*) > 1)
SELECT d.path, d.content_md5, c.n_copies FROM d JOIN c USING (content_md5)
"""
