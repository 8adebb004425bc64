"""Access-log time-of-day analysis.

Raw log files are read line by line. Every copy of the header line is dropped
(concatenated files repeat it), the hour is read from the second comma field,
and lines are counted per six-hour bucket. Lines whose hour cannot be read land
in a null bucket and can be listed for review.

At scale the histogram is a single aggregation over a handful of keys: Spark
combines counts inside each task before the shuffle, so the exchange carries at
most a few rows per task however skewed the users or files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.timeofday import hour_bucket, hour_from_line
from sparkworks.operators.ordering import previous_within_key, running_sum_within_key
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_lines, read_table
from sparkworks.streaming import sinks, sources

# The header line that starts every log file (and reappears mid-file).
LOG_HEADER = "date,time,user_id,action,path,status,bytes"


def drop_header_lines(lines: DataFrame, header: str = LOG_HEADER, col: str = "line") -> DataFrame:
    """Remove every line exactly equal to ``header``, wherever it occurs."""
    return lines.where(F.col(col) != F.lit(header))


def line_hours(lines: DataFrame, col: str = "line", width: int = 6) -> DataFrame:
    """Add ``hour`` and ``bucket`` to each line."""
    return (lines.withColumn("hour", hour_from_line(col))
            .withColumn("bucket", hour_bucket("hour", width)))


def hour_bucket_counts(lines: DataFrame, col: str = "line", header: str = LOG_HEADER,
                       width: int = 6) -> DataFrame:
    """``(bucket, n)``: non-header lines per time-of-day bucket; unreadable or
    out-of-range hours count under a null bucket. Empty buckets are absent."""
    body = drop_header_lines(lines.select(col), header, col)
    return (body.select(hour_bucket(hour_from_line(col), width).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))


def histogram_lines(counts: DataFrame) -> DataFrame:
    """One text line per bucket shaped ``('0-6', 4)``; the null bucket is ``(None, n)``."""
    return counts.select(
        F.when(F.col("bucket").isNull(), F.format_string("(None, %d)", F.col("n")))
        .otherwise(F.format_string("('%s', %d)", F.col("bucket"), F.col("n")))
        .alias("value"))


def write_histogram(counts: DataFrame, dst: str) -> None:
    """Write the histogram as text lines, sorted by bucket, to the new folder
    ``dst``; an existing folder is never replaced."""
    (histogram_lines(counts.orderBy(F.col("bucket").asc_nulls_last()))
     .coalesce(1).write.mode("errorifexists").text(dst))


def log_histogram_job(spark: SparkSession, src: str, dst: str, header: str = LOG_HEADER) -> DataFrame:
    """Raw log files under ``src`` (read recursively as lines) to bucket counts,
    written as text under ``dst``. Returns the counts."""
    lines = read_lines(spark, src)
    counts = hour_bucket_counts(lines, header=header)
    write_histogram(counts, dst)
    return counts


def log_hour_histogram(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Counts per six-hour bucket over the ``access_log`` table, also written as
    text lines to ``dst`` (a fresh folder under the shared root by default)."""
    lines = read_table(spark, data_dir, "access_log")
    counts = hour_bucket_counts(lines)
    write_histogram(counts, dst or fresh_dir(spark, "log-histogram"))
    return counts


def log_line_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-header log line: ``line_id``, parsed ``hour`` and its ``bucket``."""
    lines = drop_header_lines(read_table(spark, data_dir, "access_log").select("line_id", "line"))
    return line_hours(lines).select("line_id", "hour", "bucket")


def malformed_lines(lines: DataFrame, header: str = LOG_HEADER) -> DataFrame:
    """Non-header lines whose hour is unreadable or outside 0-23: the null bucket."""
    h = hour_from_line("line")
    return drop_header_lines(lines, header).where(h.isNull() | ~h.between(0, 23))


def log_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine view of log lines the histogram counted in its null bucket."""
    lines = read_table(spark, data_dir, "access_log").select("line_id", "source_file", "line_no", "line")
    return malformed_lines(lines)


def run_histogram_stream(lines: DataFrame, out_dir: str, timeout_s: float | None = None) -> None:
    """Keep the bucket counts of a stream of log lines up to date.

    After each micro-batch the buckets whose counts changed are written to
    ``<out_dir>/updates/batch_id=<n>``; progress and the running counts live in
    ``<out_dir>/checkpoint``, so a restart resumes without losing or repeating
    lines. State is one row per bucket, whatever the stream's volume.
    """
    counts = hour_bucket_counts(lines)
    writer = sinks.batch_log(counts, f"{out_dir}/updates", f"{out_dir}/checkpoint", "update")
    sinks.run_available(writer, timeout_s)


def current_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every bucket from a histogram stream's update log."""
    return sinks.latest_per_key(spark.read.parquet(f"{out_dir}/updates"), ["bucket"])


def log_histogram_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``access_log`` table consumed as a stream of lines; returns the
    bucket counts after everything available has been consumed."""
    out = out_dir or fresh_dir(spark, "log-histogram-stream")
    lines = sources.table_stream(spark, data_dir, "access_log", max_files_per_trigger,
                                 schema="line_id bigint, source_file string, line_no int, line string")
    run_histogram_stream(lines, out)
    return current_histogram(spark, out)


def action_bucket_counts(lines: DataFrame, header: str = LOG_HEADER, width: int = 6) -> DataFrame:
    """``(action, bucket, n)``: non-header lines per request action (the fourth
    comma field, upper-cased, null when missing or empty) and time-of-day
    bucket. Counts combine inside each task before the shuffle, so a user or
    action that dominates the log adds no skew."""
    body = drop_header_lines(lines.select("line"), header)
    action = F.upper(F.get(F.split("line", ",", -1), F.lit(3)))
    return (body.select(F.when(action != "", action).alias("action"),
                        hour_bucket(hour_from_line("line"), width).alias("bucket"))
            .groupBy("action", "bucket").agg(F.count(F.lit(1)).alias("n")))


def log_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per action and six-hour bucket, actions compared case-insensitively."""
    return action_bucket_counts(read_table(spark, data_dir, "access_log"))


# DuckDB statements stating what the log queries return, over the stored tables.
_LOG_HOURS_CTE = """
WITH body AS (
  SELECT *, substr(split_part(line, ',', 2), 1, 2) AS head
  FROM access_log WHERE line <> 'date,time,user_id,action,path,status,bytes'
), hours AS (
  SELECT *, CASE WHEN regexp_full_match(head, '[0-9]{2}') THEN CAST(head AS INTEGER) END AS hour
  FROM body
), buckets AS (
  SELECT *, CASE WHEN hour BETWEEN 0 AND 23
                 THEN CAST((hour // 6) * 6 AS VARCHAR) || '-' || CAST((hour // 6) * 6 + 6 AS VARCHAR)
            END AS bucket
  FROM hours
)
"""

LOG_HOUR_HISTOGRAM_SQL = _LOG_HOURS_CTE + """
SELECT bucket, CAST(count(*) AS BIGINT) AS n FROM buckets GROUP BY bucket
"""

LOG_LINE_HOURS_SQL = _LOG_HOURS_CTE + """
SELECT CAST(line_id AS BIGINT) AS line_id, hour, bucket FROM buckets
"""

LOG_MALFORMED_LINES_SQL = _LOG_HOURS_CTE + """
SELECT CAST(line_id AS BIGINT) AS line_id, source_file, line_no, line
FROM buckets WHERE bucket IS NULL
"""

LOG_ACTION_COUNTS_SQL = _LOG_HOURS_CTE + """
SELECT CASE WHEN upper(split_part(line, ',', 4)) <> '' THEN upper(split_part(line, ',', 4)) END AS action,
       bucket, CAST(count(*) AS BIGINT) AS n
FROM buckets GROUP BY ALL
"""


def requests_by_minute(lines: DataFrame) -> DataFrame:
    """``(user_id, minute, n)``: lines of each user in each minute. Lines count if they begin
    with a date, a time of day and a numeric user id."""
    rx = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}),((?:[01][0-9]|2[0-3]):[0-5][0-9]),([0-9]+)(?:,|\z)"
    day, time, user = (F.regexp_extract("line", rx, i) for i in (1, 2, 3))
    return (lines.select(user.try_cast("bigint").alias("user_id"),
                         F.concat(day, F.lit(" "), time, F.lit(":00")).try_cast("timestamp_ntz").alias("minute"))
            .where("user_id IS NOT NULL AND minute IS NOT NULL")
            .groupBy("user_id", "minute").agg(F.count(F.lit(1)).alias("n")))


def user_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(user_id, session_start, session_end, n_lines)``: a line more than ``gap_minutes`` after
    the user's previous one starts a new session.

    Log times are whole minutes, so lines are first counted by user and minute inside
    each task. What is left is put into one order by user and minute that is cut
    into ranges, so the minutes of a very busy user are spread over many tasks.
    """
    minutes = previous_within_key(requests_by_minute(lines), "user_id", ["minute"], "minute")
    begins = F.col("_prev").isNull() | (F.timestamp_diff("MINUTE", F.col("_prev"), F.col("minute")) > gap_minutes)
    numbered = running_sum_within_key(minutes.select("user_id", "minute", "n", begins.cast("int").alias("begins")),
                                      "user_id", ["minute"], "begins")
    return (numbered.groupBy("user_id", "_cum")
            .agg(F.min("minute").alias("session_start"), F.max("minute").alias("session_end"), F.sum("n").alias("n_lines"))
            .drop("_cum"))


def log_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the users in the access log: start, end and number of requests."""
    return user_sessions(read_table(spark, data_dir, "access_log"))


LOG_USER_SESSIONS_SQL = r"""
WITH lines AS (
    SELECT try_cast(split_part(line, ',', 3) AS BIGINT) AS user_id,
           try_cast(split_part(line, ',', 1) || ' ' || split_part(line, ',', 2) || ':00' AS TIMESTAMP) AS t
    FROM access_log
    WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2},([01][0-9]|2[0-3]):[0-5][0-9],[0-9]+(,|$)')),
marked AS (
    SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS begins
    FROM lines WHERE user_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS k FROM marked)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_lines FROM numbered GROUP BY user_id, k
"""
